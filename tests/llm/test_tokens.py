"""Token ids against the tokenizers' own libraries, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import byte_bpe, packing, token_files
from riskloom.llm.tokens import tokenizer_cache

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
WORDS = f"{FOLDER}/word_bpe_49k.json"
BYTES = f"{FOLDER}/byte_bpe_50k.json"
#: Made-up texts with odd spacing, scripts, repeats and marks.
ODD = ["", " ", "a", "  two  spaces ", "tab\t next\n\n line \n", "it's we'LL don't 's", "x" * 5000, "ab" * 3000 + " end", "naïve café",
       "é ́x", "日本語 テキスト", "🙂🙂 ok", "<|endoftext|> plain", "\x1c a\x85b 　 c", "1234567 89", "###$$$ %%%", "ΑΣ ΟΔΟΣ. ς", "İstanbul I"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices("aabbe tth \n.,'0é日", k=rng.randint(0, 120))) for _ in range(n)]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_cached_pieces_give_the_tokenizers_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in ODD + random_texts(300):
        assert np.frombuffer(tokenizer_cache(path).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_pieces_of_many_texts_are_put_together_from_parts(path):
    """Words beside marks, digits, line ends, accents and contractions, all new to the cache at once."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n\t'.,-_$s1aÉé\u0301İßT中²Ωre", k=rng.randint(0, 14))) for _ in range(5000)]
    tokenizer_cache.cache_clear()
    ids = [np.frombuffer(x, "<u4").tolist() for x in tokenizer_cache(path).encode_all(texts)]
    assert ids == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_tree_of_joins_equals_plain_encoding():
    ranks = byte_bpe.read_ranks(RANKS)
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_bpe.ByteBpe(ranks)
    rng = random.Random(1)
    long_pieces = ["".join(rng.choices(letters, k=rng.randint(20, 600))) for letters in ("ab", "thes", "etaoinshr", "aà日") for _ in range(40)]
    for text in ODD + random_texts(300) + long_pieces:
        ids = ours.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")


def test_encode_and_decode_columns(spark):
    rows = table(spark, [None, *ODD]).withColumn("ids", byte_bpe.encode(F.col("text"), RANKS))
    for row in rows.withColumn("back", byte_bpe.decode(F.col("ids"), RANKS)).collect():
        assert bytes(row.back) == (row.text or "").encode()


@pytest.mark.parametrize("length", [7, 4096])
def test_packing_keeps_every_id_once(spark, length):
    texts = [None, *ODD, "same text", "same text"]
    pieces = packing.pack(table(spark, texts).repartition(5), WORDS, length).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda p: p.start)
        ids = b"".join(bytes(p.token_ids) for p in own)
        assert ids == tokenizer_cache(WORDS).encode(text) + b"\x02\0\0\0"
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.doc_tokens == len(ids) // 4 and p.boundary == (len(own) > 1) for p in own)
    for k, own in sequences.items():
        own = sorted(own, key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:j]) for j in range(len(own))]
        assert sum(p.length for p in own) == length or k == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_packing_nothing_gives_nothing(spark):
    assert packing.pack(table(spark, ["x"]).limit(0), WORDS).count() == 0


def test_single_ids_are_read_without_decoding():
    ids = np.random.default_rng(3).integers(0, 1 << np.random.default_rng(4).integers(1, 32, 5000), dtype="u4")
    levels = token_files.encode_levels(ids)
    assert (token_files.decode_levels(levels) == ids).all()
    assert all(token_files.id_at(levels, i) == ids[i] for i in range(0, 5000, 7))
    assert len(token_files.decode_levels(token_files.encode_levels(ids[:0]))) == 0


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    texts = [None, *ODD]
    token_files.write(table(spark, texts).repartition(4), f"{tmp_path}/t", BYTES)
    start = 0
    for i, row in enumerate(sorted(token_files.read(spark, f"{tmp_path}/t").collect(), key=lambda r: r.doc_id)):
        expected = tokenizer_cache(BYTES).encode(texts[i]) + b"\x02\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.token_ids)) == (i, start, len(expected) // 4, zlib.crc32(expected))
        start += row.n_tokens


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write(table(spark, ["x"]).limit(0), f"{tmp_path}/t", BYTES)
    assert token_files.read(spark, f"{tmp_path}/t").count() == 0
