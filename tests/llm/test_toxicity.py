"""The toxicity model on made-up sentences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.llm import toxicity


def test_gapped_insults_and_odd_texts(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices("abdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(400)]
    insults = ["grobnak", "vlurpid"]  # made-up insults
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[5] = words[17] = rng.choice(insults)
        rows.append((" ".join(words) + ".", int(i % 4 == 0)))
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")
    model = toxicity.fit(labelled)
    clean = " ".join(rng.choices(plain, k=30))
    tests = {f"{clean} grobnak vlurpid": 1, f"{clean} g-r-o-b-n-a-k v*lurp.id grob_nak": 1, f"{clean} G r o b n a k vlurpid": 1, clean: 0, "": 0, "12 !!": 0, None: 0}
    scored = spark.createDataFrame([(t,) for t in tests], "text string").select("text", model.score(F.col("text")).alias("score")).collect()
    assert {r.text: int(r.score >= 0.5) for r in scored} == tests
    assert spark.createDataFrame([("a",)], "text string").limit(0).select(model.score(F.col("text"))).count() == 0


def test_one_kind_of_label_gives_its_share(spark):
    docs = spark.createDataFrame([("a text", 0), ("b text", 0)], "text string, toxic int")
    assert docs.select(toxicity.fit(docs).score(F.col("text")).alias("s")).first().s < 0.5
