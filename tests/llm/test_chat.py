"""Transcript parsing on made-up chats."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.llm import chat


def test_turns_of_made_up_chats(spark):
    # Made-up chats, as they stand in a transcript.
    known = [[("user", f"User: what is {i}?"), ("assistant", f"Bot: it is\na number {i}."), ("user", "User: thanks")] for i in range(30)]
    model = chat.fit(spark.createDataFrame([(t,) for t in known], f"turns {chat.TURNS}"))
    texts = ["User: what now?\nBot: wait\nfor it.", None, "", "\n \n", "no marker at all"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", model.parse(F.col("text")).alias("turns"))
    found = {r.i: r for r in rows.withColumn("text", chat.render(F.col("turns"))).collect()}
    assert found[0].text == "<|user|>\nwhat now?<|end|>\n<|assistant|>\nwait\nfor it.<|end|>"
    assert [found[i].turns for i in (1, 2, 3)] == [[], [], []] and found[4].turns[0].text == texts[4]


def test_nothing_learned_gives_no_turns(spark):
    empty = spark.createDataFrame([], f"turns {chat.TURNS}")
    assert chat.fit(empty).turns("User: hello") == []
