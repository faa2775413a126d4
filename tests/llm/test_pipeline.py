"""The pipeline from raw documents to sequences, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdegilmnoprstu", k=rng.randint(3, 9))) for _ in range(n))


def test_one_of_each_group_of_copies_is_packed(spark, tmp_path):
    lines = "\n".join(prose(i, 12) for i in range(6))
    near = prose(20, 100)
    texts = {1: lines, 2: lines, 3: near, 4: near, 5: near.replace(near.split()[50], "other"), 6: prose(30), 7: f"{prose(31)} {prose(99, 20)} {prose(32)}", 8: None, 9: ""}
    # ids from 100 on teach the toxicity stage; "blorp" stands for an insult
    texts |= {100 + i: prose(100 + i) + (" blorp blorp you" if i % 2 else "") for i in range(60)}
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(100 + i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items = spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id < 100").collect()
    # an empty text has nothing to repeat, so both of them stay, as one end token each
    assert sorted({r.doc_id for r in packed}) == [1, 3, 6, 8, 9]
    assert all(r.doc_tokens > 1 for r in packed if r.doc_id < 8)
