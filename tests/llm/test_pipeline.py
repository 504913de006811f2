"""The whole pipeline over small made-up tables."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    # Made-up texts, with a made-up mail address.
    pick = random.Random(8)
    prose = lambda n=90: " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))
    good, passage = [prose() for _ in range(6)], prose(20)
    texts = [*good, good[0] + " end", "short", None, prose(70) + " " + passage, prose() + " write to jo.smith@mail9.example.com"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == [0, 1, 2, 3, 4, 5, 10] and left[1] == good[1] and "smith" not in left[10]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == sorted(left)
