"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import random

import corpus_pipeline
from logdelta.llm.staging import stage


def test_repeated_rows_and_rows_without_id_are_removed(spark, tmp_path):
    rng = random.Random(7)
    # Made-up documents, of lines too short to be compared.
    text = lambda: "\n".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(60))
    copied, nameless, leaked, single, other = (text() for _ in range(5))
    rows = [(9, copied), (4, copied), *[(4, copied)] * 50, (None, copied), (None, nameless), (None, nameless)]
    rows += [(None, f"x {leaked} y"), (7, leaked), (8, single), (8, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) n_chars").repartition(4)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, step in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, step(spark, docs, str(tmp_path)), f"test/{name.replace(' ', '-')}")
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert found == sorted([(4, copied), (0, nameless), (8, single), (8, other)])
