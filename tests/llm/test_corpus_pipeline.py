"""The stages one after the other on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    words = lambda n, a: " ".join(f"{'the' if i % 3 else 'and'} {a}{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(n))
    passage = "which river runs through the old town below the castle hill"
    banner = "please accept all cookies of this site"
    rows = [(i, words(60 + 9 * i, "xyz"[i % 3] * (i + 1)) + f"\n{banner}", "en", f"s{i}", 1) for i in range(1, 6)]
    rows += [(20, rows[0][1], "en", "s9", 1), (21, "12345 !!", "en", "s9", 1), (22, None, None, None, None)]
    rows += [(23, words(90, "q") + f"\n{passage}", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(result) == {1, 2, 3, 4, 5, 23}
    assert [i for i, r in result.items() if banner in r["text"]] == [1]
    assert passage not in result[23]["text"] and all(r["n_chars"] == len(r["text"]) for i, r in result.items() if i > 1)
    assert all(r["n_tokens"] > 0 for r in result.values())
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, scratch)
    assert empty.count() == 0
