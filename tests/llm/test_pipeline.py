"""The corpus pipeline on whole tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_runs_on_all_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        found = corpus_pipeline.run(spark, folder)
        source = spark.read.parquet(f"{folder}/documents.parquet")
        assert found.columns[:len(source.columns)] == source.columns
        assert 0 < found.count() and found.select("shard").distinct().count() == 8


def test_a_leak_without_id_leaves_other_rows_without_id(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} so"), (None, "a clean text"), (None, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(str(r.text) for r in left.collect()) == ["None", "a clean text"]
