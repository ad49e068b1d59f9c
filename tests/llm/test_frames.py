"""Test document lookups with a skewed join key, and idempotent stage writes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbtide.llm.frames import fetch_documents, fingerprint_input_files, write_once
from tests.llm.corpora import documents


def test_hot_key_lookup_is_distributed_across_tasks(spark, as_if_large):
    docs = documents(
        spark, [(None, "often"), (None, "often"), (1, "once"), (2, "never")]
    )
    requests_df = spark.range(4000).selectExpr(
        "if(id IN (1, 3), id, NULL) AS doc_id",
        "xxhash64(if(id = 1, 'once', 'often')) AS content",
        "id AS position",
    )
    result_df = fetch_documents(docs, requests_df, F.xxhash64("text"))
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.position for row in rows) == [n for n in range(4000) if n != 3]
    copy_counts = Counter((row.doc_id, row.text) for row in rows)
    assert copy_counts == {(None, "often"): 3998, (1, "once"): 1}
    assert rows[0]["a.b"] == "extra"
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_completed_stage_is_rebuilt_only_when_input_changes(spark, tmp_path):
    def run_stage(allow_build):
        input_df = spark.read.parquet(str(tmp_path / "in"))
        build = (lambda: input_df) if allow_build else pytest.fail
        return write_once(
            spark, str(tmp_path / "out"), build, fingerprint_input_files(input_df)
        ).count()

    spark.range(2).write.parquet(str(tmp_path / "in"))
    assert [run_stage(True), run_stage(False)] == [2, 2]
    spark.range(3).write.parquet(str(tmp_path / "in"), mode="append")
    assert run_stage(True) == 5
