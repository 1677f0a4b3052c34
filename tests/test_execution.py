"""Tests for execution helpers that collect, broadcast or shuffle based on size checks, without changing results."""

from types import SimpleNamespace

import numpy as np
import pytest

from modelmill.execution import (
    broadcast_if_small,
    run_concurrently,
    repartition_if_small,
)
from modelmill.sources.storage import shared_root
from modelmill.sources.tables import load_table
from tests.support import physical_plan


def test_broadcast_collects_only_within_row_limit(spark):
    summary_df = spark.range(10)
    assert broadcast_if_small(summary_df, max_rows=9) is summary_df
    assert "LocalTableScan" in physical_plan(
        broadcast_if_small(summary_df, max_rows=10)
    )


def test_repartitions_only_inputs_with_few_files(spark, medium, tmp_path):
    single_file_df = load_table(spark, medium, "ratings")
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "many")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert repartition_if_small(multi_file_df) is multi_file_df
    assert repartition_if_small(single_file_df).rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        sc = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, dict.fromkeys("ab", lambda: sc.getLocalProperty("spark.jobGroup.id"))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "nightly", "b": "nightly"}
