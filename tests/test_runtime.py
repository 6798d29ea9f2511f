"""Tests for size checks, skew joins and scratch tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from rosterlens.runtime.filesystem import ManagedDirectory
from rosterlens.runtime.joins import join_lookup, join_skewed
from rosterlens.runtime.limits import MAX_LOOKUP_ROWS
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.samples import ObservedSample
from rosterlens.runtime.scratch import (
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
    stage,
)
from rosterlens.runtime.summaries import iter_sorted_rows, with_row_number, materialize
from rosterlens.session import configured
from tests.support import assert_tables_equal, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 6000, 1, 64).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, scale_out, skewed, how):
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS label")
    salted_df = join_skewed(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_tables_equal(
        salted_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow()
    )


def test_hot_keys_are_distributed_across_partitions(spark, scale_out, skewed):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_skewed(skewed, spark.range(500).toDF("key"), ["key"], "left")
        partition_sizes = Counter(
            pid for (pid,) in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 6000 / 4


def test_only_small_materialized_summaries_are_broadcast(spark, scale_out, skewed):
    small_df, large_df = (materialize(spark.range(size).toDF("key")) for size in (6, 7))
    assert (small_df.isLocal(), large_df.isLocal(), large_df.count()) == (
        True,
        False,
        7,
    )
    assert "SortMergeJoin" not in get_query_plan(join_lookup(skewed, small_df, ["key"]))
    assert "SortMergeJoin" in get_query_plan(join_lookup(skewed, large_df, ["key"]))


def test_salting_scales_to_many_hot_keys(spark, scale_out):
    df = spark.range(0, 90_000, 1, 6).selectExpr("int(id % 1500) AS key")
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_skewed(df, spark.range(1500).toDF("key"), ["key"])
        key_partition_pairs = joined_df.select("key", spark_partition_id()).collect()
    partitions_per_key = Counter(key for key, _ in set(key_partition_pairs))
    assert len(key_partition_pairs) == 90_000
    assert sum(count > 1 for count in partitions_per_key.values()) > 1400


def test_row_numbering_and_sorted_iteration_work_for_any_summary_size(
    spark, either_plan
):
    summary_df = materialize(spark.range(200).selectExpr("id % 2 AS side", "id"))
    ranked_rows = with_row_number(summary_df, "side", [desc("id")], "rank").collect()
    assert sorted(ranked_rows) == sorted((n % 2, n, 100 - n // 2) for n in range(200))
    assert [row.id for row in iter_sorted_rows(summary_df, "id", col("side") == 1)] == [
        *range(1, 200, 2)
    ]


def test_staging_does_not_double_count_rows_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    df = spark.range(0, 100, 1, 4).mapInArrow(fail_first_attempt, "id long")
    staged = stage(df, total=F.sum("id"))
    assert (staged.rows.count(), staged.row_count, staged.metrics) == (
        100,
        100,
        {"total": 4950},
    )


@pytest.mark.parametrize(("size", "limit"), [(400, 100_000), (100_000, 400)])
def test_observed_sample_is_bounded_and_unbiased_and_preserves_input(
    spark, size, limit
):
    with configured(spark, {MAX_LOOKUP_ROWS: limit}):
        sample = ObservedSample(spark.range(100_000), 100_000, size)
    assert sample.watched.count() == 100_000
    sampled_ids = [row.id for row in sample.rows().collect()]
    assert 300 < len(sampled_ids) < 500
    assert 40_000 < sum(sampled_ids) / len(sampled_ids) < 60_000


def test_scratch_dirs_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_dir(spark, "test").path)
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: Path(stage(spark.range(3)).folder.path)] * 2
        )
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
