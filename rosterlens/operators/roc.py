"""Area under the ROC curve: the fraction of leaver-stayer pairs in which the leaver scores higher.

Pairs are never enumerated. Rows are aggregated into blocks of adjacent scores, each with counts of
``leavers``, ``stayers`` and ``wins`` (concordant pairs, with ties counted as half). Blocks are
merged with a cumulative sum, since a leaver outranks every stayer in the lower blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, split

from rosterlens.functions.bands import binary_search_index
from rosterlens.functions.numbers import clip
from rosterlens.operators.evaluation import filter_valid_scores
from rosterlens.runtime.joins import join_lookup
from rosterlens.runtime.summaries import materialize

_NUM_BINS = 2_000
_RANGES_PER_TASK = 4
# Enough sampled scores to keep the error in range size to about 20%, like the quantile sketch.
_SAMPLED_PER_RANGE = 25


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``ranking_auc`` on ``probability``, using rows with a score and a known label."""
    return ranking_auc(filter_valid_scores(scores), col("probability"), by)


def ranking_auc(
    labelled_df: DataFrame,
    score: Column,
    by: Sequence[str],
    cut_off: float | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact, unrounded ``roc_auc`` per group, with ``leavers`` and ``stayers`` counts.

    The AUC is null unless both classes are present. Approximate quantiles partition the scores into
    ranges of similar size, which are first aggregated independently. A group is therefore never
    sorted in one task, and ties are aggregated before the shuffle. The cut points do not affect the
    result. If ``cut_off`` is set, leavers and stayers scoring above it are counted as ``tp`` and
    ``fp``.

    Computing the cut points takes an extra scan, unless the caller provides a random ``sample`` of
    about ``cut_point_sample_size`` rows.
    """
    score = score.cast("double").alias("score")
    scored_df = labelled_df.select(*by, "attrition", score)
    num_ranges = _range_count(labelled_df.sparkSession)
    sketch_input = scored_df if sample is None else sample.select(score)
    cut_points = sketch_input.approxQuantile(
        "score", [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    cut_point_array = split(lit(" ".join(map(repr, cut_points or [0]))), " ").cast(
        "array<double>"
    )
    range_index = binary_search_index(cut_point_array, len(cut_points), col("position"))
    blocks = _blocks(scored_df, by, col("score")).withColumn("range", range_index)

    confusion_cols = {} if cut_off is None else {"tp": "leavers", "fp": "stayers"}
    confusion_aggs = [
        expr(f"sum(IF(position > {cut_off}D, {confusion_cols[name]}, 0)) AS {name}")
        for name in confusion_cols
    ]
    ranges = _merge_blocks(blocks, [*by, "range"], *confusion_aggs).withColumnRenamed(
        "range", "position"
    )
    return _normalize_auc(
        _merge_blocks(
            ranges, by, *[F.sum(name).alias(name) for name in confusion_cols]
        ),
        [*by, *confusion_cols],
    )


def cut_point_sample_size(spark: SparkSession) -> int:
    """Return the random sample size that ``ranking_auc`` needs to partition scores evenly."""
    return _SAMPLED_PER_RANGE * _range_count(spark)


def estimate_roc_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance`` using a single-pass histogram.

    Only untied pairs in the same bin can be misranked, which bounds the error. Groups whose scores
    are concentrated in too few bins to meet the tolerance fall back to the exact calculation.
    """
    score_bin = floor(clip(col("probability"), 0.0, 1.0) * _NUM_BINS)
    has_mixed_scores = expr("min(probability) < max(probability) AS mixed")
    error_bound = expr("sum(IF(mixed, wins, 0)) AS doubtful_wins")
    group_counts = materialize(
        _merge_blocks(
            _blocks(filter_valid_scores(scores), by, score_bin, has_mixed_scores),
            by,
            error_bound,
        )
    )

    exceeds_tolerance = (
        col("doubtful_wins") > expr("double(leavers) * stayers") * tolerance
    )
    estimates = _normalize_auc(group_counts.filter(~exceeds_tolerance), by)
    if group_counts.filter(exceeds_tolerance).isEmpty():
        return estimates
    fallback_scores = join_lookup(
        scores, materialize(group_counts.filter(exceeds_tolerance)), by, "semi"
    )
    return estimates.unionByName(roc_auc(fallback_scores, by))


def _range_count(spark: SparkSession) -> int:
    return _RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _blocks(
    labelled_df: DataFrame, by: Sequence[str], position: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate rows into one block per group and position, treating pairs in a block as tied."""
    count_exprs = (
        "count_if(attrition = 1) AS leavers",
        "count_if(attrition = 0) AS stayers",
    )
    return (
        labelled_df.groupBy(*by, position.alias("position"))
        .agg(*map(expr, count_exprs), *extra_aggs)
        .withColumn("wins", expr("leavers / 2 * stayers"))
    )


def _merge_blocks(
    blocks: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the blocks of each group into one, ordered by position."""
    window = Window.partitionBy(*by).orderBy("position")
    cumulative_stayers = F.sum("stayers").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_exprs = (
        "sum(leavers) AS leavers",
        "sum(stayers) AS stayers",
        "sum(wins + double(leavers) * stayers_below) AS wins",
    )
    return (
        blocks.withColumn("stayers_below", cumulative_stayers - col("stayers"))
        .groupBy(*by)
        .agg(*map(expr, total_exprs), *extra_aggs)
    )


def _normalize_auc(
    group_counts: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    auc = expr("try_divide(wins, double(leavers) * stayers) AS roc_auc")
    return group_counts.select(*passthrough_cols, "leavers", "stayers", auc)
