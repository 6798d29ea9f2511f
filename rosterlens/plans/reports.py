"""Build the descriptive and fairness reports as nested documents.

Every section is computed in Spark. Sections with one entry per group remain DataFrames, and their
rows are streamed to the file when the document is written.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, when

from rosterlens.functions.bands import TENURE_BANDS
from rosterlens.operators import descriptive
from rosterlens.operators.attrition import (
    DIMENSIONS,
    aggregate_by_dimension,
    rank_attrition_rates,
    outcome_sum_aggs,
    with_attrition_rate,
)
from rosterlens.operators.fairness import (
    COLUMN_NOT_FOUND,
    PROTECTED_DIMENSIONS,
    RATIO_COLUMNS,
    CHI_SQUARE_COLUMNS,
)
from rosterlens.operators.quantiles import StatsByMeasure, Measure, describe_together
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.summaries import coalesce_if_small, materialize
from rosterlens.sources.documents import Document, StreamedJsonObject
from rosterlens.sources.schemas import get_existing_columns

# JSON keys for the attrition dimensions and the rating buckets.
_BREAKDOWN_KEYS = {
    "department": "attrition_by_department",
    "level": "attrition_by_level",
    "gender": "attrition_by_gender",
    "tenure_band": "attrition_by_tenure",
}
_BUCKET_KEYS = {
    "below_2": "<2.0",
    "from_2_to_3": "2.0-3.0",
    "from_3_to_4": "3.0-4.0",
    "from_4": "4.0+",
}

# Schema that downstream jobs can use to read the descriptive report.
ANALYTICS_LAYOUT = """
    overview struct<total_employees double, overall_attrition_rate double,
        avg_satisfaction double, avg_tenure double, avg_salary double>,
    attrition_by_department {breakdown},
    attrition_by_level {breakdown},
    attrition_by_gender {breakdown},
    attrition_by_tenure {breakdown},
    salary_statistics struct<
        overall struct<mean double, median double, std double, min double, max double>,
        by_department map<string, struct<mean double, median double, std double, count double>>>,
    performance_distribution struct<mean double, median double, std double,
        distribution struct<`<2.0` double, `2.0-3.0` double, `3.0-4.0` double, `4.0+` double>>
""".format(
    breakdown="map<string, struct<attrition_rate double, attritions double, headcount double>>"
)


def report_measures(
    rating: str = "last_performance_rating", where: str = "true"
) -> dict[str, Measure]:
    """Return the measures that need exact medians in the descriptive report."""
    return descriptive.salary_measures(where) | descriptive.rating_measures(
        rating, where
    )


def tally_cases(cases: DataFrame, *more_sums: Column) -> DataFrame:
    """Aggregate cases by attrition outcome and dimensions, and materialize the result.

    This covers everything the reports need apart from the ``report_measures`` statistics.
    """
    grouped = cases.groupBy("attrition", *get_existing_columns(cases, DIMENSIONS))
    return materialize(grouped.agg(*descriptive.overview_aggregates(), *more_sums))


def group_counts(aggregates_df: DataFrame) -> DataFrame:
    """Roll up the output of ``tally_cases`` into ``attrition_counts``."""
    return aggregate_by_dimension(
        coalesce_if_small(aggregates_df), DIMENSIONS, *outcome_sum_aggs()
    )


def build_analytics_summary(cases: DataFrame) -> Document:
    """Build the overview, attrition breakdowns, salary statistics and performance distribution.

    ``cases`` must follow the attrition cases schema and have a ``tenure_band`` column.
    """
    jobs = [
        lambda: tally_cases(cases),
        lambda: describe_together(cases, report_measures()),
    ]
    return build_summary_from_aggregates(
        cases, *run_concurrently(cases.sparkSession, jobs)
    )


def build_summary_from_aggregates(
    cases: DataFrame,
    aggregates_df: DataFrame,
    stats: StatsByMeasure,
    tenure_bands: Sequence[str] = TENURE_BANDS,
) -> Document:
    """Build the analytics summary from precomputed aggregates and ``report_measures`` stats."""
    overview, rates_df, salary_stats_df, rating_stats = run_concurrently(
        cases.sparkSession,
        [
            lambda: descriptive.overview_from_sums(
                coalesce_if_small(aggregates_df)
            ).first(),
            lambda: materialize(
                rank_attrition_rates(group_counts(aggregates_df), tenure_bands)
            ),
            lambda: materialize(descriptive.salary_statistics(cases, stats)),
            lambda: descriptive.rating_distribution(cases, stats).first(),
        ],
    )
    return {
        "overview": overview.asDict(),
        **{
            key: _build_breakdown_section(rates_df, dimension)
            for dimension, key in _BREAKDOWN_KEYS.items()
        },
        "salary_statistics": _build_salary_section(salary_stats_df),
        "performance_distribution": {
            **{
                name: rating_stats[f"{name}_rating"]
                for name in ("mean", "median", "std")
            },
            "distribution": {
                key: rating_stats[bucket] for bucket, key in _BUCKET_KEYS.items()
            },
        },
    }


def build_equity_analysis(
    counts_df: DataFrame, dimension_stats_df: DataFrame, columns: Collection[str]
) -> Document:
    """Build the chi-square test and bias ratio sections for a table with the given ``columns``.

    ``counts_df`` holds the table's materialized ``attrition_counts``, and ``dimension_stats_df`` is
    the result of ``compute_dimension_stats`` on those counts.
    """
    stats = {row.dimension: row for row in dimension_stats_df.collect()}
    rates_df = materialize(with_attrition_rate(counts_df.filter("headcount > 0")))

    def build_chi_square_entry(name: str) -> Document:
        if name not in columns:
            return {"feature": name, "error": COLUMN_NOT_FOUND}
        return {
            "feature": name,
            **select_fields(
                stats[name], "rows_used", *CHI_SQUARE_COLUMNS, "significant_at_005"
            ),
        }

    def build_bias_ratio_entry(name: str) -> Document:
        in_dimension = col("dimension") == name
        group_rates = StreamedJsonObject(
            rates_df, "group_value", lambda row: row.attrition_rate, in_dimension
        )
        return {
            "group_column": name,
            "rates_by_group": group_rates,
            **select_fields(stats[name], *RATIO_COLUMNS),
        }

    return {
        "chi_square_tests": [build_chi_square_entry(name) for name in DIMENSIONS],
        "bias_ratios": [build_bias_ratio_entry(name) for name in PROTECTED_DIMENSIONS],
    }


def build_group_table(counts_df: DataFrame, dimension_stats_df: DataFrame) -> DataFrame:
    """Join each non-empty group's attrition metrics with its dimension's fairness test results."""
    groups_df = with_attrition_rate(counts_df.filter("headcount > 0"))
    is_protected = col("dimension").isin(*PROTECTED_DIMENSIONS)
    return groups_df.join(broadcast(dimension_stats_df), "dimension").select(
        *groups_df.columns,
        "chi2",
        col("degrees_of_freedom").alias("dof"),
        "p_value",
        when(is_protected, col("bias_ratio")).alias("bias_ratio"),
    )


def select_fields(row: Row, *names: str) -> Document:
    return {name: row[name] for name in names}


def _build_breakdown_section(rates_df: DataFrame, dimension: str) -> StreamedJsonObject:
    def extract_stats(row: Row) -> Document:
        return select_fields(row, "attrition_rate", "attritions", "headcount")

    return StreamedJsonObject(
        rates_df,
        "group_value",
        extract_stats,
        col("dimension") == dimension,
        "rate_rank",
    )


def _build_salary_section(salary_stats_df: DataFrame) -> Document:
    def extract_stats(row: Row, *extra_stats: str) -> Document:
        return {
            name: row[f"{name}_salary"]
            for name in ("mean", "median", "std", *extra_stats)
        }

    def extract_department_stats(row: Row) -> Document:
        return {**extract_stats(row), "count": row.salary_count}

    is_overall = col("scope") == "overall"
    return {
        "overall": extract_stats(
            salary_stats_df.filter(is_overall).first(), "min", "max"
        ),
        "by_department": StreamedJsonObject(
            salary_stats_df, "department", extract_department_stats, ~is_overall
        ),
    }
