"""Grouped aggregation of payroll records.

Means, promotion rates, representation and the expected-pay model need only counts and sums. They
therefore accept pre-aggregated data as well as raw records, so a report that needs several of them
scans the payroll once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rosterlens.functions.numbers import finite_or_null
from rosterlens.runtime.summaries import materialize
from rosterlens.sources.schemas import get_existing_columns

REQUIRED_COLUMNS = ("gender", "job_level", "salary")

# Without a ``promoted`` column, employees promoted at most this many years ago count as promoted.
RECENT_PROMOTION_YEARS = 2

_SUM_COLUMNS = (
    "records",
    "salary_count",
    "salary_sum",
    "promotion_known",
    "promotion_count",
)


def aggregate_payroll(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate raw records, or roll up finer-grained aggregates, by group. Null keys form groups too.

    The ``records`` output column holds the record count. If the source columns exist, the output
    also has ``salary_count`` and ``salary_sum`` from finite salaries, and ``promotion_known`` and
    ``promotion_count`` from promotion data.
    """
    if "records" in records.columns:
        aggs = {
            name: F.sum(name) for name in get_existing_columns(records, _SUM_COLUMNS)
        }
    else:
        aggs, salary = {"records": count("*")}, finite_or_null("salary")
        if "salary" in records.columns:
            aggs |= {"salary_count": count(salary), "salary_sum": F.sum(salary)}
        if (promoted := _promotion_flag(records)) is not None:
            aggs |= {
                "promotion_known": count(promoted),
                "promotion_count": count_if(promoted),
            }
    return records.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])


def build_report_aggregates(records: DataFrame) -> DataFrame:
    """Materialize aggregates at a grain fine enough for every section of the pay-equity report."""
    return materialize(
        aggregate_payroll(
            records,
            get_existing_columns(records, ("gender", "job_level", "department")),
        )
    )


def recently_promoted() -> Column:
    """Return whether ``years_since_promotion`` is within the recency threshold; false if missing."""
    return (
        finite_or_null("years_since_promotion") <= RECENT_PROMOTION_YEARS
    ).eqNullSafe(True)


def _promotion_flag(records: DataFrame) -> Column | None:
    if "promoted" in records.columns:
        return col("promoted").try_cast("boolean")
    return recently_promoted() if "years_since_promotion" in records.columns else None
