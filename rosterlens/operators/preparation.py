"""Derived columns for typed employee rows: tenure, time since promotion, bands and rating summaries.

Each step can be called alone or chained with ``DataFrame.transform``. If its input columns are
missing, a step warns and returns the DataFrame unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from rosterlens.functions.bands import (
    SALARY_BANDS,
    SALARY_QUANTILES,
    TENURE_BANDS,
    assign_band,
    tenure_band,
)
from rosterlens.functions.dates import (
    elapsed_days,
    in_months,
    days_to_years,
    utc_midnight,
)
from rosterlens.functions.numbers import finite_or_null, round_scaled
from rosterlens.functions.ratings import row_stddev, row_mean
from rosterlens.operators.quantiles import Measure, group_quantiles
from rosterlens.sources.schemas import can_run_step, get_existing_columns
from rosterlens.vocabulary import REPORT_DATE

RATING_COLUMNS = ("rating_1", "rating_2", "rating_3")
SALARY_CUT_POINTS_MEASURE = Measure(
    "salary", quantiles={f"cut_{n}": q for n, q in enumerate(SALARY_QUANTILES)}
)

_BANDS_BY_KIND = {"tenure": TENURE_BANDS, "salary": SALARY_BANDS}


def prepare(rows: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Apply every preparation step to cleaned employee rows."""
    return (
        rows.transform(add_tenure, report_date)
        .transform(add_months_since_promotion, report_date)
        .transform(add_tenure_band)
        .transform(add_salary_band)
        .transform(add_rating_summary)
    )


def add_attrition(rows: DataFrame) -> DataFrame:
    """Add the ``attrition`` label: 1 for leavers, 0 for active employees, null if unknown."""
    if not can_run_step("attrition", rows, "is_active"):
        return rows
    return rows.withColumn("attrition", expr("CAST(NOT is_active AS INT)"))


def add_tenure(rows: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Add ``tenure_years`` and ``tenure_months``. For leavers, tenure ends on the termination date."""
    if not can_run_step("tenure", rows, "hire_date"):
        return rows
    days = elapsed_days("hire_date", end_of_service(rows, report_date))
    return rows.withColumns(
        {"tenure_years": days_to_years(days), "tenure_months": in_months(days)}
    )


def add_months_since_promotion(
    rows: DataFrame,
    report_date: date = REPORT_DATE,
    stop_at_term: bool = False,
    name: str = "months_since_promotion",
) -> DataFrame:
    """Add the number of whole months from the last promotion to the report date.

    With ``stop_at_term``, leavers are measured up to their termination date instead.
    """
    if not can_run_step(name, rows, "last_promotion_date"):
        return rows
    end = (
        end_of_service(rows, report_date) if stop_at_term else utc_midnight(report_date)
    )
    return rows.withColumn(name, in_months(elapsed_days("last_promotion_date", end)))


def add_tenure_band(
    rows: DataFrame, years: str = "tenure_years", labels: Sequence[str] = TENURE_BANDS
) -> DataFrame:
    """Add ``tenure_band`` from a column of years."""
    if not can_run_step("tenure_band", rows, years):
        return rows
    return rows.withColumn("tenure_band", tenure_band(years, labels))


def salary_cut_points(rows: DataFrame, exact: bool = True) -> list[float]:
    """Return the four salary quintile cut points, or an empty list if there are no salaries."""
    return extract_cut_points(
        group_quantiles(rows, "salary", (), SALARY_CUT_POINTS_MEASURE.quantiles, exact)
    )


def extract_cut_points(stats: DataFrame) -> list[float]:
    """Extract the salary cut points from the statistics for ``SALARY_CUT_POINTS_MEASURE``."""
    return list(
        stats.select(*SALARY_CUT_POINTS_MEASURE.quantiles).dropna().first() or ()
    )


def add_salary_band(
    rows: DataFrame, cut_points: Sequence[float] | None = None
) -> DataFrame:
    """Add ``salary_band`` using ``cut_points``, which default to the input's exact quintiles.

    A salary equal to a cut point falls in the lower band, so duplicate cut points leave bands empty.
    """
    if not can_run_step("salary_band", rows, "salary"):
        return rows
    if cut_points is None:
        cut_points = salary_cut_points(rows)
    if not cut_points:
        return rows.withColumn("salary_band", lit(None).cast("string"))
    return rows.withColumn(
        "salary_band", assign_band(finite_or_null("salary"), cut_points, SALARY_BANDS)
    )


def add_rating_summary(
    rows: DataFrame, columns: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Add the mean, trend and sample standard deviation of the available rating columns.

    ``columns`` must be ordered oldest first. The mean and standard deviation are rounded to
    2 decimals. With only one rating column, trend and volatility are 0.
    """
    if not can_run_step(
        "the rating summary", rows, *(get_existing_columns(rows, columns) or columns)
    ):
        return rows
    ratings = [finite_or_null(name) for name in get_existing_columns(rows, columns)]
    has_multiple_ratings = len(ratings) > 1
    return rows.withColumns(
        {
            "avg_rating": round_scaled(row_mean(ratings), 2),
            "rating_trend": (
                ratings[-1] - ratings[0] if has_multiple_ratings else lit(0.0)
            ),
            "rating_volatility": (
                round_scaled(row_stddev(ratings), 2)
                if has_multiple_ratings
                else lit(0.0)
            ),
        }
    )


def band_headcounts(rows: DataFrame) -> DataFrame:
    """Count the rows in every tenure band and salary band, including empty bands."""
    entries = []
    for kind, labels in _BANDS_BY_KIND.items():
        band_expr = f"{kind}_band" if f"{kind}_band" in rows.columns else "NULL"
        entries += [
            f"'{kind}', '{label}', {order}, count_if({band_expr} = '{label}')"
            for order, label in enumerate(labels, start=1)
        ]
    stack_expr = f"stack({len(entries)}, {', '.join(entries)})"
    return rows.selectExpr(f"{stack_expr} AS (band_kind, band, band_order, headcount)")


def observe_band_headcounts(rows: DataFrame, observation: Observation) -> DataFrame:
    """Record per-band row counts in ``observation`` when the first action runs on the result."""
    counts = [
        count_if(col(f"{kind}_band") == label).alias(f"{kind} band {label}")
        for kind, labels in _BANDS_BY_KIND.items()
        for label in labels
        if f"{kind}_band" in rows.columns
    ]
    return rows.observe(observation, count("*").alias("rows"), *counts)


def end_of_service(rows: DataFrame, report_date: date) -> Column:
    """Return the termination date if set and the employee is not marked active, else the report date."""
    if "term_date" not in rows.columns:
        return utc_midnight(report_date)
    term_date_expr = (
        "IF(is_active, NULL, term_date)" if "is_active" in rows.columns else "term_date"
    )
    return coalesce(expr(term_date_expr), utc_midnight(report_date))
