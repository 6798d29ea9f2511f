"""Attrition over time, by calendar month and by tenure.

Both reports aggregate by group and month first, so running totals never process employee rows.

A service period is excluded if its status or hire date is unknown, if the employee left without a
termination date, or if it would end before it starts. Every output row reports its group's excluded
count as ``spells_left_out``. A group with only excluded periods has one row with a null month.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lead,
    least,
    product,
    trunc,
    try_divide,
    when,
)

from rosterlens.functions.dates import (
    as_date,
    elapsed_days,
    in_months,
    utc_midnight,
    to_utc_date,
)
from rosterlens.operators.attrition import outcome_count_aggs
from rosterlens.sources.schemas import require_columns
from rosterlens.vocabulary import REPORT_DATE


def monthly_turnover(
    employees: DataFrame, by: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return hires, leavers and closing headcount for every UTC month since a group's first hire.

    The last month contains the day before the report date, or the report date itself if a hire or
    termination falls on it. ``turnover_rate`` is leavers divided by the mean of the opening and
    closing headcount.
    """
    events = _get_service_periods(employees, by, report_date).selectExpr(
        by,
        "stack(2, hire_date, 1 - left_out, 0, left_out, ended_at, 0, zeroifnull(attrition), 0)"
        " AS (moved_at, hires, leavers, left_out)",
    )
    monthly_counts = (
        events.filter("hires + leavers + left_out > 0")
        .groupBy(by, trunc(to_utc_date("moved_at"), "month").alias("busy"))
        .agg(*[F.sum(name).alias(name) for name in ("hires", "leavers", "left_out")])
    )
    window = Window.partitionBy(by)
    month_window = window.orderBy("busy")
    last_month = (report_date - timedelta(days=1)).replace(day=1)
    gap_end = add_months(lead("busy").over(month_window), -1)
    month_ranges = _with_excluded_counts(monthly_counts, by, "busy").withColumns(
        {
            "headcount": F.sum(col("hires") - col("leavers")).over(month_window),
            "quiet_until": coalesce(gap_end, greatest("busy", as_date(last_month))),
        }
    )
    gap_months = (
        "(year(quiet_until) - year(busy)) * 12 + month(quiet_until) - month(busy)"
    )
    gap_filled_df = month_ranges.selectExpr(
        "*", f"explode_outer(sequence(0, {gap_months})) AS step"
    ).selectExpr(
        by,
        "add_months(busy, step) AS month_start",
        "IF(step = 0, hires, 0) AS hires",
        "IF(step = 0, leavers, 0) AS leavers",
        "headcount",
        "spells_left_out",
    )
    rate = expr(
        "try_divide(leavers, headcount - (hires - leavers) / 2) AS turnover_rate"
    )
    return gap_filled_df.select(*gap_filled_df.columns[:-1], rate, "spells_left_out")


def retention_curve(
    employees: DataFrame, by: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate, ``retained``, per group and month of tenure.

    Unlike a rate per tenure band, this accounts for right-censoring: recent hires count as
    ``at_risk`` only for the months in which they were observed.
    """
    tenure_months = in_months(elapsed_days("hire_date", "ended_at")).alias(
        "tenure_months"
    )
    count_aggs = [*outcome_count_aggs(), F.sum("left_out").alias("left_out")]
    monthly_counts = (
        _get_service_periods(employees, by, report_date)
        .groupBy(by, tenure_months)
        .agg(*count_aggs)
    )
    window = Window.partitionBy(by)
    at_risk = F.sum("headcount").over(window.orderBy(desc("tenure_months")))
    survival_probability = product(1 - try_divide("attritions", "at_risk"))
    return (
        _with_excluded_counts(monthly_counts, by, "tenure_months")
        .withColumn("at_risk", at_risk)
        .withColumn(
            "retained", survival_probability.over(window.orderBy("tenure_months"))
        )
        .select(
            by, "tenure_months", "at_risk", "attritions", "retained", "spells_left_out"
        )
    )


def _get_service_periods(employees: DataFrame, by: str, report_date: date) -> DataFrame:
    """Return service periods as of the report date, ignoring any later terminations.

    Excluded periods are flagged as ``left_out`` and have null dates and a null outcome.
    """
    require_columns(employees, (by, "hire_date", "is_active", "term_date"))
    as_of = utc_midnight(report_date)
    term_date = expr("IF(is_active, NULL, term_date)")
    has_valid_status = expr("is_active OR (NOT is_active AND term_date IS NOT NULL)")
    is_valid = (
        has_valid_status & (col("hire_date") <= least(term_date, as_of))
    ).eqNullSafe(True)
    return employees.dropna(subset=[by]).select(
        by,
        when(is_valid, col("hire_date")).alias("hire_date"),
        when(is_valid, least(term_date, as_of)).alias("ended_at"),
        when(is_valid, (term_date <= as_of).eqNullSafe(True).cast("int")).alias(
            "attrition"
        ),
        (~is_valid).cast("int").alias("left_out"),
    )


def _with_excluded_counts(
    monthly_counts: DataFrame, by: str, month_col: str
) -> DataFrame:
    window = Window.partitionBy(by)
    totals = {
        "spells_left_out": F.sum("left_out").over(window),
        "dated": count(month_col).over(window),
    }
    return monthly_counts.withColumns(totals).filter(
        f"{month_col} IS NOT NULL OR dated = 0"
    )
