"""Estimate expected pay from job level and department, and analyse the residuals.

The model is a least-squares regression with an intercept and additive level and department effects.
It is fitted on pre-aggregated payroll data, so fitting does not shuffle individual records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from rosterlens.functions.bands import PAY_STATUS_EDGES, PAY_STATUSES, pay_status
from rosterlens.functions.numbers import is_finite, round_scaled
from rosterlens.operators.payroll import aggregate_payroll
from rosterlens.runtime.joins import join_lookup, join_skewed
from rosterlens.runtime.summaries import materialize
from rosterlens.solvers.additive import fit_cells
from rosterlens.sources.schemas import get_existing_columns, require_columns
from rosterlens.vocabulary import FEMALE, MALE

FACTORS = ("job_level", "department")

# Expected salaries within this tolerance of zero are too small to use as a denominator.
_NEGLIGIBLE_SALARY = 0.01
# Residual variation in gender within this tolerance is treated as rounding error.
_NEGLIGIBLE_VARIATION = 1e-3

_UNDERPAID_CONDITION = "status = 'underpaid' AND expected_salary > 0"


def equity_scores(
    df: DataFrame, per: Sequence[str] = (), fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``expected_salary``, ``equity_score`` and ``status`` to rows with a finite salary.

    Fits one model per group of the ``per`` columns, or a global model if ``per`` is empty. Rows
    with a null grouping key are dropped. The model is fitted on ``df`` unless ``fit_on`` provides
    its pre-aggregated payroll. Without a department column, job level is the only predictor. If no
    predictor varies, the status is ``unknown``.
    """
    require_columns(df, (*per, "job_level", "salary"))
    factors = get_existing_columns(df, FACTORS)
    valid_df = df.filter(is_finite("salary")).dropna(subset=[*per, "salary"])
    cells_df = aggregate_payroll(
        valid_df if fit_on is None else fit_on, [*per, *factors]
    ).filter("salary_count > 0")
    fitted_df = fit_cells(
        cells_df, per, factors, "salary_count", {"expected_salary": "salary_sum"}
    )

    # Use a struct as the join key so that null categories still match.
    cell_key = struct(*factors).alias("_cell")
    join_keys = [*per, "_cell"]
    fitted_df = fitted_df.select(
        *per, cell_key, "expected_salary", col("varies").alias("_explained")
    )
    if per:
        joined_df = join_skewed(valid_df.select("*", cell_key), fitted_df, join_keys)
    else:
        joined_df = join_lookup(
            valid_df.select("*", cell_key), materialize(fitted_df), join_keys, "inner"
        )

    is_scorable = expr(f"_explained AND abs(expected_salary) > {_NEGLIGIBLE_SALARY}")
    score = when(is_scorable, round_scaled(expr("salary / expected_salary"), 4))
    return (
        joined_df.withColumn("equity_score", score)
        .withColumn("status", pay_status("equity_score"))
        .drop("_cell", "_explained")
    )


def status_counts(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count underpaid, fair and overpaid rows per group in the output of ``equity_scores``."""
    count_exprs = [
        f"count_if(status = '{status}') AS {status}" for status in PAY_STATUSES
    ]
    agg_exprs = (
        *count_exprs,
        "count(equity_score) AS total",
        "try_divide(count_if(status = 'underpaid'), count(equity_score)) AS underpaid_share",
        "avg(equity_score) AS mean_equity_score",
    )
    return (
        scores_df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )


def with_fair_salary(scores_df: DataFrame) -> DataFrame:
    """Add ``fair_salary`` to the output of ``equity_scores``.

    Underpaid rows get the minimum fair salary and all others keep their current salary. A score
    exactly at the threshold counts as underpaid, so the target is one rounding step above it.
    """
    min_fair_salary = col("expected_salary") * round(PAY_STATUS_EDGES[0] + 0.0001, 4)
    fair_salary = when(expr(_UNDERPAID_CONDITION), min_fair_salary).otherwise(
        col("salary")
    )
    return scores_df.withColumn("fair_salary", fair_salary)


def remediation_cost(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the annual cost per group of raising the underpaid salaries in ``equity_scores``.

    ``cost_to_fair`` targets the minimum fair salary and ``cost_to_expected`` targets the expected
    salary. Non-positive salaries are treated as data errors rather than low pay, and are excluded.
    """
    underpaid_filter = f"FILTER (WHERE {_UNDERPAID_CONDITION})"
    agg_exprs = (
        "count(*) AS records",
        f"count(*) {underpaid_filter} AS underpaid",
        "sum(salary) AS payroll",
        f"zeroifnull(sum(fair_salary - salary) {underpaid_filter}) AS cost_to_fair",
        f"zeroifnull(sum(expected_salary - salary) {underpaid_filter}) AS cost_to_expected",
    )
    grouped = (
        with_fair_salary(scores_df)
        .filter("salary > 0")
        .dropna(subset=list(group_cols))
        .groupBy(*group_cols)
    )
    return grouped.agg(*map(expr, agg_exprs))


def adjusted_pay_gap(df: DataFrame) -> DataFrame:
    """Return one row with the raw and adjusted gender pay gaps, positive when women earn less.

    The adjusted gap is the gender effect in a least-squares model that controls for level and
    department. By the Frisch-Waugh theorem, it is derived from the residuals of salary and the
    female indicator after regressing on those controls. It is null if gender is collinear with
    them. Percentages are relative to the mean male salary. ``df`` may be pre-aggregated payroll.
    """
    require_columns(df, ("gender", "job_level"))
    factors = get_existing_columns(df, FACTORS)
    by_gender_df = aggregate_payroll(
        df.filter(col("gender").isin(MALE, FEMALE)), ["gender", *factors]
    )
    agg_exprs = (
        "sum(salary_count) AS size",
        "sum(salary_sum) AS pay",
        f"sum(IF(gender = '{FEMALE}', salary_count, 0)) AS women",
        f"sum(IF(gender = '{FEMALE}', salary_sum, 0)) AS women_pay",
    )
    cells_df = (
        by_gender_df.filter("salary_count > 0")
        .groupBy(*factors)
        .agg(*map(expr, agg_exprs))
    )
    targets = {"expected_pay": "pay", "expected_share": "women"}
    overall_df = fit_cells(cells_df, (), factors, "size", targets).selectExpr(
        "zeroifnull(sum(size - women)) AS count_male",
        "zeroifnull(sum(women)) AS count_female",
        "try_divide(sum(pay - women_pay), sum(size - women)) AS mean_male",
        "try_divide(sum(women_pay), sum(women)) AS mean_female",
        "sum(women * expected_pay - women_pay) AS shortfall",
        "sum(women * (1 - expected_share)) AS variation",
    )
    gap_sql = f"IF(variation > {_NEGLIGIBLE_VARIATION}, shortfall / variation, NULL)"
    return overall_df.selectExpr(
        "* EXCEPT (shortfall, variation)",
        "try_divide(100 * (mean_male - mean_female), mean_male) AS raw_gap_percent",
        f"{gap_sql} AS adjusted_gap",
        f"try_divide(100 * {gap_sql}, mean_male) AS adjusted_gap_percent",
    )
