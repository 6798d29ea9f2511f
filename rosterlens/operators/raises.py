"""Salary changes between the master table and the record versions in an export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, when

from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators.cleaning import parse_fields
from rosterlens.operators.quantiles import describe
from rosterlens.operators.repeats import get_latest_per_key
from rosterlens.runtime.joins import join_lookup
from rosterlens.runtime.scratch import stage
from rosterlens.runtime.summaries import materialize
from rosterlens.sources.schemas import EXPORT_KEY, require_columns
from rosterlens.vocabulary import MALE


def salary_periods(employees: DataFrame, export: DataFrame) -> DataFrame:
    """Build an SCD Type 2 salary history, with one row per employee and numbered ``period``.

    The master table's salary comes first and has a null ``valid_from``. Versions without a
    parseable salary are ignored. ``raise_percent`` is the change from the previous salary, if that
    was positive. Resent rows are deduplicated before the shuffle, so the window sorts at most one
    row per employee and export.
    """
    require_columns(employees, ("employee_id", "salary"))
    require_columns(export, (*EXPORT_KEY, "salary"))
    initial_salaries = employees.select(
        "employee_id", finite_or_null("salary").alias("salary")
    )
    versions = parse_fields(export.select(*EXPORT_KEY, "salary")).dropna().distinct()
    history = versions.unionByName(initial_salaries.dropna(), allowMissingColumns=True)

    window = Window.partitionBy("employee_id").orderBy("exported_at")
    salary = col("salary")
    previous_salary = col("previous")
    lagged_df = history.withColumn("previous", lag(salary).over(window))
    return lagged_df.filter(~salary.eqNullSafe(previous_salary)).select(
        "employee_id",
        row_number().over(window).alias("period"),
        salary,
        col("exported_at").alias("valid_from"),
        lead("exported_at").over(window).alias("valid_to"),
        when(previous_salary > 0, _raise_percent(previous_salary, salary)).alias(
            "raise_percent"
        ),
    )


def raises_by_gender(
    employees: DataFrame, export: DataFrame, baseline_gender: str = MALE
) -> DataFrame:
    """Summarize raises by gender, overall and per level, using the latest exported salaries.

    Includes active employees with a positive salary in both tables, whether or not it increased.
    ``median_gap_points`` is the median raise of ``baseline_gender`` minus the row's median raise.
    """
    require_columns(employees, ("employee_id", "gender", "level", "salary"))
    require_columns(export, (*EXPORT_KEY, "salary", "is_active"))
    versions = export.select(*EXPORT_KEY, "salary", "is_active")
    latest_df = parse_fields(
        get_latest_per_key(versions, ["employee_id"], "exported_at")
    )
    new_salaries = latest_df.filter("is_active AND salary > 0").selectExpr(
        "employee_id", "salary AS after"
    )
    eligible_df = employees.filter(finite_or_null("salary") > 0).filter(
        "gender IS NOT NULL"
    )
    raise_pct = _raise_percent(col("salary"), col("after")).alias("percent")
    raises = stage(
        eligible_df.join(new_salaries, "employee_id").select(
            "gender", "level", raise_pct
        )
    ).rows

    scopes_sql = "stack(2, 'all', 'all', 'level', level) AS (scope, level)"
    keys = ["scope", "level"]
    buckets = {"raised": "value > 0"}
    scoped_raises = raises.selectExpr(scopes_sql, "gender", "percent")
    stats = materialize(
        describe(scoped_raises, "percent", [*keys, "gender"], buckets=buckets)
    )
    baselines = materialize(
        stats.filter(col("gender") == baseline_gender).selectExpr(
            *keys, "median AS base_median"
        )
    )
    return join_lookup(stats, baselines, keys).selectExpr(
        *keys,
        "gender",
        "count AS headcount",
        "raised",
        "mean AS mean_raise_percent",
        "median AS median_raise_percent",
        "base_median - median AS median_gap_points",
    )


def _raise_percent(old_salary: Column, new_salary: Column) -> Column:
    return 100 * (new_salary - old_salary) / old_salary
