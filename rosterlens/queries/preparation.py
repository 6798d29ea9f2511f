"""Preprocessing queries for typed rows: imputation, outliers, encoding, tenure and banding."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from rosterlens.functions.numbers import finite_or_null, flag, total
from rosterlens.operators import outliers, preparation
from rosterlens.operators.cleaning import MEDIAN_IMPUTATION_KEYS, clean_export
from rosterlens.operators.encoding import OneHotEncoding
from rosterlens.operators.imputation import fill_missing
from rosterlens.operators.validation import CATEGORY_FIELDS
from rosterlens.sources.tables import read_table


def preprocess_employees(
    spark: SparkSession, data_dir: str, report: Observation | None = None
) -> DataFrame:
    """Clean the export and add tenure, time since promotion, bands and rating summaries."""
    cleaned = clean_export(read_table(spark, data_dir, "employee_export"))
    prepared = preparation.prepare(cleaned.rows)
    return preparation.observe_band_headcounts(prepared, report or Observation())


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with medians and modes, and count the imputed values per employee."""
    mode_keys = dict.fromkeys(CATEGORY_FIELDS, ())
    columns = [*mode_keys, *MEDIAN_IMPUTATION_KEYS]
    imputed_count = total(flag(col(f"{name}_filled")) for name in columns).alias(
        "filled"
    )
    employees = read_table(spark, data_dir, "employees")
    return fill_missing(employees, MEDIAN_IMPUTATION_KEYS, mode_keys).select(
        "employee_id", *columns, imputed_count
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in salary, age and training hours using interquartile range (IQR) bounds."""
    cases = read_table(spark, data_dir, "attrition_cases")
    return outliers.iqr_outliers(cases, ["salary", "age", "training_hours"])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode level, department and gender as arrays, with labels in the column metadata."""
    employees = read_table(spark, data_dir, "employees")
    encoded = OneHotEncoding.fit(employees, CATEGORY_FIELDS).apply(employees)
    return encoded.select("employee_id", *[f"{name}_flags" for name in CATEGORY_FIELDS])


def employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's tenure, tenure band and months since their last promotion."""
    months_at_end_column = "months_since_promotion_at_end"
    tenure_columns = ("tenure_years", "tenure_months", "tenure_band")
    return (
        read_table(spark, data_dir, "employees")
        .transform(preparation.add_tenure)
        .transform(preparation.add_tenure_band)
        .transform(preparation.add_months_since_promotion)
        .transform(
            preparation.add_months_since_promotion,
            stop_at_term=True,
            name=months_at_end_column,
        )
        .select(
            "employee_id",
            *tenure_columns,
            "months_since_promotion",
            months_at_end_column,
        )
    )


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a salary quintile using exact cut points."""
    return preparation.add_salary_band(_read_salaries(spark, data_dir))


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a salary quintile using cut points estimated in a single pass."""
    salaries = _read_salaries(spark, data_dir)
    cut_points = preparation.salary_cut_points(salaries, exact=False)
    banded = preparation.add_salary_band(salaries, cut_points)
    return banded.withColumn(
        "cut_points", lit(cut_points or None).cast("array<double>")
    )


def band_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees in each tenure band and each salary band."""
    return (
        read_table(spark, data_dir, "employees")
        .transform(preparation.add_salary_band)
        .transform(preparation.add_tenure)
        .transform(preparation.add_tenure_band)
        .transform(preparation.band_headcounts)
    )


def _read_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    return employees.select("employee_id", finite_or_null("salary").alias("salary"))
