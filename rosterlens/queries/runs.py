"""End-to-end pipelines over the raw export."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans.runs import run_analysis, run_full, run_training
from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.tables import table_path


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich, report and train; return the enriched rows read back from the CSV output."""
    output_dir = create_scratch_dir(spark, "full").path
    return run_full(spark, table_path(data_dir, "employee_export"), output_dir).enriched


def analyze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the descriptive and fairness reports; return attrition and test results per group."""
    output_dir = create_scratch_dir(spark, "analysis").path
    return run_analysis(
        spark, table_path(data_dir, "employee_export"), output_dir
    ).groups


def train_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the classifier on the export; return its key metrics as one row."""
    output_dir = create_scratch_dir(spark, "training").path
    return run_training(
        spark, table_path(data_dir, "employee_export"), output_dir
    ).headline(spark)
