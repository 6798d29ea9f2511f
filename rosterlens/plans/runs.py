"""Jobs that process a raw employee export: full, analyze and train.

Path arguments override the configuration. Every output is fully overwritten, so a job is safe to
rerun, even after an interruption.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.config import Config, load_job_config
from rosterlens.functions.names import verbatim
from rosterlens.model.assessment import Training, assess
from rosterlens.operators import preparation
from rosterlens.operators.attrition import DIMENSIONS, LABELLED_PREDICATE
from rosterlens.operators.baselines import (
    Baselines,
    ProfileColumns,
    mean_aggregates,
    build_median_measures,
)
from rosterlens.operators.cleaning import clean_export
from rosterlens.operators.fairness import compute_dimension_stats
from rosterlens.operators.features import (
    ALL_BASELINES,
    ATTRITION_FEATURES,
    add_features,
    computable_features,
)
from rosterlens.operators.quantiles import StatsByMeasure, Measure, describe_together
from rosterlens.plans import reports
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.scratch import lasting_scratch, scratch_scope
from rosterlens.runtime.summaries import materialize
from rosterlens.sources.documents import Document, write_document
from rosterlens.sources.schemas import EMPLOYEE_EXPORT, EXPORT_KEY, require_columns
from rosterlens.sources.tables import (
    read_csv,
    read_input,
    require_no_path_overlap,
    write_csv,
)

log = logging.getLogger(__name__)

# Output paths, relative to the output directory.
ENRICHED_DIR = "enriched"
ANALYTICS_SUMMARY_FILE = "analytics_summary.json"
EQUITY_ANALYSIS_FILE = "equity_analysis.json"
MODEL_METRICS_FILE = "model_metrics.json"
MODEL_FILE = "attrition_model.json"

# Feature input columns in the prepared export.
PREPARED_COLUMNS = ProfileColumns(
    level="level",
    ratings=preparation.RATING_COLUMNS,
    months_since_promotion="months_since_promotion",
    manager_changes="manager_changes",
)

# Columns of the enriched export used to train the classifier.
EXPORT_FEATURES = (
    "tenure_years",
    "salary",
    "satisfaction_score",
    "manager_changes_2yr",
    "recent_rating",
    "rating_trend",
    "avg_rating",
    "rating_volatility",
    "promotion_gap_flag",
    "salary_vs_dept_avg",
    "attrition_risk_score",
)

# Required and ignored export columns for each job.
_ANALYSIS_REQUIRED_COLUMNS = (
    "is_active",
    "department",
    "hire_date",
    "salary",
    "satisfaction_score",
    "rating_3",
)
_FULL_RUN_REQUIRED_COLUMNS = (
    *_ANALYSIS_REQUIRED_COLUMNS,
    "employee_id",
    "level",
    "rating_1",
    "rating_2",
    "last_promotion_date",
    "manager_changes",
)
_TRAINING_REQUIRED_COLUMNS = ("is_active",)
_PASSTHROUGH_COLUMNS = ("notes", "manager_id", "last_shared_scans_date")
_ANALYSIS_IGNORED_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    *EXPORT_KEY,
    "rating_1",
    "rating_2",
    "manager_changes",
)
_TRAINING_IGNORED_COLUMNS = (*_PASSTHROUGH_COLUMNS, "gender")

_REPORT_MEASURES = reports.report_measures(rating="rating_3", where=LABELLED_PREDICATE)


class AnalysisResult(NamedTuple):
    """The descriptive and fairness reports, plus a table of group metrics and test results."""

    analytics_summary: Document
    equity_analysis: Document
    groups: DataFrame


@dataclass(frozen=True)
class FullRunResult:
    """Outputs of a full run. ``enriched`` is read back from the CSV, or is None if not saved."""

    enriched: DataFrame | None
    analysis: AnalysisResult
    training: Training
    output_dir: str


def run_full(
    spark: SparkSession,
    input_path: str | None = None,
    output_dir: str | None = None,
    config: Config | str | None = None,
) -> FullRunResult:
    """Clean and enrich an export, write it as CSV, build the reports and train the classifier."""
    config = load_job_config(spark, config, input_path, output_dir)
    require_no_path_overlap(
        spark, config.data.input_path, join_path(config.output.output_dir, ENRICHED_DIR)
    )
    measures = build_median_measures(ALL_BASELINES, PREPARED_COLUMNS) | {
        "cuts": preparation.SALARY_CUT_POINTS_MEASURE
    }
    with _load_labelled_rows(spark, config, _FULL_RUN_REQUIRED_COLUMNS) as rows:
        stats, aggregates_df = _compute_shared_aggregates(
            rows, measures, mean_aggregates(rows, PREPARED_COLUMNS)
        )
        jobs = [
            partial(_enrich_and_train, rows, config, stats, aggregates_df),
            partial(_analyse, rows, config, stats, aggregates_df),
        ]
        (enriched_df, training), analysis = run_concurrently(spark, jobs)
    return FullRunResult(enriched_df, analysis, training, config.output.output_dir)


def run_analysis(
    spark: SparkSession,
    input_path: str | None = None,
    output_dir: str | None = None,
    config: Config | str | None = None,
) -> AnalysisResult:
    """Write the descriptive and fairness reports for employees with a known attrition status."""
    config = load_job_config(spark, config, input_path, output_dir)
    with _load_labelled_rows(
        spark, config, _ANALYSIS_REQUIRED_COLUMNS, _ANALYSIS_IGNORED_COLUMNS
    ) as rows:
        return _analyse(rows, config, *_compute_shared_aggregates(rows, {}, []))


def run_training(
    spark: SparkSession,
    input_path: str | None = None,
    output_dir: str | None = None,
    config: Config | str | None = None,
) -> Training:
    """Train and cross-validate the classifier on the features computable from the export."""
    config = load_job_config(spark, config, input_path, output_dir)
    with _load_labelled_rows(
        spark, config, _TRAINING_REQUIRED_COLUMNS, _TRAINING_IGNORED_COLUMNS
    ) as rows:
        return _train(rows, config)


@contextmanager
def _load_labelled_rows(
    spark: SparkSession,
    config: Config,
    needs: Sequence[str],
    ignores: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the cleaned export with date-derived columns and the attrition label.

    Its scratch tables are available only until the context exits.
    """
    export_df = read_input(
        spark, config.data.input_path, EMPLOYEE_EXPORT, config.data.line_breaks
    )
    require_columns(export_df, needs)
    with scratch_scope():
        yield (
            clean_export(export_df, config.report_date, ignores)
            .rows.transform(preparation.add_tenure, config.report_date)
            .transform(preparation.add_months_since_promotion, config.report_date)
            .transform(preparation.add_tenure_band, labels=config.tenure_bands)
            .transform(preparation.add_attrition)
        )


def _compute_shared_aggregates(
    rows: DataFrame, extra_measures: dict[str, Measure], extra_aggs: Sequence[Column]
) -> tuple[StatsByMeasure, DataFrame]:
    """Compute the reports' medians and grouped sums, plus any extra measures and aggregates."""
    column_aliases = {
        "employee_satisfaction": "satisfaction_score",
        "years_at_company": "tenure_years",
    }
    cases = rows.withColumns(
        {alias: col(source) for alias, source in column_aliases.items()}
    )
    jobs = [
        partial(describe_together, rows, _REPORT_MEASURES | extra_measures),
        partial(reports.tally_cases, cases, *extra_aggs),
    ]
    return tuple(run_concurrently(rows.sparkSession, jobs))


def _enrich_and_train(
    rows: DataFrame, config: Config, figures: StatsByMeasure, tally: DataFrame
) -> tuple[DataFrame | None, Training]:
    baselines = Baselines.measure(
        rows, ALL_BASELINES, PREPARED_COLUMNS, figures=figures, tally=tally
    )
    if not config.output.save_csv:
        return None, _train(rows, config, baselines)
    feature_config = config.feature_engineering
    enriched_dir = join_path(config.output.output_dir, ENRICHED_DIR)
    banded_df = preparation.add_salary_band(
        rows, preparation.extract_cut_points(figures["cuts"])
    )
    features_df = add_features(
        banded_df, ATTRITION_FEATURES, feature_config, PREPARED_COLUMNS, baselines
    )
    jobs = [
        lambda: _save_enriched(features_df, enriched_dir),
        lambda: _train(rows, config, baselines),
    ]
    return tuple(run_concurrently(rows.sparkSession, jobs))


def _save_enriched(features_df: DataFrame, output_dir: str) -> DataFrame:
    derived_columns = ["salary_band", "attrition", *ATTRITION_FEATURES]
    base_columns = [
        verbatim(name) for name in features_df.columns if name not in derived_columns
    ]
    enriched_df = features_df.select(*base_columns, *derived_columns)
    write_csv(enriched_df, output_dir)
    log.info("Wrote %s", output_dir)
    return read_csv(features_df.sparkSession, output_dir, dict(enriched_df.dtypes))


def _analyse(
    rows: DataFrame, config: Config, figures: StatsByMeasure, tally: DataFrame
) -> AnalysisResult:
    spark, output_dir, tally = (
        rows.sparkSession,
        config.output.output_dir,
        materialize(tally.filter(LABELLED_PREDICATE)),
    )

    def write_analytics_summary() -> Document:
        summary = reports.build_summary_from_aggregates(
            rows, tally, figures, config.tenure_bands
        )
        write_document(spark, summary, join_path(output_dir, ANALYTICS_SUMMARY_FILE))
        return summary

    def write_equity_analysis() -> tuple[Document, DataFrame]:
        counts_df = materialize(reports.group_counts(tally))
        dimension_stats_df = materialize(compute_dimension_stats(counts_df, DIMENSIONS))
        equity_analysis = reports.build_equity_analysis(
            counts_df, dimension_stats_df, rows.columns
        )
        write_document(
            spark, equity_analysis, join_path(output_dir, EQUITY_ANALYSIS_FILE)
        )
        return equity_analysis, reports.build_group_table(counts_df, dimension_stats_df)

    # High-cardinality results are backed by scratch tables, which the caller reads after the job.
    with lasting_scratch():
        summary, (equity_analysis, groups_df) = run_concurrently(
            spark, [write_analytics_summary, write_equity_analysis]
        )
    return AnalysisResult(summary, equity_analysis, groups_df)


def _train(
    rows: DataFrame, config: Config, baselines: Baselines | None = None
) -> Training:
    spark = rows.sparkSession
    feature_config = config.feature_engineering
    enabled_features = [
        name for name in EXPORT_FEATURES if name not in feature_config.switched_off()
    ]
    engineered_features = computable_features(rows, enabled_features, PREPARED_COLUMNS)
    cases = add_features(
        rows, engineered_features, feature_config, PREPARED_COLUMNS, baselines
    )
    # Use all columns as the key if the export is missing any key column.
    key_columns = EXPORT_KEY if set(EXPORT_KEY) <= set(rows.columns) else rows.columns
    training = assess(cases, enabled_features, config.model, key_columns)
    training.model.save(spark, join_path(config.output.output_dir, MODEL_FILE))
    write_document(
        spark, training.metrics, join_path(config.output.output_dir, MODEL_METRICS_FILE)
    )
    return training
