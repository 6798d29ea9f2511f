"""Fairness audit for any binary outcome, such as promotions, bonuses or dismissals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from rosterlens.config import Config
from rosterlens.operators.attrition import attrition_counts
from rosterlens.operators.fairness import (
    COLUMN_NOT_FOUND,
    RATIO_COLUMNS,
    CHI_SQUARE_COLUMNS,
    compare_groups,
)
from rosterlens.operators.preparation import add_tenure, add_tenure_band
from rosterlens.plans.reports import select_fields
from rosterlens.runtime.joins import join_skewed
from rosterlens.runtime.summaries import materialize
from rosterlens.sources.documents import Document, StreamedJsonObject, write_document
from rosterlens.sources.schemas import get_existing_columns, require_columns

_GROUP_COLUMNS = ("records", "positives", "rate")
_DIMENSION_COLUMNS = (*RATIO_COLUMNS, *CHI_SQUARE_COLUMNS, "compared_with")
_COMPARISON_COLUMNS = ("z_stat", "z_p_value")


def audit_outcome(
    df: DataFrame,
    outcome_col: str,
    dimensions: Sequence[str],
    output_path: str,
    compared_with: Mapping[str, str] | None = None,
) -> DataFrame:
    """Test for disparities in ``outcome_col`` across the groups of each dimension in a single scan.

    Returns one row per group and writes the results as JSON, overwriting any previous audit. Rows
    with an unknown outcome are excluded. Each group is also tested against a reference group: the
    one named in ``compared_with``, or the largest in its dimension by default. A missing dimension
    column produces an error entry in the JSON.
    """
    require_columns(df, [outcome_col])
    group_stats = compare_groups(
        attrition_counts(df, dimensions, outcome_col), dimensions, compared_with
    )
    renamed_df = group_stats.withColumnsRenamed(
        {"headcount": "records", "attritions": "positives"}
    )
    metric_cols = (*_GROUP_COLUMNS, *_DIMENSION_COLUMNS, *_COMPARISON_COLUMNS)
    audit_df = materialize(renamed_df.select("dimension", "group_value", *metric_cols))

    def get_group_metrics(row: Row) -> Document:
        return select_fields(row, *_GROUP_COLUMNS, *_COMPARISON_COLUMNS)

    def build_section(dimension: str) -> Document:
        if dimension not in df.columns:
            return {"error": COLUMN_NOT_FOUND}
        dimension_filter = col("dimension") == dimension
        dimension_stats = audit_df.filter(dimension_filter).first() or dict.fromkeys(
            _DIMENSION_COLUMNS
        )
        entries = StreamedJsonObject(
            audit_df, "group_value", get_group_metrics, dimension_filter
        )
        return {
            **select_fields(dimension_stats, *_DIMENSION_COLUMNS),
            "groups": entries,
        }

    document = {
        "outcome": outcome_col,
        "dimensions": {name: build_section(name) for name in dimensions},
    }
    write_document(df.sparkSession, document, output_path)
    return audit_df


def with_tenure_band(
    records: DataFrame, employees: DataFrame, config: Config
) -> DataFrame:
    """Add the employee's configured tenure band to each record; null for unmatched employees."""
    banded_df = add_tenure_band(
        add_tenure(employees, config.report_date), labels=config.tenure_bands
    )
    tenure_bands = banded_df.select(
        get_existing_columns(banded_df, ("employee_id", "tenure_band"))
    )
    return join_skewed(records, tenure_bands, ["employee_id"], "left")
