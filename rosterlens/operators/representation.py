"""Gender representation across job levels."""

from pyspark.sql import DataFrame

from rosterlens.operators.contingency import with_independence_test
from rosterlens.operators.payroll import aggregate_payroll

_DIMENSIONS = ["gender", "job_level"]


def representation_by_level(records: DataFrame) -> DataFrame:
    """Return observed and expected counts by gender and level, with a chi-square independence test.

    Empty cells are included. The test is undefined for a single gender or level. ``records`` may be
    pre-aggregated.
    """
    counts = aggregate_payroll(
        records.dropna(subset=_DIMENSIONS), _DIMENSIONS
    ).selectExpr(*_DIMENSIONS, "records AS observed")
    return with_independence_test(counts, *_DIMENSIONS).selectExpr(
        *_DIMENSIONS,
        "observed",
        "expected",
        "bround(chi2, 4) AS chi2",
        "degrees_of_freedom",
        "bround(p_value, 4) AS p_value",
        "significant",
    )
