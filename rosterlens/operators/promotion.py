"""Promotion rates by gender, with significance tests for the difference between men and women."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rosterlens.functions.significance import two_proportion_z, two_sided_normal_tail
from rosterlens.operators.payroll import recently_promoted, aggregate_payroll
from rosterlens.runtime.summaries import create_local_table
from rosterlens.vocabulary import FEMALE, MALE

_RATES_SCHEMA = (
    "gender string, promotion_rate double, promoted_count bigint, total_count bigint"
)
_COUNTS = ("male_promoted", "male_total", "female_promoted", "female_total")


def promotion_rates(records: DataFrame) -> DataFrame:
    """Return the percentage of each gender that was promoted. ``records`` may be pre-aggregated.

    Uses the ``promoted`` flag if the column exists, otherwise a recent ``years_since_promotion``.
    The result is empty if neither column exists.
    """
    gender_stats = aggregate_payroll(records.filter("gender IS NOT NULL"), ["gender"])
    if "promotion_known" not in gender_stats.columns:
        return create_local_table(records.sparkSession, [], _RATES_SCHEMA)
    return gender_stats.filter("promotion_known > 0").selectExpr(
        "gender",
        "bround(100 * promotion_count / promotion_known, 2) AS promotion_rate",
        "promotion_count AS promoted_count",
        "promotion_known AS total_count",
    )


def promotion_tests(
    records: DataFrame,
    group_labels: tuple[str, str] = (MALE, FEMALE),
    group_col: str = "gender",
) -> DataFrame:
    """Run a pooled two-proportion z-test of men against women for each available promotion basis.

    ``group_labels`` selects the two values of ``group_col`` to compare, such as 'M' and 'F'.
    The ``promoted`` basis uses records with a non-null flag; ``within_2_years`` uses all records.
    """
    flags_by_basis = {}
    if "promoted" in records.columns:
        flags_by_basis["promoted"] = col("promoted").try_cast("boolean")
    if "years_since_promotion" in records.columns:
        flags_by_basis["within_2_years"] = recently_promoted()

    if flags_by_basis:
        basis_structs = []
        for basis, promoted in flags_by_basis.items():
            men, women = (
                when(col(group_col) == label, promoted) for label in group_labels
            )
            count_aggs = (count_if(men), count(men), count_if(women), count(women))
            basis_structs.append(struct(lit(basis), *count_aggs))
        counts = records.agg(array(*basis_structs).alias("bases")).select(
            inline("bases")
        )
    else:
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNTS)
        counts = create_local_table(
            records.sparkSession, [], f"basis string, {counts_schema}"
        )

    z_scores = counts.toDF("basis", *_COUNTS).withColumn(
        "z", two_proportion_z(*map(col, _COUNTS))
    )
    rounded_stats = {
        "z_stat": bround("z", 4),
        "p_value": bround(two_sided_normal_tail("z"), 4),
    }
    return z_scores.withColumns(rounded_stats).drop("z")
