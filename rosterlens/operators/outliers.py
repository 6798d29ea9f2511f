"""Outlier detection using the interquartile range (IQR)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators.quantiles import Measure, describe_together


def iqr_outliers(
    df: DataFrame,
    measures: Sequence[str],
    key: str = "employee_id",
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return one row per key and measure whose finite value lies strictly outside the Tukey fences.

    The fences are ``Q1 - iqr_multiplier * IQR`` and ``Q3 + iqr_multiplier * IQR``.
    """
    quartiles = {
        name: Measure(name, quantiles={"q1": 0.25, "q3": 0.75}) for name in measures
    }
    stats = describe_together(df, quartiles)

    def build_fence_struct(name: str) -> Column:
        q1, q3 = (
            lit(value).cast("double")
            for value in stats[name].select("q1", "q3").first()
        )
        return struct(
            lit(name).alias("measure"),
            finite_or_null(name).alias("value"),
            (q1 - (q3 - q1) * iqr_multiplier).alias("lower_fence"),
            (q3 + (q3 - q1) * iqr_multiplier).alias("upper_fence"),
        )

    return (
        df.select(key, inline(array(*map(build_fence_struct, measures))))
        .filter("value NOT BETWEEN lower_fence AND upper_fence")
        .withColumn("side", expr("IF(value < lower_fence, 'low', 'high')"))
    )
