"""One-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, lit, zeroifnull

from rosterlens.runtime.joins import join_group_stats
from rosterlens.runtime.summaries import coalesce_if_small, with_row_number, materialize


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoder.

    ``indicators`` maps each ``field`` and ``category`` to a 1-based ``position``. The mapping is
    stored as a DataFrame, so there is no limit on a column's cardinality.
    """

    indicators: DataFrame
    widths: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoding":
        """Index each string column's values in code-point order, dropping the first as reference."""
        categories_df = materialize(
            df.unpivot([], list(columns), "field", "category").dropna().distinct()
        )
        ranked_df = with_row_number(
            categories_df, "field", [col("category")], "rank"
        ).filter("rank > 1")
        indicators_df = materialize(
            ranked_df.selectExpr("field", "category", "rank - 1 AS position")
        )
        widths = dict(
            coalesce_if_small(indicators_df).groupBy("field").count().collect()
        )
        return cls(indicators_df, {column: widths.get(column, 0) for column in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a one-hot array ``<column>_flags`` for each fitted column.

        Null, reference and unseen values encode as all zeros. If the mapping is small enough to
        broadcast, ``categories`` is also stored in the column metadata so it persists on write.
        """
        for column, width in self.widths.items():
            indicators_df = self.indicators.filter(col("field") == column)
            lookup_df = materialize(
                indicators_df.select("position", "category").toDF("_position", column)
            )
            metadata = {}
            if lookup_df.isLocal():
                metadata["categories"] = [
                    category for _, category in sorted(lookup_df.collect())
                ]
            encoded = _one_hot_array(col("_position"), width).alias(
                f"{column}_flags", metadata=metadata
            )
            df = (
                join_group_stats(df, lookup_df, [column])
                .select("*", encoded)
                .drop("_position")
            )
        return df


def _one_hot_array(position: Column, width: int) -> Column:
    """Build a one-hot array by slicing a constant array that has a single 1 in the middle."""
    zeros = array_repeat(lit(0), width)
    start = width + 2 - zeroifnull(position)
    return F.slice(concat(zeros, array(lit(1)), zeros), start, width)
