"""Random samples for planning later steps, collected during an existing scan."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_list, rand, struct, when

from rosterlens.functions.names import verbatim
from rosterlens.runtime.limits import max_lookup_rows
from rosterlens.runtime.summaries import create_local_table


class ObservedSample:
    """A sample of about ``min(size, max_lookup_rows)`` rows from a table of ``row_count`` rows.

    ``watched`` contains all input rows. The first action on it collects the sample.
    """

    def __init__(self, rows: DataFrame, row_count: int, size: int):
        fraction = min(size, max_lookup_rows(rows.sparkSession)) / max(row_count, 1)
        sample_agg = collect_list(
            when(col("_drawn"), struct(*map(verbatim, rows.columns)))
        )
        flagged = rows.withColumn("_drawn", rand(seed=0) < fraction)
        self._observation = Observation()
        self.watched = flagged.observe(
            self._observation, sample_agg.alias("rows")
        ).drop("_drawn")

    def rows(self) -> DataFrame:
        """Return the sample, blocking until an action on ``watched`` has completed."""
        sampled_rows = self._observation.get["rows"]
        return create_local_table(
            self.watched.sparkSession, sampled_rows, self.watched.schema
        )
