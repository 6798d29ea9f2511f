"""Shared streaming infrastructure: a file source, checkpointing and fault-tolerant sinks."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rosterlens.config import Config
from rosterlens.runtime.filesystem import Location, join_path, require_location
from rosterlens.session import configured, copy_session
from rosterlens.sources.schemas import Schema, schema_to_ddl
from rosterlens.sources.stored_table import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Every shuffle partition commits a state file in every micro-batch, even if it is empty.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started streaming query. ``result`` reads the current output table."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class StreamConfig:
    """The source, output location, trigger and settings of a streaming job.

    ``source`` is a landing directory for Parquet files, or a single file. ``folder`` holds the
    job's checkpoint and tables; restarting with the same folder resumes from the checkpoint. With
    a trigger ``interval`` such as '5 minutes' the job keeps running; without one, it processes the
    available files and stops. A backlog is split into micro-batches of about ``batch_bytes``. The
    stream runs in an isolated session, so its settings do not affect other queries.
    """

    spark: SparkSession
    source: str
    folder: str
    interval: str | None = None
    batch_bytes: int = 64 * 1024**3
    config: Config = Config()

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def has_started(self) -> bool:
        """Return whether the job has a checkpoint to resume from."""
        return Location(self.spark, self.path("checkpoint")).exists()

    def read(self, schema: Schema) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        source = str(self.source)
        if require_location(self.spark, source).is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            source = re.sub(r"[^/]+$", r"{\g<0>}", source)
        reader = self._own_session.readStream.schema(schema_to_ddl(schema))
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(source)

    def read_so_far(self, schema: Schema) -> DataFrame:
        """Read the currently available source files as a batch DataFrame."""
        source = require_location(self.spark, self.source).path
        return self.spark.read.schema(schema_to_ddl(schema)).parquet(source)

    def append(self, rows: DataFrame) -> RunningJob:
        """Append rows to the ``result`` Parquet table with exactly-once semantics."""
        path = self.path("result")
        query = self._start(rows.writeStream.format("parquet").option("path", path))
        return RunningJob(
            query, lambda: self.spark.read.schema(rows.schema).parquet(path)
        )

    def upsert(
        self, aggregated_df: DataFrame, key: Sequence[str], few_keys: bool = False
    ) -> RunningJob:
        """Upsert the changed rows of a streaming aggregation into the versioned ``result`` table.

        Set ``few_keys`` when key cardinality is low and does not grow with data volume.
        """
        table = self.result_table(key, aggregated_df.schema)
        writer = aggregated_df.writeStream.outputMode("update")
        return self.maintain(table, writer, table.upsert, few_keys)

    def result_table(
        self, key: Sequence[str], schema: StructType | str
    ) -> VersionedTable:
        snapshots_kept = self.config.output.snapshots_kept
        return VersionedTable(
            self.spark, self.path("result"), key, schema, snapshots_kept=snapshots_kept
        )

    def maintain(
        self,
        table: VersionedTable,
        writer: DataStreamWriter,
        store: Callable[[DataFrame, int], None],
        few_keys: bool = False,
    ) -> RunningJob:
        """Write each micro-batch idempotently via ``store``, using its batch ID as the version."""
        sink = writer.foreachBatch(partial(_write_batch_idempotently, table, store))
        return RunningJob(self._start(sink, few_keys), table.read)

    def _start(
        self, writer: DataStreamWriter, few_keys: bool = False
    ) -> StreamingQuery:
        """Start the query, keeping unbounded state on disk in RocksDB unless a provider is set."""
        state_provider = self.spark.conf.get(f"{_STATE_STORE}.providerClass", None)
        settings = (
            _SMALL_STATE_CONF
            if few_keys
            else {} if state_provider else _ROCKSDB_STATE_CONF
        )
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with configured(self._own_session, settings):
            return writer.trigger(**trigger_options).start(
                checkpointLocation=self.path("checkpoint")
            )

    @cached_property
    def _own_session(self) -> SparkSession:
        return copy_session(self.spark)


def _write_batch_idempotently(
    table: VersionedTable,
    store: Callable[[DataFrame, int], None],
    rows: DataFrame,
    batch: int,
) -> None:
    """Write a micro-batch unless it has already been committed.

    A committed batch replayed after a restart goes to the no-op sink so its state still advances.
    """
    if batch < table.next_version():
        rows.write.format("noop").mode("append").save()
    else:
        store(rows, batch)
