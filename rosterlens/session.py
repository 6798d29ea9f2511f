"""SparkSession helpers and default settings tuned for this package's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

# These do not affect results, so the library also works with an externally created session.
_SETTINGS: Settings = {
    "spark.ui.enabled": False,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE choose a shuffled hash join over sort-merge when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # By default, quantile sketches fall back to sort-based aggregation at 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 512,
    # A full run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": 1000,
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    name: str = "rosterlens",
    master: str | None = None,
    settings: Settings | None = None,
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, spark-submit sets it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def copy_session(spark: SparkSession) -> SparkSession:
    """Create a new session with an independent copy of the given session's settings."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A setting that is rejected at runtime has no effect on the original session either.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def configured(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
