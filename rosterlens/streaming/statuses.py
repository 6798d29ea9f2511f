"""Track each employee's latest status in the state store and emit deltas for new versions."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, shiftright, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterlens.runtime.filesystem import Location
from rosterlens.runtime.workers import share_package_with_workers
from rosterlens.session import Settings
from rosterlens.sources.documents import read_document, write_document
from rosterlens.streaming.feed import StreamConfig

# Each state entry holds a bucket of up to 1,024 consecutive IDs. Spark calls into Python once per
# entry, and that overhead exceeds the cost of loading and storing this many statuses.
_ID_BITS_PER_ENTRY = 10
# Jobs with a checkpoint but no recorded state layout use 64 IDs per entry.
_DEFAULT_ID_BITS = 6
_STATUSES_PER_ARROW_BATCH = 640_000

_FIELDS = ["employee_id", "stamp", "department", "attrition"]
_STATE_SCHEMA = (
    "ids array<long>, stamps array<long>, departments array<string>, labels array<int>"
)
_DELTA_SCHEMA = "department string, headcount long, attritions long"
_UNKNOWN = -1


def entry_id_bits(feed: StreamConfig) -> int:
    """Return the number of low-order ID bits that a state entry spans.

    This determines the state key, so it is fixed on the first run.
    """
    path = feed.path("state_layout.json")
    if not feed.has_started():
        write_document(feed.spark, {"id_bits_per_entry": _ID_BITS_PER_ENTRY}, path)
    elif not Location(feed.spark, path).exists():
        return _DEFAULT_ID_BITS
    return read_document(feed.spark, path)["id_bits_per_entry"]


def get_arrow_batch_settings(id_bits: int) -> Settings:
    """Return settings that limit the Arrow batch size according to the state entry size.

    Each input row may send a whole entry to Python, so larger entries need smaller batches.
    """
    return {
        "spark.sql.execution.arrow.maxRecordsPerBatch": _STATUSES_PER_ARROW_BATCH
        >> id_bits
    }


def compute_status_deltas(
    versions_df: DataFrame, id_bits: int = _DEFAULT_ID_BITS
) -> DataFrame:
    """Return a stream of signed deltas to each department's ``headcount`` and ``attritions``.

    A newer version retracts the stored version's contribution; stale and duplicate versions are
    ignored. A micro-batch accesses only the state entries of the employees it contains. Each entry
    spans ``2 ** id_bits`` IDs, which must not change for the lifetime of a checkpoint.
    """
    share_package_with_workers()
    valid_df = versions_df.dropna(subset=["employee_id", "exported_at"]).select(
        shiftright("employee_id", id_bits).alias("entry"),
        "employee_id",
        unix_micros("exported_at").alias("stamp"),
        "department",
        coalesce("attrition", lit(_UNKNOWN)).alias("attrition"),
    )
    return valid_df.groupBy("entry").applyInPandasWithState(
        _update_status_state,
        _DELTA_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _update_status_state(
    entry: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_id = (
        {row[0]: row for row in zip(*state.get, strict=True)} if state.exists else {}
    )
    count_deltas = Counter()
    for batch in batches:
        for record in zip(*(batch[name].tolist() for name in _FIELDS), strict=True):
            previous = latest_by_id.get(record[0])
            if previous is None or record[1] > previous[1]:
                latest_by_id[record[0]] = record
                count_deltas[record[2:]] += 1
                count_deltas.subtract([previous[2:]] if previous else [])
    if count_deltas:
        state.update(tuple(map(list, zip(*latest_by_id.values(), strict=True))))
    delta_rows = [
        (department, delta, delta * attrition)
        for (department, attrition), delta in count_deltas.items()
        if delta and department is not None and attrition != _UNKNOWN
    ]
    if delta_rows:
        yield pd.DataFrame(
            delta_rows, columns=["department", "headcount", "attritions"]
        )
