"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so only changed documents need to be tokenized: an insert adds its counts, a
delete subtracts them, and an update does both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    raise_error,
    struct,
    to_json,
    when,
)

from rosterlens.llm.common.buffers import iter_row_slices
from rosterlens.llm.common.columns import sanitize_text
from rosterlens.llm.tokens.encoding import Vocabulary
from rosterlens.runtime.workers import share_package_with_workers
from rosterlens.sources.stored_table import VersionedTable

KEY_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_bytes", "n_tokens")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in KEY_COLUMNS),
        *(f"{name} long" for name in MEASURES),
    ]
)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a non-null text column, without adding special tokens."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(vocabulary.encode(texts[row_slice])[1])
            for row_slice in iter_row_slices(texts)
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    share_package_with_workers()
    return count(text)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return byte and token counts per input row and tokenizer. Both are zero for null text."""
    counts = [
        struct(
            lit(v.version).alias("tokenizer"),
            token_count(sanitize_text(), v).alias("n_tokens"),
        )
        for v in vocabularies
    ]
    byte_count = octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return docs.select("doc_id", "source", "lang", byte_count, inline(array(*counts)))


def insert_delta(counts: DataFrame) -> DataFrame:
    """Build a delta that adds the given ``count_tokens`` rows. Rows are not deduplicated."""
    return _signed_counts(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Build a delta that subtracts the given rows. Needs only the stored counts, not the text."""
    return _signed_counts(counts, -1)


def update_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build a delta for documents whose text, source, language or tokenizer changed."""
    return delete_delta(old_counts).unionByName(insert_delta(new_counts))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals persisted in a directory and updated in batches with sequential IDs from 0.

    The batch ID and its totals are committed atomically when the write completes, so an
    interrupted job can safely replay its batches. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Read the latest totals, or those as of a batch. Null is a valid source or language."""
        return self._table.read(before=None if after_batch is None else after_batch + 1)

    def commit(self, batch_id: int, *deltas: DataFrame) -> bool:
        """Apply the deltas as one batch. Return False without reading data if already committed.

        Groups with no remaining documents are dropped. A batch that subtracts more than a group
        contains fails and leaves the totals unchanged.
        """
        expected_id = self._table.next_version()
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ValueError(f"Batch {batch_id} came before batch {expected_id}")

        grouped = reduce(DataFrame.unionByName, deltas, self.totals()).groupBy(
            *KEY_COLUMNS
        )
        totals = grouped.agg(*[F.sum(name).alias(name) for name in MEASURES])
        is_empty = col("n_documents") == 0
        is_invalid = (least(*MEASURES) < 0) | (is_empty & (greatest(*MEASURES) > 0))
        error_message = concat(
            lit("More was deleted than inserted: "), to_json(struct("*"))
        )
        should_keep = when(is_invalid, raise_error(error_message)).otherwise(~is_empty)
        self._table.replace(totals.filter(should_keep), batch_id)
        return True

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, KEY_COLUMNS, _SCHEMA)


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = [(sign * col(name)).cast("long").alias(name) for name in MEASURES]
    return counts.withColumn("n_documents", lit(1)).select(
        *KEY_COLUMNS, *signed_measures
    )
