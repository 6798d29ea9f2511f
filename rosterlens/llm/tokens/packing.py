"""Best-fit packing of documents into training sequences, using a histogram of lengths.

The plan size depends only on the sequence length, not on the corpus size (Krell et al., 2021).
The resulting sequences match best-fit decreasing over all pieces exactly (Ding et al., 2024).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from rosterlens.functions.names import verbatim
from rosterlens.llm.common.buffers import sizes_to_offsets, iter_row_slices
from rosterlens.llm.common.columns import unique_column_name, sanitize_text
from rosterlens.llm.common.offsets import choose_bucket_count, with_cumulative_offset
from rosterlens.llm.common.steps import with_join_hint, materialize
from rosterlens.llm.tokens.encoding import ID_TYPE, Vocabulary
from rosterlens.runtime.summaries import create_local_table
from rosterlens.runtime.workers import share_package_with_workers

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


class Slots(NamedTuple):
    """Slot assignment for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The slots span consecutive sequences, with ``per_sequence`` in each, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    number: int


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``max_length``.

    The first piece holds the remainder and the rest are full length. Each output row has the
    ``piece`` index, its ``start`` offset in the document, its ``length``, and the token ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the EOS token. Input rows are not
    deduplicated.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                ids, offsets = vocabulary.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    share_package_with_workers()
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, which also randomizes
    the corpus order, and fill the planned slots by rank. Duplicate pieces each get their own slot.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset")).rows
    histogram = dict(pieces.groupBy("length").count().take(max_length + 1))
    plan = plan_slots(histogram, max_length)

    length = col("length")
    rank_col = unique_column_name(pieces, "rank")
    slots_col = unique_column_name(pieces, "slots")
    bucket_counts = [
        choose_bucket_count(histogram.get(size, 0)) for size in range(max_length + 1)
    ]
    ranked = with_cumulative_offset(
        pieces,
        rank_col,
        group="length",
        draw=xxhash64("doc_id", "piece"),
        lanes=get(
            expr(f"array({', '.join(map(str, bucket_counts))})"), length.cast("int")
        ),
        weight=lit(1),
    )
    schema = ", ".join(f"{name} long" for name in Slots._fields)
    plan_df = with_join_hint(
        create_local_table(pieces.sparkSession, plan, schema), len(plan)
    )
    slots = col(slots_col)
    slot_index = col(rank_col) - col(slots_col).first_rank
    join_condition = (
        (length == slots["length"])
        & (slot_index >= 0)
        & (col(rank_col) < slots.end_rank)
    )
    return ranked.join(
        plan_df.select(struct("*").alias(slots_col)), join_condition
    ).select(
        *map(verbatim, pieces.columns),
        (
            slots.first_sequence + call_function("div", slot_index, slots.per_sequence)
        ).alias("sequence_id"),
        (slots.offset + slot_index % slots.per_sequence * length).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, document IDs and their start offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], max_length: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram, filling equal-capacity sequences in bulk."""
    if not all(length and 0 < length <= max_length for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {max_length} tokens")
    plan = []
    groups_by_capacity = [_SequenceGroup(max_length, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            capacity, first_id, group_size = groups_by_capacity.pop(
                bisect_left(groups_by_capacity, (length,))
            )
            per_sequence = min(capacity // length, count - rank)
            filled = min(group_size, (count - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + filled * per_sequence,
                    first_id,
                    per_sequence,
                    max_length - capacity,
                )
            )
            rank += filled * per_sequence
            insort(
                groups_by_capacity,
                _SequenceGroup(capacity - per_sequence * length, first_id, filled),
            )
            if filled < group_size:
                insort(
                    groups_by_capacity,
                    _SequenceGroup(capacity, first_id + filled, group_size - filled),
                )
    return plan


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    piece_lengths = np.where(
        piece_index == 0, (doc_lengths[doc_index] - 1) % max_length + 1, max_length
    )
    offsets = sizes_to_offsets(piece_lengths)
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_index],
        "length": piece_lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_index), buffers).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
