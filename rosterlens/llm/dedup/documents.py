"""Near-duplicate document detection using SuperMinHash."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    when,
)
from xxhash import xxh3_128_digest

from rosterlens.functions.names import verbatim
from rosterlens.llm.common.buffers import splitmix64, iter_row_slices
from rosterlens.llm.common.columns import sanitize_text
from rosterlens.llm.common.steps import (
    delete_staged,
    as_lookup_table,
    with_join_hint,
    materialize,
)
from rosterlens.llm.dedup.bitmaps import BITMAP_WORDS, may_reach_threshold
from rosterlens.llm.dedup.components import with_component
from rosterlens.llm.dedup.linking import cluster_near_duplicates
from rosterlens.llm.dedup.superminhash import (
    SIGNATURE_SIZE,
    compute_shingle_sets,
    signatures,
)
from rosterlens.runtime.workers import share_package_with_workers

_DIGEST_BYTES = 16
_BITMAP_BITS = 64 * BITMAP_WORDS
_WORDS_PER_BIT_PLANE = SIGNATURE_SIZE // 64
# The sketch prefilter only rejects pairs that miss the threshold by this many standard deviations.
_SKETCH_DEVIATIONS = 5.5


@dataclass(frozen=True)
class DocumentSimilarity:
    """Match near-duplicate documents by the Jaccard similarity of their word shingles.

    The 256 signature slots are split into LSH bands of ``band_rows`` slots. With the defaults, the
    probability that a pair shares no band is about 1e-6 at the threshold and 1e-9 at 0.8.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    band_rows: int = 5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.band_rows <= SIGNATURE_SIZE:
            raise ValueError(
                f"shingle_words must be positive, and band_rows from 1 to {SIGNATURE_SIZE}"
            )
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")

    def signatures(self, texts: DataFrame) -> DataFrame:
        """Return each text's shingle count, 128-bit shingle set digest and one bucket per band."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            used_slots = SIGNATURE_SIZE - SIGNATURE_SIZE % self.band_rows
            for ids, shingle_sets in self._sets(batches):
                bands = splitmix64(signatures(shingle_sets)[:, :used_slots]).reshape(
                    len(shingle_sets), -1, self.band_rows
                )
                columns = {
                    "id": ids,
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        [xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
                        pa.binary(),
                    ),
                    "buckets": _to_list_array(bands.sum(axis=2)),
                }
                yield pa.record_batch(columns)

        schema = "id long, n_shingles long, digest binary, buckets array<long>"
        return texts.mapInArrow(compute_signatures, schema)

    def shingles(self, texts: DataFrame) -> DataFrame:
        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingle_sets in self._sets(batches):
                doc_ids = np.repeat(
                    ids.to_numpy(), [len(shingle_set) for shingle_set in shingle_sets]
                )
                hashes = np.concatenate(shingle_sets).view(np.int64)
                yield pa.record_batch({"id": doc_ids, "shingle": hashes})

        return texts.mapInArrow(explode_shingles, "id long, shingle long")

    def links(self, pairs: DataFrame) -> DataFrame:
        @arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            matches = []
            for row_slice in iter_row_slices(left_texts, right_texts):
                encoded = pa.concat_arrays(
                    [left_texts[row_slice], right_texts[row_slice]]
                ).dictionary_encode()
                shingle_sets = compute_shingle_sets(
                    encoded.dictionary, self.shingle_words
                )
                index_pairs = encoded.indices.to_numpy().reshape(2, -1).T
                matches += [
                    self._reach_threshold(shingle_sets[i], shingle_sets[j])
                    for i, j in index_pairs
                ]
            return pa.array(matches, pa.bool_())

        return pairs.filter(is_similar("pivot_text", "text"))

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Build each text's sketch: shingle count, bitmap and two bit planes of per-slot minima.

        The bitmap distinguishes short documents; the bit planes handle those that saturate it.
        """

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingle_sets in self._sets(batches):
                packed_bits = np.packbits(
                    [*map(_compute_sketch_bits, shingle_sets)], axis=1
                ).view(np.int64)
                sketch_matrix = np.column_stack(
                    [[len(shingle_set) for shingle_set in shingle_sets], packed_bits]
                )
                yield pa.record_batch(
                    {"id": ids, "sketch": _to_list_array(sketch_matrix)}
                )

        return texts.mapInArrow(compute_sketches, "id long, sketch array<long>")

    def may_link(self, sketch: Column, other_sketch: Column) -> Column:
        def count_mismatched_slots(word_index: int) -> Column:
            plane_indices = (
                1 + BITMAP_WORDS + word_index + plane * _WORDS_PER_BIT_PLANE
                for plane in (0, 1)
            )
            low_diff, high_diff = (
                sketch[i].bitwiseXOR(other_sketch[i]) for i in plane_indices
            )
            return bit_count(low_diff.bitwiseOR(high_diff))

        # Slots with different values still collide on both bits with probability 1/4.
        mismatch_prob = 0.75 * (1 - self.threshold_percent / 100)
        max_mismatches = (
            SIGNATURE_SIZE * mismatch_prob
            + _SKETCH_DEVIATIONS
            * math.sqrt(SIGNATURE_SIZE * mismatch_prob * (1 - mismatch_prob))
        )
        within_tolerance = reduce(
            add, map(count_mismatched_slots, range(_WORDS_PER_BIT_PLANE))
        ) <= math.ceil(max_mismatches)
        return within_tolerance & may_reach_threshold(
            sketch, other_sketch, self.threshold_percent
        )

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list]]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield batch["id"][row_slice], compute_shingle_sets(
                    batch["text"][row_slice], self.shingle_words
                )

    def _reach_threshold(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            intersection_size > 0
            and 100 * intersection_size
            >= self.threshold_percent * (len(merged) - intersection_size)
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that
    document is marked ``kept``. Identical shingle sets are deduplicated before banding, so exact
    duplicates need no comparisons. Every other match is verified on the full sets of 64-bit
    shingle hashes.

    A document without words has no shingles and matches nothing. Duplicate rows get the same
    result, and different texts with the same id are treated as connected. Rows with a null id are
    kept, with a null component.
    """
    share_package_with_workers()
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    doc_signatures = materialize(similarity.signatures(texts))
    is_linkable = col("id").isNotNull() & (col("n_shingles") > 0)

    by_digest = doc_signatures.rows.filter(is_linkable).groupBy("digest")
    id_bounds = by_digest.agg(F.min("id").alias("original"), F.max("id").alias("last"))
    duplicate_digests = materialize(id_bounds.filter("original < last").drop("last"))
    with_canonical_id = doc_signatures.rows.join(
        as_lookup_table(duplicate_digests, _DIGEST_BYTES * duplicate_digests.row_count),
        "digest",
        "left",
    )
    with_canonical_id = with_canonical_id.withColumn(
        "original", coalesce(when(is_linkable, col("original")), "id")
    )

    canonical_docs = with_canonical_id.filter(
        is_linkable & (col("original") == col("id"))
    )
    buckets = canonical_docs.select("id", explode("buckets").alias("bucket"))
    labels = cluster_near_duplicates(buckets, texts, similarity)
    groups = materialize(
        with_component(
            with_canonical_id, as_lookup_table(labels), "original", "component_id"
        ).select(
            col("id").alias("doc_id"),
            "n_shingles",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )
    )
    delete_staged(doc_signatures, duplicate_digests, labels)
    return groups.rows


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated on id and text."""
    doc_stats = (
        find_near_duplicate_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    doc_stats = doc_stats.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    duplicates = materialize(
        doc_stats.filter("n > 1 OR NOT kept"), repeated=count_if("kept")
    )

    deduplicated = docs.join(
        with_join_hint(duplicates.rows.select("doc_id"), duplicates.row_count),
        "doc_id",
        "anti",
    )
    if n_repeated_ids := duplicates.metrics["repeated"]:
        repeated_ids = with_join_hint(
            duplicates.rows.filter("kept").select("doc_id"), n_repeated_ids
        )
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(*map(verbatim, docs.columns))


def _compute_sketch_bits(members: np.ndarray) -> np.ndarray:
    """Return the parity bitmap and the two low bits of each slot's minimum hash.

    A hash's top byte selects its slot. ``members`` is sorted, so a slot's first hash is its minimum.
    """
    bitmap = np.bincount(members.view(np.int64) % _BITMAP_BITS, minlength=_BITMAP_BITS)
    slots, first_indices = np.unique(members >> np.uint64(56), return_index=True)
    min_hashes = np.zeros(SIGNATURE_SIZE, np.int64)
    min_hashes[slots] = members.view(np.int64)[first_indices]
    return np.concatenate([bitmap & 1, min_hashes & 1, min_hashes & 2]) > 0


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one int64 list per row."""
    values = matrix.view(np.int64)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.reshape(-1))
