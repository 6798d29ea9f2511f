"""Similarity digests from statistically improbable features (based on Roussev, 2010).

Each 32-byte window is ranked by how rare its entropy is in prose. A window becomes a feature if it
ranks highest in enough of the neighbourhoods that contain it. Selection is local, so an edit only
affects nearby features. Features are inserted in order into a sequence of Bloom filters, and two
digests are compared by the set bits their filters share.
"""

import base64

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from xxhash import xxh3_64_intdigest

from rosterlens.llm.common.buffers import (
    sizes_to_offsets,
    splitmix64,
    iter_row_slices,
    to_utf8_buffers,
)
from rosterlens.llm.common.columns import sanitize_text
from rosterlens.runtime.workers import share_package_with_workers

WINDOW = 32
MIN_POPULARITY = 8
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropies are fixed-point integers in units of 2**-16 bits, so cumulative sums are exact.
ENTROPY_UNIT = 2**16
# Prose windows cluster around 3.7 bits per byte. Windows below 1 bit are treated as padding.
TYPICAL_ENTROPY = round(3.7 * ENTROPY_UNIT)
MIN_ENTROPY = ENTROPY_UNIT
# Entropy contribution of a byte value, indexed by its count in the window.
ENTROPY_TERMS = np.array(
    [
        0,
        *(
            round(n / WINDOW * np.log2(WINDOW / n) * ENTROPY_UNIT)
            for n in range(1, WINDOW + 1)
        ),
    ]
)

_FILTER_BITS = 8 * FILTER_BYTES
_BLOCK_BYTES = 64 * 1024
_FILTER_PAIRS_PER_BATCH = 16_384
# Overlap must exceed that of unrelated filters by this many standard deviations to count.
_CHANCE_DEVIATIONS = 3


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full text, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(sanitize_text()))


def fingerprint(text: Column) -> Column:
    """Return the text's Base64-encoded Bloom filters, about 10% of the input size for long texts.

    Identical texts have identical fingerprints. Null or empty text yields an empty string. Text
    that is too short or too uniform to produce features is hashed whole as a single feature.
    """

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        digests = [
            encoded
            for row_slice in iter_row_slices(texts)
            for encoded in compute_digests(texts[row_slice])
        ]
        return pa.array(digests, pa.string())

    share_package_with_workers()
    return digest(coalesce(text, lit("")))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the chance-corrected containment of the smaller fingerprint in the larger, in [0, 1].

    Identical fingerprints score 1. An empty fingerprint scores 0 against a non-empty one. Null is
    treated as empty.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(overlap, left.to_pylist(), right.to_pylist()), pa.float64())

    share_package_with_workers()
    return compare(coalesce(one, lit("")), coalesce(other, lit("")))


def compute_digests(texts: pa.Array) -> list[str]:
    data, offsets = to_utf8_buffers(texts)
    positions = find_feature_positions(data, offsets)
    hashes = _hash_windows(data, positions)
    bounds = np.searchsorted(positions, offsets)

    def get_features(row: int) -> list[int]:
        if bounds[row] < bounds[row + 1]:
            return list(dict.fromkeys(hashes[bounds[row] : bounds[row + 1]].tolist()))
        text_bytes = data[offsets[row] : offsets[row + 1]]
        return [xxh3_64_intdigest(text_bytes)] if len(text_bytes) else []

    return _encode_bloom_filters(
        [np.array(get_features(row), np.uint64) for row in range(len(texts))]
    )


def find_feature_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start positions of features in a buffer of concatenated texts.

    Blocks overlap so that feature selection has the context it needs at block boundaries.
    """
    within_text = np.ones(len(data), bool)
    if len(data):
        within_text[
            np.maximum(offsets[offsets > 0, None] - np.arange(1, WINDOW), 0)
        ] = False

    positions = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - WINDOW + 1, _BLOCK_BYTES):
        block = slice(max(start - WINDOW, 0), start + _BLOCK_BYTES + 2 * WINDOW)
        entropy = compute_window_entropies(data[block])
        valid_mask = within_text[block][: len(entropy)] & (entropy >= MIN_ENTROPY)
        selected = (
            _select_popular_positions(
                (np.abs(entropy - TYPICAL_ENTROPY) + 1) * valid_mask
            )
            + block.start
        )
        positions.append(
            selected[(selected >= start) & (selected < start + _BLOCK_BYTES)]
        )
    return np.concatenate(positions)


def compute_window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute sliding-window entropies by accumulating the deltas as bytes enter and leave."""
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_equal
        matches_behind[distance:] += is_equal
    increments = np.diff(ENTROPY_TERMS)
    deltas = increments.take(matches_behind)
    deltas[WINDOW:] -= increments.take(matches_ahead[:-WINDOW])
    return np.cumsum(deltas)[WINDOW - 1 :]


def overlap(one: str, other: str) -> float:
    """Return the mean best-match score of the smaller digest's filters, weighted by set bits."""
    if one == other or not (one and other):
        return float(one == other)
    digests = sorted(
        map(_decode_bloom_filters, sorted([one, other])),
        key=lambda digest: digest[1].sum(),
    )
    (small, small_bits), (large, large_bits) = digests

    total = 0.0
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(large))
    for start in range(0, len(small), batch_size):
        filters = small[start : start + batch_size, None]
        bits = small_bits[start : start + batch_size, None]
        shared_bits = np.bitwise_count(filters & large).sum(axis=2)
        expected_shared = bits * large_bits / _FILTER_BITS
        max_shared = np.minimum(bits, large_bits)
        stddev = np.sqrt(
            expected_shared
            * (1 - bits / _FILTER_BITS)
            * (1 - large_bits / _FILTER_BITS)
        )
        cutoff = np.minimum(
            expected_shared + _CHANCE_DEVIATIONS * stddev, max_shared - 0.5
        )
        total += bits[:, 0] @ ((shared_bits - cutoff) / (max_shared - cutoff)).max(
            axis=1, initial=0
        )
    return min(1.0, total / small_bits.sum())


def _select_popular_positions(rarity: np.ndarray) -> np.ndarray:
    """Return positions with the highest rarity in at least ``MIN_POPULARITY`` sliding windows.

    Each window spans ``WINDOW`` positions. Ties go to the earliest position.
    """
    padding = np.zeros(WINDOW - 1, np.int64)
    min_keys = np.concatenate(
        [padding, np.arange(len(rarity)) - (rarity << 32), padding]
    )
    for level in range(WINDOW.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    popularity = np.bincount(min_keys[min_keys < 0] & 0xFFFFFFFF)
    return np.flatnonzero(popularity >= MIN_POPULARITY)


def _hash_windows(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    if len(positions):
        for word in sliding_window_view(data, WINDOW)[positions].view("<u8").T:
            hashes = splitmix64(hashes + word)
    return hashes


def _encode_bloom_filters(features: list[np.ndarray]) -> list[str]:
    counts = np.array([len(row_features) for row_features in features])
    filter_offsets = sizes_to_offsets(-(-counts // FEATURES_PER_FILTER))
    row_indices = np.repeat(np.arange(len(counts)), counts)
    ordinals = np.arange(len(row_indices)) - sizes_to_offsets(counts)[row_indices]
    filter_indices = filter_offsets[row_indices] + ordinals // FEATURES_PER_FILTER

    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    hashes = np.concatenate(features)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(_FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    digests = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return [base64.b64encode(digest.tobytes()).decode() for digest in digests]


def _decode_bloom_filters(digest: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a digest's Bloom filters and the number of set bits in each."""
    filters = np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BYTES // 8
    )
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=float)
