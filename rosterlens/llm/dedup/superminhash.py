"""Word-shingle sets and their SuperMinHash signatures (Ertl, 2017), for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rosterlens.llm.common.buffers import sizes_to_offsets, splitmix64

SIGNATURE_SIZE = 256

_RANK_SHIFT = np.uint64(56)
_RANK_SEEDS = splitmix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64))
_ELEMENTS_PER_BATCH = 16_384


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Only ASCII letters are lowercased. A text shorter than a shingle yields a single shingle, and a
    text without words yields none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]

    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingles = _hash_windows(word_hashes, shingle_size)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return _hash_windows(word_hashes[start:end], max(end - start, 1))
        sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(text_offsets.tolist())
    ]


def signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature of ``SIGNATURE_SIZE`` values per set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element has its own random permutation of the slots. Its value for a slot is the slot's
    rank in that permutation plus a random fraction, and each slot keeps the minimum. An element
    has a low rank in only a few slots, so slots are distributed over the elements more evenly than
    with independent hashes.
    """
    min_hashes = np.full((len(shingle_sets), SIGNATURE_SIZE), np.iinfo(np.uint64).max)
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch_slice = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(min_hashes, elements[batch_slice], set_ids[batch_slice])
    return min_hashes


def _update_signatures(
    min_hashes: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``min_hashes`` in place with vectorized Fisher-Yates shuffles, one rank at a time.

    A set stops early once no slot exceeds the current rank, as later ranks cannot lower a minimum.
    """
    permutations = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements))
    positions = np.arange(len(elements)) * SIGNATURE_SIZE
    active_sets = np.unique(set_ids)
    is_active = np.ones(len(min_hashes), bool)
    for rank in range(SIGNATURE_SIZE):
        random_bits = splitmix64(elements ^ _RANK_SEEDS[rank])
        swap_positions = positions + (
            (random_bits.view(np.int64) & 0xFFFFFFFF) * (SIGNATURE_SIZE - rank) >> 32
        )
        slots = permutations[swap_positions]
        permutations[swap_positions] = permutations[positions]
        positions += 1
        hash_values = (np.uint64(rank) << _RANK_SHIFT) | (random_bits >> np.uint64(8))
        np.minimum.at(
            min_hashes.reshape(-1), set_ids * SIGNATURE_SIZE + slots, hash_values
        )

        converged = min_hashes[active_sets].max(axis=1) >> _RANK_SHIFT <= rank
        if converged.all():
            return
        if converged.any():
            is_active[active_sets[converged]] = False
            active_sets = active_sets[~converged]
            element_mask = is_active[set_ids]
            elements = elements[element_mask]
            set_ids = set_ids[element_mask]
            positions = positions[element_mask]


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes = splitmix64(hashes + word_hashes[offset : offset + n_windows])
    return hashes
