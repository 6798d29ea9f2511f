"""The longest common subsequence of two lists of lines, in linear memory (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence
from itertools import accumulate


def find_lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence (LCS) with ``right``."""
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    left, right = [left[i] for i in indices], [item for item in right if item in common]
    if left == right or len(left) == 1:
        return indices

    middle = len(left) // 2
    forward = _compute_lcs_lengths(left[:middle], right)
    backward = _compute_lcs_lengths(left[middle:][::-1], right[::-1])
    split = max(range(len(right) + 1), key=lambda i: forward[i] + backward[-1 - i])
    prefix_lcs = find_lcs_indices(left[:middle], right[:split])
    suffix_lcs = find_lcs_indices(left[middle:], right[split:])
    return [indices[i] for i in prefix_lcs] + [indices[middle + i] for i in suffix_lcs]


def _compute_lcs_lengths(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    The computation is bit-parallel: each row of the dynamic programming table is a single int.
    """
    first_indices, match_masks = {}, {}
    for i, item in enumerate(right):
        match_masks[item] = match_masks.get(
            item, 0
        ) | 1 << i - first_indices.setdefault(item, i)

    row_bits = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = row_bits & match_masks[item] << first_indices[item]
        row_bits = (row_bits + matches | row_bits - matches) & full_mask
    return [
        0,
        *accumulate(int(bit == "0") for bit in reversed(f"{row_bits:0{len(right)}b}")),
    ]
