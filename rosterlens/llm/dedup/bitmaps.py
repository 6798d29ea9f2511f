"""A guaranteed upper bound on Jaccard similarity from small bitmaps (Sandes et al., 2017).

A set's sketch is an array of longs: its size, then a bitmap in which each element flips one bit.
Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower bound on
the size of the symmetric difference. The bound is tight for sets of up to about 1,000 elements.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, greatest

BITMAP_WORDS = 16


def may_reach_threshold(
    sketch: Column, other_sketch: Column, threshold_pct: int
) -> Column:
    """Return false only if the Jaccard similarity of the two sets is below ``threshold_pct``."""
    xor_words = [
        sketch[idx].bitwiseXOR(other_sketch[idx]) for idx in range(1, BITMAP_WORDS + 1)
    ]
    size, other_size = sketch[0], other_sketch[0]
    min_sym_diff = greatest(
        reduce(add, map(bit_count, xor_words)), F.abs(size - other_size)
    )
    return (100 + threshold_pct) * min_sym_diff <= (100 - threshold_pct) * (
        size + other_size
    )
