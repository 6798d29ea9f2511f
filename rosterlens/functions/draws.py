"""Deterministic pseudo-random columns.

Each value is a hash of the row key, the seed and a salt naming its use. Unlike ``rand``, it does
not depend on row order or partitioning, and a retried task produces the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

from rosterlens.functions.names import quoted
from rosterlens.functions.numbers import ColumnOrName


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so null flags are included."""
    hash_args = [f"{name}, {name} IS NULL" for name in map(quoted, columns)]
    return expr(f"xxhash64({', '.join(hash_args)})")


@dataclass(frozen=True)
class DeterministicRandom:
    """Random values for rows identified by ``key``. Different salts give independent values."""

    key: Sequence[ColumnOrName]
    seed: int

    def bits(self, salt: str) -> Column:
        """Return a pseudo-random 64-bit integer. Sorting by it randomizes the row order."""
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.key)
