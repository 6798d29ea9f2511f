"""Synthetic text helpers and brute-force reference implementations for the corpus operators."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# The operators' internal column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    id _id bucket pivot component doc_key removed measured failures pattern ranges draw size row
    sources chars key block guest home host path lane before rank slots matches a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to repeat across seeds."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_similarity_components(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Find connected components by checking the Jaccard similarity of every pair of sets."""

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return find_connected_components(
        sets, (p for p in combinations(sets, 2) if is_similar(*map(sets.get, p)))
    )
