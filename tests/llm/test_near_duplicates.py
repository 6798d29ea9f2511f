import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlens.llm import queries, statements
from rosterlens.llm.common.buffers import splitmix64
from rosterlens.llm.dedup.documents import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rosterlens.llm.dedup.superminhash import (
    SIGNATURE_SIZE,
    compute_shingle_sets,
    signatures,
)
from tests.llm.support import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    replace_words,
    generate_text,
    find_similarity_components,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, records, run_sql


def _get_shingles(text: str | None) -> set:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def _assert_matches_brute_force(result, texts: dict) -> None:
    shingle_sets = {doc_id: _get_shingles(text) for doc_id, text in texts.items()}
    roots = find_similarity_components(shingle_sets, 75)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_shingle_counts_match_reference():
    texts = [
        "",
        " \t",
        "one",
        "A b",
        "a b c d e",
        "a b c d e a b c d e",
        "É é\u00a0x\x0by z w v",
    ]
    assert [*map(len, compute_shingle_sets(pa.array(texts), 5))] == [
        len(_get_shingles(t)) for t in texts
    ]
    assert [*map(len, compute_shingle_sets(pa.array([""]), 5))] == [0]


@pytest.mark.parametrize("size", [1, 7, 300])
def test_early_termination_does_not_change_signature(size):
    elements = splitmix64(np.arange(size, dtype=np.uint64) + np.uint64(1000))
    min_hashes = [2**64] * SIGNATURE_SIZE
    for element in elements:
        permutation = list(range(SIGNATURE_SIZE))
        hashes = splitmix64(
            element ^ splitmix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64))
        ).tolist()
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + (
                (hash_value & 0xFFFFFFFF) * (SIGNATURE_SIZE - rank) >> 32
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            min_hashes[permutation[rank]] = min(
                min_hashes[permutation[rank]], rank << 56 | hash_value >> 8
            )
    other_elements = splitmix64(np.arange(16_380, dtype=np.uint64) + np.uint64(10**6))
    assert signatures([other_elements, elements])[1].tolist() == min_hashes


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    hash_pools = np.random.default_rng(0).integers(
        2**63, size=(400, 80), dtype=np.uint64
    )
    estimates = (
        signatures([*hash_pools[:, :70]]) == signatures([*hash_pools[:, 10:]])
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / SIGNATURE_SIZE


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicates(spark, data_dir)
    assert_tables_equal(
        result.toArrow(), run_sql(statements.NEAR_DUPLICATES_SQL, data_dir)
    )


def test_handles_threshold_boundary_transitive_matches_skew_and_edge_cases(
    corpus, no_broadcasts
):
    rng = random.Random(3)
    variants = [generate_text(1, 150)]
    for n in range(250):
        variants.append(
            replace_words(
                rng.choice(variants), *rng.sample(range(150), n % 7), word=f"w{n}"
            )
        )
    passage = generate_text(2, 80)
    boundary_words = generate_text(3, 104).split()
    long_text = generate_text(4, 200_000)
    texts = [
        *[
            None,
            "",
            " \n",
            "one",
            "ONE",
            "Été",
            "été",
            "a b",
            "a\tb ",
            "a b c d",
            "a b c d e",
        ],
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:79]),
            " ".join(boundary_words[26:]),
        ],
        *[long_text, replace_words(long_text, 5), long_text[: len(long_text) // 2]],
        *rng.sample(variants, len(variants)),
        *[f"{generate_text(100 + n, 11 + n % 9)} {passage}" for n in range(150)],
        *[generate_text(5, 60)] * 200,
    ]
    _assert_matches_brute_force(
        find_near_duplicate_groups(corpus(texts)), dict(enumerate(texts))
    )


def test_keeps_one_row_per_group_and_preserves_columns(table):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, replace_words(text, 9)),
        (3, replace_words(text, 9)),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        table("doc_id long, text string", [*rows, (None, other_text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [3, 7, 8, 9, None]
    )
    assert_conflicting_columns_preserved(records(deduplicated_df))


def test_empty_input_returns_no_groups(corpus):
    assert find_near_duplicate_groups(corpus([])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold_percent"):
        DocumentSimilarity(threshold_percent=0)
