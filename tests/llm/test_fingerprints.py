import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rosterlens.llm import fingerprints as fp
from rosterlens.llm.common.buffers import to_utf8_buffers
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records


def _compute_similarity(left: str, right: str) -> float:
    return fp.overlap(*fp.compute_digests(pa.array([left, right])))


def _brute_force_features(data: bytes) -> list[int]:
    """Find feature positions by scoring each window and scanning each neighbourhood separately."""
    rarity_scores = {}
    for i in range(len(data) - fp.WINDOW + 1):
        entropy = sum(
            fp.ENTROPY_TERMS[n] for n in Counter(data[i : i + fp.WINDOW]).values()
        )
        if entropy >= fp.MIN_ENTROPY:
            rarity_scores[i] = abs(entropy - fp.TYPICAL_ENTROPY)
    neighbourhoods = (
        range(start, start + fp.WINDOW) for start in range(-fp.WINDOW, len(data))
    )
    candidates = (
        [i for i in positions if i in rarity_scores] for positions in neighbourhoods
    )
    popularity = Counter(
        max(positions, key=rarity_scores.get) for positions in candidates if positions
    )
    return sorted(i for i, count in popularity.items() if count >= fp.MIN_POPULARITY)


def test_window_entropies_match_shannon_entropy():
    data = (generate_text(1, 30) + "a" * 40 + "😀").encode()
    windows = [data[i : i + fp.WINDOW] for i in range(len(data) - fp.WINDOW + 1)]
    distributions = [
        [n / fp.WINDOW for n in Counter(window).values()] for window in windows
    ]
    actual = (
        fp.compute_window_entropies(np.frombuffer(data, np.uint8)) / fp.ENTROPY_UNIT
    )
    assert actual == pytest.approx(
        [-sum(p * math.log2(p) for p in probs) for probs in distributions], abs=1e-3
    )


@pytest.mark.parametrize("block_bytes", [50, 10**6])
def test_features_match_brute_force_regardless_of_block_size_and_batch(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(fp, "_BLOCK_BYTES", block_bytes)
    texts = [
        "short",
        generate_text(1, 150),
        "",
        generate_text(2, 9)[:32],
        "x",
        " " * 99 + generate_text(3, 70),
        "ab" * 60,
    ]
    for batch in (texts, texts[1:]):
        data, offsets = to_utf8_buffers(pa.array(batch))
        expected = [
            offsets[n] + pos
            for n, text in enumerate(batch)
            for pos in _brute_force_features(text.encode())
        ]
        assert fp.find_feature_positions(data, offsets).tolist() == expected


@pytest.mark.parametrize("n_words", [100, 600, 20_000])
def test_similarity_reflects_fraction_of_shared_text(n_words):
    text = generate_text(1, n_words)
    unrelated = generate_text(2, n_words)
    half_shared = text[: len(text) // 2] + unrelated[len(unrelated) // 2 :]
    assert _compute_similarity(text, text) == 1
    assert _compute_similarity(text, replace_words(text, 40)) > 0.8
    assert 0.25 < _compute_similarity(text, half_shared) < 0.7
    assert _compute_similarity(text, half_shared) == _compute_similarity(
        half_shared, text
    )
    assert _compute_similarity(text, unrelated) < 0.03


def test_detects_fragment_in_multi_filter_digest():
    long_text = generate_text(1, 100_000)
    (digest,) = fp.compute_digests(pa.array([long_text]))
    assert len(base64.b64decode(digest)) // fp.FILTER_BYTES > 100
    assert _compute_similarity(long_text[400_000:401_500], long_text) > 0.4


def test_fingerprints_handle_edge_case_texts(table, corpus):
    texts = [
        None,
        "",
        "a",
        "a",
        "b",
        " " * 500,
        generate_text(1, 99),
        generate_text(1, 99),
    ]
    docs = with_conflicting_columns(
        table("doc_id long, text string", [(None, t) for t in texts])
    )
    rows = records(fp.with_fingerprint(docs))
    digests = [row["fingerprint"] for row in rows]
    assert digests[:2] == ["", ""]
    assert (digests[2], digests[6], len(set(digests))) == (digests[3], digests[7], 5)
    assert_conflicting_columns_preserved(rows)
    assert fp.with_fingerprint(corpus([])).collect() == []

    pairs = table(
        "a string, b string", [(None, ""), ("", digests[2]), digests[2:4], digests[3:5]]
    )
    scores = pairs.select(fp.fingerprint_similarity(col("a"), col("b"))).collect()
    assert [row[0] for row in scores] == [1, 0, 1, 0]
