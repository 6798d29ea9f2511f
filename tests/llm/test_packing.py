import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterlens.llm import queries
from rosterlens.llm.tokens.encoding import Vocabulary
from rosterlens.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load, records


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


def _compute_best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if (
            best_load := max((x for x in loads if x + length <= capacity), default=0)
        ) > 0:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def _split_into_chunks(vocabulary, rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = pairwise([0, *sorted(range(len(ids), 0, -capacity))])
        chunks += [
            (doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(bounds)
        ]
    return chunks


def assert_packed_by_best_fit(packed_rows: list[dict], capacity: int) -> None:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    loads = []
    for rows in sequences.values():
        *offsets, total_length = accumulate([row["length"] for row in rows], initial=0)
        assert [row["offset"] for row in rows] == offsets
        loads.append(total_length)
    assert sorted(loads) == _compute_best_fit_loads(
        [row["length"] for row in packed_rows], capacity
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_slots_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=9), k=rng.randrange(300)
    )
    packed_rows = [
        {
            "length": run.length,
            "sequence_id": run.first_sequence + i // run.per_sequence,
            "offset": run.offset + i % run.per_sequence * run.length,
        }
        for run in plan_slots(Counter(lengths), capacity)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert sorted(row["length"] for row in packed_rows) == sorted(lengths)
    assert_packed_by_best_fit(packed_rows, capacity)


def test_plan_slots_stays_compact_at_scale_and_rejects_oversized_pieces():
    rng = random.Random(0)
    assert (
        len(plan_slots({n: rng.randrange(2 * 10**9) for n in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packed_pieces_query_splits_and_packs_all_tokens(spark, small_dir, vocabulary):
    documents = load(small_dir, "documents")
    packed_rows = records(queries.packed_pieces(spark, small_dir))
    expected = _split_into_chunks(
        vocabulary, zip(documents.doc_id, documents.text, strict=True), 1024
    )
    actual = sorted(tuple(row.values())[:5] for row in packed_rows)
    assert actual == sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert_packed_by_best_fit(packed_rows, 1024)


def test_edge_case_rows_round_trip_through_packing(table, vocabulary, no_broadcasts):
    rows = [(1, None), (2, ""), (None, "no id"), (3, " a" * 15), (4, " a" * 16)]
    rows += [(5, generate_text(1, 3000)), *[(6, "the same row")] * 200]
    docs = with_conflicting_columns(table("doc_id long, text string", rows))
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_and_split(docs, vocabulary, 16)), 16
    )
    actual = records(packed_df)
    expected = _split_into_chunks(vocabulary, rows, 16)
    assert Counter(tuple(row.values())[:5] for row in actual) == Counter(expected)
    assert_packed_by_best_fit(actual, 16)
    assert_conflicting_columns_preserved(actual)

    unpacked = [
        (row["doc_ids"][i], row["ids"][4 * start : 4 * end])
        for row in records(assemble_sequences(packed_df))
        for i, (start, end) in enumerate(pairwise([*row["offsets"], 16]))
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_empty_input_produces_no_pieces(corpus, vocabulary):
    assert pack_pieces(tokenize_and_split(corpus([]), vocabulary)).collect() == []
