import random

from pyspark.sql.functions import array_compact

from rosterlens.llm import queries
from rosterlens.llm.dedup.lines import LineSimilarity, deduplicate_lines
from tests.llm.support import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    replace_words,
    generate_text,
    find_similarity_components,
    with_conflicting_columns,
)
from tests.support import collect_by_key, load, records

SIMILARITY = LineSimilarity()


def _get_shingles(line: str) -> set:
    width = SIMILARITY.shingle_chars
    return {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}


def _assert_matches_brute_force(result, texts: dict) -> None:
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    shingle_sets = {
        line: _get_shingles(line)
        for lines in lines_by_doc.values()
        for line in lines
        if WORD_PATTERN.search(line)
    }
    roots = find_similarity_components(shingle_sets, SIMILARITY.threshold_percent)
    first_seen = {}
    actual = collect_by_key(result, "doc_id")
    assert actual.keys() == texts.keys()
    for doc_id, lines in lines_by_doc.items():
        line_roots = [(i, roots[line]) for i, line in enumerate(lines) if line in roots]
        removed_indices = [
            i
            for i, root in line_roots
            if first_seen.setdefault(root, (doc_id, i)) != (doc_id, i)
        ]
        text = "\n".join(
            line for i, line in enumerate(lines) if i not in set(removed_indices)
        )
        assert actual[doc_id]["removed_lines"] == removed_indices
        assert actual[doc_id]["text"] == (text if texts[doc_id] is not None else None)


def test_query_matches_brute_force_line_comparison(spark, small_dir):
    documents = load(small_dir, "documents")
    texts = dict(zip(documents.doc_id, documents.text, strict=True))
    _assert_matches_brute_force(
        queries.texts_without_repeated_lines(spark, small_dir), texts
    )


def test_handles_transitive_matches_skew_and_edge_cases(corpus, no_broadcasts):
    edit_chain = [generate_text(1, 60)]
    for n in range(12):
        edit_chain.append(replace_words(edit_chain[-1], 5 * n))
    passage = generate_text(2, 50)
    long_text = generate_text(3, 40_000)
    phrase = generate_text(4, 9) + " "
    texts = [
        *[
            None,
            "",
            "\n\n",
            " \r\n \r",
            "ok\n\nok\n",
            "OK",
            "😀" * 5 + "漢字" * 3 + generate_text(5, 40),
        ],
        *[
            "漢字" * 3 + generate_text(5, 40),
            long_text,
            replace_words(long_text, 7),
            long_text[: len(long_text) // 2],
        ],
        *[phrase * 3, phrase * 400, phrase * 5000, "ab" * 20, "ab" * 30_000],
        *reversed(edit_chain),
        *[
            f"Subscribe to our letter!\n{generate_text(100 + n, 20)} {passage}"
            for n in range(150)
        ],
        "again\n" * 2000,
    ]
    _assert_matches_brute_force(
        deduplicate_lines(corpus(texts)), dict(enumerate(texts))
    )


def test_lsh_buckets_have_high_recall_at_threshold(table):
    rows = []
    shingle_overlap = SIMILARITY.shingle_chars - 1
    for pair_id in range(1500):
        line = generate_text(pair_id, 8 + pair_id % 150)
        n_shared_shingles = -(
            -(len(line) - shingle_overlap) * SIMILARITY.threshold_percent // 100
        )
        rows += [
            (2 * pair_id, line),
            (2 * pair_id + 1, line[: n_shared_shingles + shingle_overlap]),
        ]
    signatures_df = SIMILARITY.signatures(
        table("id long, text string", rows), skip_large_hashes=True
    )
    buckets = dict(signatures_df.select("id", array_compact("buckets")).collect())
    shares_bucket = [
        bool({*buckets[2 * pair_id]} & {*buckets[2 * pair_id + 1]})
        for pair_id in range(1500)
    ]
    assert sum(shares_bucket) / len(shares_bucket) > 0.98


def test_exact_check_and_sketch_filter_agree_with_set_jaccard(table):
    rng = random.Random(1)
    pairs = [("short", "a longer line that is not short"), ("ab", "ab")]
    for seed in range(600):
        line = generate_text(seed, rng.randrange(1, 80)) * rng.choice([1, 1, 3]) + "😀"
        variant = replace_words(line, *rng.sample(range(80), seed % 5))[
            rng.choice([0, 0, 30]) :
        ]
        pairs.append(tuple(rng.sample([line, variant or "x"], 2)))
    shingle_sets = [[*map(_get_shingles, pair)] for pair in pairs]
    expected = {
        n
        for n, (a, b) in enumerate(shingle_sets)
        if 100 * len(a & b) >= 80 * len(a | b)
    }
    assert 100 < len(expected) < 500

    rows = [
        (n, n, sum(map(len, shingle_sets[n])), *pair) for n, pair in enumerate(pairs)
    ]
    pairs_df = table(
        "pivot long, id long, sizes long, text string, pivot_text string", rows
    )
    assert {row.id for row in SIMILARITY.links(pairs_df).collect()} == expected
    text_dfs = [
        pairs_df.selectExpr("id", f"{column} AS text")
        for column in ("text", "pivot_text")
    ]
    left, right = map(SIMILARITY.sketches, text_dfs)
    candidates_df = left.join(right, "id").filter(
        SIMILARITY.may_link(left.sketch, right.sketch)
    )
    assert (
        expected <= {row.id for row in candidates_df.collect()} < set(range(len(pairs)))
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(table):
    rows = [
        (2, "first\nsecond"),
        (2, "first\nsecond"),
        (None, "second"),
        (3, "first\nthird"),
    ]
    docs = with_conflicting_columns(table("doc_id long, text string", rows))
    result = deduplicate_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    actual = records(result)
    assert sorted(row["text"] for row in actual) == [
        "first",
        "first",
        "second",
        "third",
    ]
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(corpus):
    assert deduplicate_lines(corpus([])).collect() == []
