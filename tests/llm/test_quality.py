import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rosterlens.llm import quality, queries
from tests.llm.support import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_column,
    to_sorted_pandas,
    collect_by_key,
    load,
    get_query_plan,
    records,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _make_sentences(count: int, start: str = "", end: str = ".") -> list[str]:
    return [
        f"{start}the {generate_text(n, 6)} and {generate_text(n + 50, 6)}{end}"
        for n in range(count)
    ]


CLEAN_TEXT = "\n".join(_make_sentences(8))

# Synthetic low-quality texts, each designed to fail a single rule.
LOW_QUALITY_TEXTS = {
    "too_short": "\n".join(_make_sentences(3)),
    "repeated_phrases": " ".join(_make_sentences(3) * 2),
    "odd_word_length": f"{CLEAN_TEXT} {'x' * 900}.",
    "many_symbols": CLEAN_TEXT.replace("a", "a#"),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(1000, 1040)))}.",
    "mostly_capitals": f"the and {CLEAN_TEXT.upper()}",
    "mostly_repeated_lines": "\n".join(
        [*_make_sentences(1), *generate_text(9, 99).split(), *["y" * 120] * 9]
    ),
    "bullet_list": "\n".join(_make_sentences(8, start="- ")),
    "some_repeated_lines": "\nReply.\n".join(_make_sentences(8)),
    "trailing_off": "\n".join(_make_sentences(8, end="...")),
    "unfinished_lines": "\n".join(_make_sentences(8, end="")),
    "few_stop_words": CLEAN_TEXT.replace("the ", "").replace(" and ", " "),
    "too_long": f"{CLEAN_TEXT} {generate_text(99, 100_000)}.",
}


def _compute_metrics(text: str | None) -> list[int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated_positions),
    ]


def test_metrics_match_reference_on_edge_case_texts(corpus):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "a b c\na b c",
        "x\n\nx\nx \n \n ",
    ]
    texts += ["😀 <é>", "ab c d a bc d", "no\N{NO-BREAK SPACE}break"]
    texts += ["ha " * 100_000, generate_text(1, 150_000) + " a b c a b c"]
    metrics = collect_by_key(
        quality.compute_quality_metrics(with_conflicting_columns(corpus(texts))),
        "doc_id",
    )
    assert [
        [metrics[doc_id][name] for name in METRIC_COLUMNS] for doc_id in metrics
    ] == [*map(_compute_metrics, texts)]
    assert metrics[0]["failures"] == metrics[1]["failures"] != 0


def test_quality_query_matches_reference_and_keeps_only_high_quality_documents(
    spark, data_dir
):
    result_df = queries.quality_verdicts(spark, data_dir)
    actual = to_sorted_pandas(result_df, "doc_id")
    texts = load(data_dir, "documents").set_index("doc_id").text
    assert actual[METRIC_COLUMNS].to_numpy().tolist() == [
        *map(_compute_metrics, texts.sort_index())
    ]
    too_repetitive = 100 * actual.n_repeat_words > 50 * actual.n_words
    assert (actual.base_failed == (actual.n_words < 50) | too_repetitive).all()
    labelled = load(data_dir, "labels").join(actual, on="doc_id")
    assert (labelled.kept == (labelled.quality == 1) & ~labelled.base_failed).all()
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))


def test_each_rule_sets_its_failure_bit(corpus):
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    metrics_df = quality.compute_quality_metrics(
        corpus([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    )
    failed_rules_df = metrics_df.withColumn(
        "rules", quality.failed_rules(col("failures"))
    )
    clean_failures, *low_quality_failures = collect_column(
        failed_rules_df, "rules", "doc_id"
    )
    assert clean_failures == []
    assert [
        rule
        for rule, failed in zip(LOW_QUALITY_TEXTS, low_quality_failures, strict=True)
        if rule not in failed
    ] == []


def test_base_rule_thresholds_are_inclusive(corpus):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
    ]
    assert collect_column(
        quality.filter_by_quality(corpus(texts), quality.BASE), "doc_id", "doc_id"
    ) == [1, 2]


def test_policies_and_ablations_are_evaluated_from_failure_bitmask(table):
    failure_sets = [[], ["too_short"], ["too_short", "many_symbols"], ["many_symbols"]]
    failure_sets += [["trailing_off"], ["trailing_off", "few_stop_words"]]
    metrics_df = table(
        "failures long, n_words long",
        [(quality.rule_bitmask(rules), 10) for rules in failure_sets],
    )
    ablations = collect_by_key(
        quality.compute_rule_ablations(metrics_df), "policy", "rule"
    )

    def get_counts(policy, rule):
        row = ablations[policy.version, rule]
        return row["kept_documents"], row["failing_documents"], row["regained_words"]

    assert get_counts(quality.BASE, "too_short") == (4, 2, 20)
    assert get_counts(quality.BASE, "many_symbols") == (4, 2, 0)
    assert get_counts(quality.STANDARD, "too_short") == (2, 2, 10)
    assert get_counts(quality.STANDARD, "few_stop_words") == (2, 1, 10)
    assert get_counts(quality.STRICT, "few_stop_words") == (1, 1, 0)
    assert quality.compute_rule_ablations(metrics_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="Unknown"):
        quality.rule_bitmask(["too_dull"])


def test_filter_preserves_duplicate_rows_and_all_columns(table, corpus):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, LOW_QUALITY_TEXTS["many_symbols"]),
    ]
    docs = with_conflicting_columns(table("doc_id long, text string", rows))
    filtered_rows = records(quality.filter_by_quality(docs))
    assert [row["doc_id"] for row in filtered_rows] == [1, 1, None]
    assert_conflicting_columns_preserved(filtered_rows)
    assert quality.filter_by_quality(corpus([])).collect() == []


def test_write_quality_metrics_overwrites_existing_output(corpus, tmp_path):
    quality.write_quality_metrics(corpus(["a", "b"]), str(tmp_path))
    assert collect_column(
        quality.write_quality_metrics(corpus([CLEAN_TEXT]), str(tmp_path)),
        "failures",
        "doc_id",
    ) == [0]
