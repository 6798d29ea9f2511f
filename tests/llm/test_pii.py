"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterlens.llm import queries
from rosterlens.llm.pii import boosting
from rosterlens.llm.pii.detection import PiiModel, find_pii, redact_pii
from rosterlens.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_by_key, load, get_query_plan, records

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_synthetic_examples(spark))


def _is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "card":
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def _find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _as_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_high_confidence_spans_match_regex_reference(corpus, model):
    rng = np.random.default_rng(0)
    fragments = [*"0129...  --+@@_ab(é😀\n"]
    fragments += ["4111111111111111", "255", "256", "1.2", "a.b", "+49 ", "0000"]
    texts = ["".join(rng.choice(fragments, 60)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000255.0.0.01",
    ]
    texts += ["4111 1111 1111 1111 1", "+4111111111111111@a.bc", "+1 (017) 555-7713."]
    detected = collect_column(find_pii(corpus(texts), model), "pii", "doc_id")
    high_confidence = [
        _as_tuples([span for span in spans if span["certain"]]) for spans in detected
    ]
    assert high_confidence == [*map(_find_high_confidence_spans, texts)]
    assert {span[0] for spans in high_confidence for span in spans} == set(PATTERNS)


def test_redaction_uses_context_to_resolve_ambiguous_matches(corpus, model):
    expected = {
        "Please call her at (415) 555-0132 tonight.": "Please call her at [PHONE] tonight.",
        "His SSN is 536-22-1987.": "His SSN is [SSN].",
        "My card 4111 1111 1111 1112 was declined": "My card [CARD] was declined",
        "Pay into DE89 3704 0044 0532 0130 00 soon": "Pay into [IBAN] soon",
        f'export TOKEN="{"3f9a1c07" * 5}"': 'export TOKEN="[SECRET]"',
        "password: hunter22": "password: [SECRET]",
        "ask jo.doe [at] example [dot] org": "ask [EMAIL]",
        "seen at 2001:db8::8a2e:370:7334 today": "seen at [IP] today",
        "\ufeff😀 jo@example.org\ufeff, 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "+4111111111111111@example.org!": "[EMAIL]!",
    }
    non_pii_texts = [
        "Your order 4111111111111112 has shipped",
        f"fixed in commit {'3f9a1c07' * 5}",
        "On 2024-03-15 at 12:30:45 we counted 83 200 000 people, up 1.25% on 1990-2010.",
        "ISBN 978-3-16-148410-1 gives pi as 3.1415926535897932",
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts, strict=True))
    assert collect_column(redact_pii(corpus(expected), model), "text", "doc_id") == [
        *expected.values()
    ]


def test_redacts_numbers_in_longer_digit_sequences_and_without_separators(
    corpus, model
):
    # Synthetic data: card network test numbers and phone numbers reserved for fictional use.
    cases = [
        ("card", "Card {} 12/27 cvv 123", "4111 1111 1111 1111"),
        ("card", "Jane Doe {} 09 2026 737", "5555555555554444"),
        ("card", "Amex {} 04/28", "3782 822463 10005"),
        ("card", "my visa is {}", "4111.1111.1111.1111"),
        ("phone", "Call {} today", "1-800-555-0199"),
        ("phone", "Jane Doe {} 198.51.100.204", "+1 (415) 555-0132"),
        ("phone", "Her mobile: {}", "4155550132"),
    ]
    non_pii_texts = [
        "In 1990 1991 1992 1993 sales rose",
        "Invoice 4155550132 of 1700000000",
    ]
    texts = [template.format(number) for _, template, number in cases] + non_pii_texts
    redacted = collect_column(redact_pii(corpus(texts), model), "text", "doc_id")
    assert redacted[len(cases) :] == non_pii_texts
    for (kind, template, number), text in zip(
        cases, redacted[: len(cases)], strict=True
    ):
        assert text.startswith(f"{template.partition('{}')[0]}[{kind.upper()}]")
        assert number[-4:] not in text


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    rows = records(find_pii(generate_synthetic_examples(spark, 2000, seed=1), model))
    positives, negatives = (
        [r for r in rows if bool(r["spans"]) == has_pii] for has_pii in (True, False)
    )

    def is_covered(expected: dict, spans: list[dict]) -> bool:
        return any(
            s["start"] <= expected["start"] and expected["end"] <= s["end"]
            for s in spans
        )

    assert (
        np.mean([is_covered(row["spans"][0], row["pii"]) for row in positives]) > 0.96
    )
    assert (
        np.mean([any(not span["certain"] for span in row["pii"]) for row in negatives])
        < 0.03
    )


def test_spark_margins_match_local_predictions_and_probabilities_are_calibrated(table):
    rng = np.random.default_rng(1)
    features = rng.integers(10, size=(6000, 3))
    true_probs = np.where((features[:, 0] > 4) & (features[:, 1] < 7), 0.9, 0.2)
    labels = (rng.random(6000) < true_probs).astype(int)
    trees = boosting.fit_trees(features[:3000], labels[:3000], n_trees=4, depth=2)
    margins = boosting.predict_margins(trees, features[3000:])
    features_df = table("f array<int>", [(row,) for row in features[3000:].tolist()])
    spark_margins = features_df.select(
        boosting.margin_column(trees, col("f"))
    ).collect()
    assert [row[0] for row in spark_margins] == pytest.approx(margins)
    slope, intercept = boosting.fit_calibration(margins, labels[3000:])
    assert (
        np.abs(boosting.sigmoid(slope * margins + intercept) - true_probs[3000:]).mean()
        < 0.03
    )


def test_model_round_trips_through_json_and_rejects_empty_training_set(spark, model):
    assert PiiModel.from_json(model.to_json()) == model
    with pytest.raises(ValueError, match="Too few"):
        PiiModel.fit(generate_synthetic_examples(spark, 0))


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(corpus, model):
    texts = ["1" * 300_000, "a" * 300_000 + " 1@", "a@" + "b." * 100_000 + "c"]
    texts += ["é a@b.cd " * 20_000, "+1" + " " * 300_000, "1 " * 100_000]
    result_df = find_pii(corpus(texts), model).withColumn(
        "pii", F.filter("pii", lambda span: span.certain)
    )
    assert [*map(len, collect_column(result_df, "pii", "doc_id"))] == [
        0,
        0,
        1,
        20_000,
        0,
        0,
    ]


def test_redaction_preserves_edge_case_rows_and_extra_columns(table, corpus, model):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, None), (2, "")]
    docs = with_conflicting_columns(table("doc_id long, text string", rows))
    actual = records(redact_pii(docs, model))
    assert [row["text"] for row in actual] == ["[EMAIL]", "[EMAIL]", None, ""]
    assert_conflicting_columns_preserved(actual)
    assert find_pii(corpus([]), model).collect() == []


def test_pii_spans_query_hashes_high_confidence_spans_and_detects_secrets_and_cards(
    spark, data_dir
):
    result_df = queries.pii_spans(spark, data_dir)
    rows_by_id = collect_by_key(result_df, "doc_id")
    documents = load(data_dir, "documents")
    assert len(rows_by_id) == len(documents)
    for doc_id, text in zip(documents.doc_id, documents.text, strict=True):
        row, high_confidence = rows_by_id[doc_id], _find_high_confidence_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in high_confidence)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            serialized.count(kind) for kind in PATTERNS
        ]
        extra_matches = re.finditer(
            r'(?<=token = ")[0-9a-f]{40}|(?<![0-9] )\b[0-9]{16}\b(?! [0-9])', text
        )
        assert all(
            f":{match.start()}:{match.end()}" in row["spans"] for match in extra_matches
        )
        assert set(serialized.split(",")) <= {"", *row["spans"].split(",")}
        assert row["spans"] == "" or re.search("[0-9@]", text)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))
