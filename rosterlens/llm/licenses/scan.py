"""Sentence-based licence scanning (German et al., 2010) using only Spark SQL functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rosterlens.llm.common.columns import bind, evaluate_once, sanitize_text
from rosterlens.llm.licenses.catalog import (
    CATEGORIES,
    KEYWORD_PATTERN,
    NEGATION_PATTERN,
    RULES,
    SENTENCES,
    Rule,
)

UNKNOWN = "Unknown"
# Placeholder for a negated grant, used both in the normalised sentence and as a sentence ID.
_NEGATED_ID = "Negated"

# Don't split on a single newline, since notices are often line-wrapped, or on the dot in 'v. 2.0'.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)[^\p{L}\p{N}\s.!?]*+(?:\s|$)|\n[^\p{L}\p{N}\n]*+\n"
)


def scan_licenses(
    docs: DataFrame,
    pattern_groups: Sequence[Mapping[str, str]] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licences in each full text, returning one row per input row without a shuffle.

    ``sentence_ids`` lists the IDs of licence-related sentences in order, with ``Unknown`` for those
    that match no pattern. ``licenses`` holds the sorted SPDX identifiers of the matching rules, and
    ``category`` is their most restrictive category. 'All rights reserved' is reported only if no
    licence is granted, since it also precedes many open licences. If no rule matches, the category
    is ``unknown`` when there are licence-related sentences and ``none`` otherwise, including for
    null and empty texts. Negated grants are ignored, but the rest of the sentence is still matched.
    Duplicate rows produce identical results.
    """
    text = sanitize_text()
    ids = when(text.rlike(KEYWORD_PATTERN), _classify_sentences(text, pattern_groups))
    classified_df = docs.select(
        "doc_id",
        evaluate_once(coalesce(ids, array().cast("array<string>"))).alias(
            "sentence_ids"
        ),
    )
    has_no_license_text = size("sentence_ids") == 0
    matches = when(~has_no_license_text, _match_rules(col("sentence_ids"), rules))
    strictest_category = get(lit(list(CATEGORIES)), array_max("matches.rank"))
    return classified_df.withColumn("matches", evaluate_once(matches)).select(
        "doc_id",
        coalesce(sort_array(array_distinct("matches.spdx")), array()).alias("licenses"),
        coalesce(
            strictest_category, when(has_no_license_text, "none").otherwise("unknown")
        ).alias("category"),
        "sentence_ids",
    )


def _classify_sentences(
    text: Column, pattern_groups: Sequence[Mapping[str, str]]
) -> Column:
    def normalise(sentence: Column) -> Column:
        normalised = replace(lower(sentence), lit("licenc"), lit("licens"))
        normalised = regexp_replace(normalised, r"(?<=[0-9])\+", " or later ")
        return regexp_replace(
            regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "),
            NEGATION_PATTERN,
            _NEGATED_ID,
        )

    def classify(sentence: Column) -> Column:
        def matches(pattern: str) -> Column:
            return sentence.rlike(rf"\b(?:{pattern})\b")

        first_matches = [
            coalesce(*[when(matches(p), name) for name, p in g.items()])
            for g in pattern_groups
        ]
        matched_ids = array_compact(
            array(*first_matches, when(matches(_NEGATED_ID), _NEGATED_ID))
        )
        return bind(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
        )

    candidates = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(KEYWORD_PATTERN),
    )
    return flatten(transform(transform(candidates, normalise), classify))


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order and return the matches. Each match consumes its sentence IDs."""
    reserved_rank = CATEGORIES.index("reserved")

    def rule_to_struct(rule: Rule) -> Column:
        return struct(
            lit(rule.spdx).alias("spdx"),
            lit(CATEGORIES.index(rule.category)).alias("rank"),
            lit("".join(f"<{name}>" for name in rule.sequence.split())).alias(
                "sequence"
            ),
        )

    def make_state(remaining: Column, matches: Column) -> Column:
        return struct(remaining.alias("left"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc.left, rule.sequence, lit(" "))
        next_state = make_state(remaining, array_append(acc.found, rule))
        return when(acc.left.contains(rule.sequence), next_state).otherwise(acc)

    def finish(acc: Column) -> Column:
        has_grant = array_min(acc.found.rank) < reserved_rank
        return F.filter(
            acc.found, lambda rule: (rule.rank < reserved_rank) | ~has_grant
        )

    empty_matches = array().cast("array<struct<spdx:string,rank:int,sequence:string>>")
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return aggregate(
        array(*map(rule_to_struct, rules)),
        make_state(sequence, empty_matches),
        apply_rule,
        finish,
    )
