"""Document quality rules recorded as a failure bitmask, using only Spark SQL functions.

Text is scanned once: ``compute_quality_metrics`` computes each document's metrics and sets one bit
per failed rule. Policies and ablations are evaluated on that bitmask, so a new policy can be tested
on stored metrics without rereading the text. Most thresholds come from Rae et al. (2021).
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm.common.columns import (
    WHITESPACE_CHARS,
    bind,
    has_word,
    count_matches,
    evaluate_once,
    unique_column_name,
    sanitize_text,
    words,
)
from rosterlens.sources.tables import write_table

# A rule's index is its bit position in stored bitmasks, so new rules must be appended at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letterless_words > 20 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 50 * m.word_chars,
    "mostly_repeated_lines": lambda m: 100 * m.dup_line_chars > 50 * m.line_chars,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "trailing_off": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "few_stop_words": lambda m: m.n_stop_words < 2,
    "too_long": lambda m: m.n_words > 100_000,
}

# Common English, German, French and Spanish stop words.
STOP_WORDS = """
    the be to of and that have with in is
    der die das und den zu mit ein ist von
    le la les et des du un une est dans
    de el los las que y en del por con
""".split()


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    names = list(RULES)
    if unknown := set(rules := list(rules)) - set(names):
        raise ValueError(f"Unknown quality rules: {sorted(unknown)}")
    return sum(1 << names.index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rule and at most ``max_warnings`` warning rules."""

    version: str
    fatal: int
    warnings: int = 0
    max_warnings: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(self.warnings))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            n_warnings <= self.max_warnings
        )


_WARNING_MASK = rule_bitmask(
    ["some_repeated_lines", "trailing_off", "unfinished_lines", "few_stop_words"]
)

BASE = Policy("1-base", fatal=rule_bitmask(["too_short", "repeated_phrases"]))
STANDARD = Policy(
    "2-standard",
    rule_bitmask(set(RULES) - {"too_long"}) & ~_WARNING_MASK,
    _WARNING_MASK,
    1,
)
STRICT = Policy("3-strict", fatal=rule_bitmask(RULES))
POLICIES = (BASE, STANDARD, STRICT)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return the ID, text metrics and ``failures`` bitmask for each row of ``docs``.

    Null or empty text has all-zero metrics and fails ``too_short``. Each row is evaluated
    independently on its full text, so duplicate rows get identical results and there is no shuffle.
    """
    metrics = docs.select(
        "doc_id", evaluate_once(compute_text_metrics(sanitize_text())).alias("measured")
    )
    return metrics.select(
        "doc_id", "measured.*", _failure_bitmask(col("measured")).alias("failures")
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics to ``path``, overwriting it, and return the stored table."""
    return write_table(compute_quality_metrics(docs), path)


def filter_by_quality(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the quality policy, unchanged."""
    metrics_col = unique_column_name(docs, "measured")
    failures_col = unique_column_name(docs, "failures")
    return (
        docs.withColumn(
            metrics_col, evaluate_once(compute_text_metrics(sanitize_text()))
        )
        .withColumn(failures_col, evaluate_once(_failure_bitmask(col(metrics_col))))
        .filter(policy.keeps(col(failures_col)))
        .drop(metrics_col, failures_col)
    )


def failed_rules(failures: Column) -> Column:
    """Decode a failure bitmask into an array of rule names."""
    rule_names = [
        when(failures.bitwiseAND(rule_bitmask([rule])) != 0, rule) for rule in RULES
    ]
    return array_compact(array(*rule_names))


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count documents and words per policy and rule: kept, failing, and regained without the rule.

    The metrics are first aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    failures = col("failures")

    def ablate_rule(policy: Policy, rule: str) -> Column:
        bit = rule_bitmask([rule])
        return struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            policy.keeps(failures).alias("kept"),
            (failures.bitwiseAND(bit) != 0).alias("failing"),
            (policy.keeps(failures.bitwiseAND(~bit)) & ~policy.keeps(failures)).alias(
                "regained"
            ),
        )

    totals = [
        F.sum(when(col(outcome), col(unit)).otherwise(0)).alias(f"{outcome}_{unit}")
        for outcome in ("kept", "failing", "regained")
        for unit in ("documents", "words")
    ]
    return (
        metrics.groupBy("failures")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select(
            "*",
            inline(array(*[ablate_rule(p, rule) for p in policies for rule in RULES])),
        )
        .groupBy("policy", "rule")
        .agg(*totals)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of all metrics used by the rules. Lines without words are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a repeated trigram. ``n_stop_words`` counts distinct stop words.
    """

    def compute_counts(parts: Column) -> Column:
        full_text = parts.text
        tokens = parts.words
        lines = parts.lines
        distinct_lines = array_distinct(lines)

        def count_lines_ending_in(pattern: str) -> Column:
            return _count_if(
                lines, lambda line: substring(rtrim(line), -4, 4).rlike(pattern)
            )

        counts = {
            "n_words": size(tokens),
            "word_chars": _total_chars(tokens),
            "n_symbols": count_matches(full_text, r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_letterless_words": _count_if(tokens, lambda word: ~word.rlike(r"\p{L}")),
            "n_capitals": count_matches(full_text, r"\p{Lu}"),
            "n_stop_words": size(array_intersect(tokens, lit(STOP_WORDS))),
            "n_lines": size(lines),
            "line_chars": _total_chars(lines),
            "dup_line_chars": _total_chars(lines) - _total_chars(distinct_lines),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(f"^[{WHITESPACE_CHARS}]*+[-*•‣◦▪] ")
            ),
            "n_ellipsis_lines": count_lines_ending_in(r"(\.\.\.|…)\r?$"),
            "n_finished_lines": count_lines_ending_in(r"""[.!?"'”’»)。！？]\r?$"""),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_text(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), has_word)
        return struct(
            full_text.alias("text"),
            words(full_text).alias("words"),
            lines.alias("lines"),
        )

    return bind(bind(text, split_text), compute_counts)


def _failure_bitmask(metrics: Column) -> Column:
    bits = [
        when(fails(metrics), rule_bitmask([rule])).otherwise(0)
        for rule, fails in RULES.items()
    ]
    return reduce(add, [bit.cast("long") for bit in bits])


def _count_repeated_ngram_words(tokens: Column, n: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Duplicates are found by sorting: first cheaply by hash, then the few candidates by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(tokens, start + offset if offset else start) for offset in range(n)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(tokens) - n), pack_hash_and_start)
    candidates = _filter_to_duplicates(hashed, lambda packed: shiftright(packed, 32))
    repeated = _filter_to_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram.text
    )
    covered = transform(
        repeated, lambda ngram: sequence(ngram.start, ngram.start + n - 1)
    )
    return when(size(tokens) > n, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be their leading sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_adjacent_duplicate)

    return bind(sort_array(items), filter_sorted)


def _count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _total_chars(texts: Column) -> Column:
    return length(concat_ws("", texts))
