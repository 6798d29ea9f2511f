"""High-recall generators of candidate PII spans, and feature extraction for those spans.

All patterns run in linear time without growing the stack: they use possessive quantifiers and only
start matching at the beginning of a character run.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    conv,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from rosterlens.llm.common.columns import bind, count_matches, prefix_scan

# Tie-break order for spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Context keywords: cues before a span suggest whether it is PII; units after it suggest a quantity.
_PERSONAL_CUES = (
    "call|phone|tel|telefon|téléphone|teléfono|mobile|cell|fax|whatsapp|contact|reach|mail|email"
    "|write|card|visa|mastercard|amex|karte|carte|tarjeta|paid|ssn|social security|taxpayer|iban"
    "|account|transfer|ip|host|login|client"
)
_SECRET_CUES = "token|secret|key|password|passwd|pwd|bearer|credential|auth"
_IMPERSONAL_CUES = (
    "order|invoice|isbn|issn|doi|sku|part|serial|ticket|tracking|version|release|build|commit"
    "|sha[0-9]*|md5|checksum|hash|digest|timestamp|population|total|pages?|chapter|years?|score"
    "|patent|model|barcode|file|function|class"
)
_UNITS = "km|kg|m|ms|ns|mb|gb|bytes|people|inhabitants|points|units|times|euros?|dollars|usd|eur"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _is_ipv4_address(span: Column) -> Column:
    return span.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_card(span: Column) -> Column:
    """Check that the span has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(span)), ""), luhn_value)
    total = aggregate(values, lit(0), lambda acc, value: acc + value)
    return when(
        length(_extract_digits(span)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``cue`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    ``check`` validates a match's format. If the generator is ``certain``, a valid match counts as
    PII regardless of context.
    """

    kind: str
    cue: str
    pattern: str
    check: Callable[[Column], Column]
    certain: bool = False


GENERATORS = {
    "email": CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _matches("@"),
        certain=True,
    ),
    "ipv4": CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, True
    ),
    "digit_run": CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, True
    ),
    "plus_phone": CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, True
    ),
    "spelt_email": CandidateGenerator(
        "email",
        r"[\[({](?:at|AT)[\])}]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[({]at[\])}] ?"
        r"[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)++",
        _matches("(?i)[a-z]{2}$"),
    ),
    "ipv6": CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        _matches("::|(?::.*){7}"),
    ),
    "local_phone": CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,6}+){0,3}+",
        _is_phone,
    ),
    "bare_phone": CandidateGenerator(
        "phone", "[0-9]", r"(?<![\w+.-])[0-9]{10,11}+(?![\w-])", _is_phone
    ),
    # The next two stop at the end of their format even if more digits follow, e.g. an expiry date.
    "grouped_phone": CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        _is_phone,
    ),
    "grouped_card": CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9.])[2-6][0-9]{3}([ .-]?)(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{5})(?!\w)",
        _is_card,
    ),
    "ssn": CandidateGenerator(
        "ssn",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _matches(r"^(?!000|666|9)...\D?(?!00)..\D?(?!0000)"),
    ),
    "iban": CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    "long_token": CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        _matches("^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)"),
    ),
    "password": CandidateGenerator(
        "secret",
        "[:=]",
        r"""(?i)(?<=[:= "'])(?<=(?:password|passwd|pwd)["']? ?[:=] ?["']?)[^\s"']{4,}+""",
        _matches(r"[^\p{L}.,]"),
    ),
}


def _extract_features(span: Column, before: Column, after: Column) -> dict[str, Column]:
    def has_cue(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    return {
        "length": length(span),
        "digits": length(_extract_digits(span)),
        "capitals": count_matches(span, "[A-Z]"),
        "groups": count_matches(span, "[A-Za-z0-9]+"),
        "digit_runs": count_matches(span, "[0-9]+"),
        "first_group": length(regexp_extract(span, "[A-Za-z0-9]+", 0)),
        "first_character": F.ascii(span),
        "has_word": span.rlike("[g-z][a-z]{5}"),
        "like_date": span.rlike(
            r"^(?:(?:19|20)\d\d\D\d\d(?:\D|\d\d$)|\d\d\D\d\d\D(?:19|20)\d\d)"
        ),
        "like_years": span.rlike(r"^(?:(?:19|20)\d\d\D){2}"),
        "like_amount": span.rlike(r"^[1-9]\d{0,2}(?:[ .]\d{3})++$|^\d++\.\d++$"),
        "personal_cue": has_cue(_PERSONAL_CUES),
        "secret_cue": has_cue(_SECRET_CUES),
        "impersonal_cue": has_cue(_IMPERSONAL_CUES),
        "assigned": before.rlike(r"""[:=] ?["']?$"""),
        "glued": before.rlike(r"[\p{L}/#.]$") | after.rlike(r"^(?:[\p{L}/]|\.\w)"),
        "unit_follows": after.rlike(rf"(?i)^ ?(?:(?:{_UNITS})\b|[%€])"),
    }


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators as an array of structs. Spans may overlap.

    Each struct holds the ``kind``, the ``start`` and exclusive ``end`` offsets in code points, the
    ``certain`` flag, and ``features``, a numeric array for the classifier.
    """
    spans_by_cue: dict[str, list[Column]] = {}
    for name, generator in GENERATORS.items():
        spans_by_cue.setdefault(generator.cue, []).append(_generate_spans(text, name))
    matches = [
        when(text.rlike(cue), concat(*spans)) for cue, spans in spans_by_cue.items()
    ]

    def to_candidate(match: Column) -> Column:
        generator_one_hot = [match.generator == name for name in GENERATORS]
        span_features = _extract_features(
            match.span, match.before, match.after
        ).values()
        features = array(
            *[
                value.cast("int")
                for value in (*generator_one_hot, match.valid, *span_features)
            ]
        )
        fields = [
            match[name].alias(name) for name in ("kind", "start", "end", "certain")
        ]
        return struct(*fields, features.alias("features"))

    return transform(flatten(array_compact(array(*matches))), to_candidate)


def _generate_spans(text: Column, name: str) -> Column:
    """Return one generator's matches with their offsets and surrounding context.

    Matches alternate with the gaps between them, so offsets are prefix sums of their lengths.
    """
    generator = GENERATORS[name]

    def locate_matches(parts: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            span = get(parts.spans, index)
            before = get(parts.gaps, index)
            return struct(
                lit(name).alias("generator"),
                lit(generator.kind).alias("kind"),
                (end - length(span)).alias("start"),
                end.alias("end"),
                generator.check(span).alias("valid"),
                (lit(generator.certain) & generator.check(span)).alias("certain"),
                span.alias("span"),
                right(before, lit(_CONTEXT_BEFORE)).alias("before"),
                left(get(parts.gaps, index + 1), lit(_CONTEXT_AFTER)).alias("after"),
            )

        def length_with_gap(span: Column, index: Column) -> Column:
            return length(get(parts.gaps, index)) + length(span)

        return transform(
            prefix_scan(transform(parts.spans, length_with_gap), add), build_match
        )

    spans = regexp_extract_all(text, lit(generator.pattern), 0).alias("spans")
    return bind(
        struct(spans, split(text, generator.pattern).alias("gaps")), locate_matches
    )
