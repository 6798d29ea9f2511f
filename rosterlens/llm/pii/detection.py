"""Score candidate PII spans and redact the accepted ones, using only Spark SQL functions.

Only training runs outside Spark, on a bounded sample of labelled candidates. The fitted trees are
compiled to column expressions, so scanning a corpus is a single map-only pass.
"""

import codecs
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    exists,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from rosterlens.llm.common.columns import (
    bind,
    evaluate_once,
    prefix_scan,
    unique_column_name,
    sanitize_text,
)
from rosterlens.llm.pii import boosting
from rosterlens.llm.pii.boosting import Split, Tree
from rosterlens.llm.pii.candidates import PII_KINDS, find_candidate_spans

_HOLDOUT_INTERVAL = 4
_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree classifier with calibration parameters and a redaction threshold per PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_candidates: int = 100_000,
        false_negative_cost: float = 3.0,
    ) -> "PiiModel":
        """Train on rows with a ``text`` and its labelled PII ``spans`` (kind, start, end).

        A candidate is positive if it overlaps a labelled span of the same kind. At most
        ``max_candidates`` are sampled, by hash of the source text. A quarter of the texts is held
        out to calibrate the scores and select the minimum-cost threshold for each kind, where one
        false negative costs as much as ``false_negative_cost`` false positives.
        """
        candidate = col("found")

        def matches_candidate(span: Column) -> Column:
            return (
                (span.kind == candidate.kind)
                & (span.start < candidate.end)
                & (candidate.start < span.end)
            )

        sample = (
            labelled.select(
                "spans",
                "text",
                explode(find_candidate_spans(sanitize_text())).alias("found"),
            )
            .select(
                xxhash64("text").alias("draw"),
                candidate.features.alias("features"),
                coalesce(exists("spans", matches_candidate), lit(False))
                .cast("int")
                .alias("label"),
                candidate.kind.alias("kind"),
            )
            .orderBy("draw", "features", "label")
            .take(max_candidates)
        )
        if len({(row.draw % _HOLDOUT_INTERVAL == 0, row.label) for row in sample}) < 4:
            raise ValueError(
                "Too few right and wrong candidates to fit and calibrate a model"
            )
        text_hashes, features, labels, kinds = map(np.array, zip(*sample, strict=True))
        is_holdout = text_hashes % _HOLDOUT_INTERVAL == 0

        trees = boosting.fit_trees(features[~is_holdout], labels[~is_holdout])
        margins = boosting.predict_margins(trees, features[is_holdout])
        labels, kinds = labels[is_holdout], kinds[is_holdout]
        slope, intercept = boosting.fit_calibration(margins, labels)
        probabilities = boosting.sigmoid(slope * margins + intercept)
        thresholds = {
            kind: _select_min_cost_threshold(
                probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in PII_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "PiiModel":
        def parse_tree(node: list | float) -> Tree:
            return (
                Split(*node[:2], *map(parse_tree, node[2:]))
                if isinstance(node, list)
                else node
            )

        fields = json.loads(text)
        return cls(**fields | {"trees": [parse_tree(node) for node in fields["trees"]]})

    def chance(self, features: Column) -> Column:
        margin = boosting.margin_column(self.trees, features)
        return 1 / (1 + exp(-self.slope * margin - self.intercept))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column with the PII spans in each row's full text, sorted by start, then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the
    predicted probability, ``chance``. A ``certain`` span is identified by its format alone and is
    always included. Any other span is included if its probability meets the threshold for its kind
    and no other included span contains it.
    Null and empty texts have no spans. Duplicate rows get identical results.
    """
    return docs.withColumn(
        "pii",
        evaluate_once(bind(sanitize_text(), lambda text: _detect_spans(text, model))),
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Run ``find_pii`` and replace each span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text stays null.
    """
    utf32_col = unique_column_name(docs, "chars")
    has_spans = size("pii") > 0
    return (
        find_pii(docs, model)
        .withColumn(
            utf32_col, evaluate_once(when(has_spans, encode(sanitize_text(), "UTF-32")))
        )
        .withColumn(
            "text",
            when(has_spans, _redact_spans(col(utf32_col))).otherwise(col("text")),
        )
        .drop(utf32_col)
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    thresholds = create_map(
        *[lit(part) for item in model.thresholds.items() for part in item]
    )

    def score_candidate(candidate: Column) -> Column:
        # This field order sorts each span after every span that contains it.
        return struct(
            candidate.start.alias("start"),
            (-candidate.end).alias("minus_end"),
            (~candidate.certain).alias("uncertain"),
            (-model.chance(candidate.features)).alias("minus_chance"),
            candidate.kind.alias("kind"),
        )

    def is_accepted(span: Column) -> Column:
        return ~span.uncertain | (-span.minus_chance >= thresholds[span.kind])

    def drop_contained_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: ~span.uncertain
                | (-span.minus_end > _previous_max_end(max_ends, index)),
            )

        return bind(
            prefix_scan(transform(spans, lambda span: -span.minus_end), greatest),
            filter_spans,
        )

    def to_sortable_output(span: Column) -> Column:
        output_span = struct(
            span.kind.alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (~span.uncertain).alias("certain"),
            (-span.minus_chance).alias("chance"),
        )
        kind_rank = array_position(lit(list(PII_KINDS)), span.kind)
        return struct(
            span.start.alias("start"),
            kind_rank.alias("order"),
            output_span.alias("span"),
        )

    accepted = sort_array(
        F.filter(transform(find_candidate_spans(text), score_candidate), is_accepted)
    )
    return sort_array(
        transform(bind(accepted, drop_contained_spans), to_sortable_output)
    ).span


def _redact_spans(utf32_bytes: Column) -> Column:
    """Replace the ``pii`` spans with placeholders.

    UTF-32 is fixed-width, so the cost of each slice depends only on its own length.
    """
    spans = col("pii")

    def decode_slice(start: Column, end: Column) -> Column:
        slice_bytes = utf32_bytes.substr(
            start * _BYTES_PER_CHAR + 1, (end - start) * _BYTES_PER_CHAR
        )
        # Prepend a BOM so the decoder does not strip a leading U+FEFF that belongs to the text.
        return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            prefix = decode_slice(_previous_max_end(max_ends, index), span.start)
            redacted = concat(prefix, lit("["), upper(span.kind), lit("]"))
            return when(span.start >= _previous_max_end(max_ends, index), redacted)

        suffix = decode_slice(
            array_max(max_ends), (length(utf32_bytes) / _BYTES_PER_CHAR).cast("int")
        )
        return concat_ws("", transform(spans, redact_segment), suffix)

    return bind(prefix_scan(spans.end, greatest), build_redacted_text)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """

    def cost(threshold: float) -> tuple[float, float]:
        errors = np.where(
            probabilities >= threshold, 1 - labels, false_negative_cost * labels
        )
        return errors.sum(), abs(threshold - 1 / (1 + false_negative_cost))

    return float(min(_THRESHOLDS, key=cost))
