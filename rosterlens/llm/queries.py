"""Predefined corpus queries. Each applies one operator to a full table with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, crc32, length, sha2, transform

from rosterlens.llm import quality
from rosterlens.llm.common.columns import sanitize_text, words
from rosterlens.llm.common.steps import materialize
from rosterlens.llm.dedup.documents import find_near_duplicate_groups
from rosterlens.llm.dedup.lines import deduplicate_lines
from rosterlens.llm.extraction.differencing import extract_main_text
from rosterlens.llm.licenses.scan import scan_licenses
from rosterlens.llm.mixing.selection import MixSettings, cyclic_weights, plan_mix
from rosterlens.llm.pii.detection import PiiModel, find_pii
from rosterlens.llm.pii.examples import generate_synthetic_examples
from rosterlens.llm.tokens.encoding import Vocabulary
from rosterlens.llm.tokens.packing import tokenize_and_split, pack_pieces
from rosterlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_SETTINGS = MixSettings(weights=cyclic_weights(5, 2, 1), budget=1.5, max_epochs=2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and how restrictive they are."""
    return scan_licenses(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` spans."""
    docs_with_pii = find_pii(
        _read_documents(spark, data_dir),
        PiiModel.fit(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("pii", lambda span: span.certain)

    def count_certain(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    return docs_with_pii.select(
        "doc_id",
        *[
            count_certain(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, plus the removed line numbers."""
    return deduplicate_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and base and standard policy results."""
    failures = col("failures")
    return quality.compute_quality_metrics(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps(failures)).alias("base_failed"),
        quality.STANDARD.keeps(failures).alias("kept"),
        failures,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the mix, with its source's size and target."""
    size = F.size(words(sanitize_text())).cast("long").alias("size")
    sources = array("source")
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select("doc_id", "source", size)
    ).rows
    mix = plan_mix(doc_sizes, MIX_SETTINGS, sources, col("size"))
    assigned = mix.assign(doc_sizes, sources, col("size") > 0)
    n_sampled_words = (col("size") * F.size("taken_for")).alias("taken")
    return assigned.join(
        mix.sources, assigned.source.eqNullSafe(mix.sources.source)
    ).select(
        "doc_id", "size", "source_size", "target", n_sampled_words, assigned.source
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(_read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_and_split(docs, Vocabulary.load(TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
