"""Corpus-wide removal of exact and near-duplicate lines, using only Spark SQL functions."""

from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    encode,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm.common.columns import (
    bind,
    has_word,
    evaluate_once,
    unique_column_name,
)
from rosterlens.llm.common.steps import (
    delete_staged,
    as_lookup_table,
    with_join_hint,
    materialize,
)
from rosterlens.llm.dedup.bitmaps import BITMAP_WORDS, may_reach_threshold
from rosterlens.llm.dedup.components import with_component
from rosterlens.llm.dedup.linking import cluster_near_duplicates
from rosterlens.runtime.scratch import StagedTable

# (charset, bytes per character). UTF-16 is faster but counts supplementary characters, such as
# emoji, as two, which is accurate enough for signatures.
_EXACT_ENCODING = ("UTF-32", 4)
_QUICK_ENCODING = ("UTF-16BE", 2)
_HASH_RANGE = 2**31
# Expected number of hashes retained per bin when large hashes are skipped.
_HASHES_PER_BIN = 3


class _CharShingles(NamedTuple):
    """Character shingling over a fixed-width encoding, which allows random access by offset."""

    size: int
    charset: str
    char_bytes: int

    def starts(self, encoded: Column) -> Column:
        last_start = greatest(length(encoded) - self.size * self.char_bytes + 1, lit(1))
        return sequence(lit(1), last_start, lit(self.char_bytes))

    def hash_at(self, encoded: Column, start: Column) -> Column:
        return xxhash64(encoded.substr(start, lit(self.size * self.char_bytes)))


@dataclass(frozen=True)
class LineSimilarity:
    """Match near-duplicate lines by the Jaccard similarity of their character shingles.

    A line shorter than a shingle is treated as a single shingle. Lines with similarity J share an
    LSH bucket with probability about ``1 - (1 - J**band_rows)**bands``: by default 99.3% at the
    threshold and 99.99% at 0.9. Identical lines always share a bucket.
    """

    shingle_chars: int = 12
    threshold_percent: int = 80
    bands: int = 7
    band_rows: int = 3

    def __post_init__(self):
        if min(self.shingle_chars, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_chars, bands and band_rows must be positive")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")

    def signatures(self, lines: DataFrame, skip_large_hashes: bool) -> DataFrame:
        """Replace each row's ``text`` with its LSH ``buckets``, using one-permutation MinHash.

        Each shingle is hashed once into one of ``bands * band_rows`` bins, and each bin keeps its
        minimum. Hashes above a length-dependent cutoff are rarely a minimum, so skipping them saves
        most of the work. A repetitive line has fewer distinct shingles than its length suggests,
        which leaves many bins empty; such lines are flagged ``sparse``.
        """
        key_cols = [name for name in lines.columns if name != "text"]
        n_bins = self.bands * self.band_rows
        encoded = col("chars")
        shingle_hash = col("hash")
        shingler = _CharShingles(self.shingle_chars, *_QUICK_ENCODING)
        hash_cutoff = lit(_HASH_RANGE)
        if skip_large_hashes:
            cutoff_scale = _HASHES_PER_BIN * n_bins * shingler.char_bytes * _HASH_RANGE
            hash_cutoff = least(
                hash_cutoff, (cutoff_scale / length(encoded)).cast("long")
            )

        shingles = (
            lines.select(
                *key_cols,
                evaluate_once(encode("text", shingler.charset)).alias("chars"),
            )
            .select("*", evaluate_once(hash_cutoff).alias("ceiling"))
            .select("*", explode(shingler.starts(encoded)).alias("start"))
            .withColumn("hash", shingler.hash_at(encoded, col("start")))
            .withColumn("value", shiftrightunsigned(shingle_hash, 33))
            .filter("value < ceiling OR start = 1")
            .withColumn("bin", shingle_hash.bitwiseAND(0xFFFFFF).cast("int") % n_bins)
        )
        min_cols = [f"min_{n}" for n in range(n_bins)]
        min_hashes = shingles.groupBy(*key_cols).agg(
            expr("min(ceiling) FILTER (WHERE start = 1) AS ceiling"),
            *[
                expr(f"min(value) FILTER (WHERE bin = {n})").alias(min_cols[n])
                for n in range(n_bins)
            ],
        )
        bands = [min_cols[i :: self.bands] for i in range(self.bands)]
        buckets = [when(coalesce(*band).isNotNull(), xxhash64(*band)) for band in bands]
        n_empty_bins = reduce(add, [isnull(name).cast("int") for name in min_cols])
        is_sparse = (col("ceiling") < _HASH_RANGE) & (3 * n_empty_bins > n_bins)
        return min_hashes.select(
            *key_cols, array(*buckets).alias("buckets"), is_sparse.alias("sparse")
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the Jaccard threshold.

        Sets are built separately from the hashing so that Spark can use codegen for them.
        """
        combined_hashes = concat(
            self._hashes(col("pivot_text")), self._hashes(col("text"))
        )
        hashed = pairs.select(
            "pivot", "id", "sizes", evaluate_once(combined_hashes).alias("hashes")
        )
        union_size = F.size(array_distinct("hashes")).cast("long")
        return hashed.filter(
            100 * col("sizes") >= (100 + self.threshold_percent) * union_size
        )

    def shingles(self, texts: DataFrame) -> DataFrame:
        hashed = texts.select(
            "id", evaluate_once(self._hashes(col("text"))).alias("hashes")
        )
        return hashed.select("id", explode(array_distinct("hashes")).alias("shingle"))

    def sketches(self, texts: DataFrame) -> DataFrame:
        bits = self.shingles(texts).selectExpr(
            "id",
            f"(shingle >>> 6) % {BITMAP_WORDS} AS word",
            "1L << int(shingle & 63) AS bit",
        )
        word_exprs = [
            f"zeroifnull(bit_xor(bit) FILTER (WHERE word = {n}))"
            for n in range(BITMAP_WORDS)
        ]
        return bits.groupBy("id").agg(
            array(count("*"), *map(expr, word_exprs)).alias("sketch")
        )

    def may_link(self, sketch: Column, other_sketch: Column) -> Column:
        return may_reach_threshold(sketch, other_sketch, self.threshold_percent)

    def _hashes(self, text: Column) -> Column:
        shingler = _CharShingles(self.shingle_chars, *_EXACT_ENCODING)

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                shingler.starts(encoded), lambda start: shingler.hash_at(encoded, start)
            )

        return bind(encode(text, shingler.charset), hash_shingles)


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    report_as: str = "removed_lines",
) -> DataFrame:
    """Keep the first line of each near-duplicate group, ordered by ``doc_id`` and then position.

    A group is a connected component of similar lines, within and across documents. Lines are split
    on line feeds and compared without normalization. Lines and shingles are identified by 64-bit
    hashes.

    Every row is returned, with duplicate lines removed from ``text`` and their zero-based line
    numbers in the ``report_as`` column. Blank lines are always kept, and null and empty texts are
    unchanged. Rows with the same id and text count as one document and get the same result. Null
    ids sort first.
    """
    removals = _find_lines_to_remove(docs, similarity)
    key_col = unique_column_name(docs, "doc_key")
    removed_col = unique_column_name(docs, "removed")
    removals_lookup = as_lookup_table(
        removals, 24 * removals.row_count + 4 * (removals.metrics["lines"] or 0)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_col
        )
        return concat_ws("\n", transform(retained_indices, lambda i: get(lines, i)))

    deduplicated_text = when(
        col(removed_col).isNotNull(), bind(split("text", "\n"), rebuild_text)
    )
    return (
        docs.join(
            removals_lookup.toDF(key_col, removed_col),
            _doc_key() == col(key_col),
            "left",
        )
        .withColumn("text", evaluate_once(coalesce(deduplicated_text, "text")))
        .withColumn(report_as, coalesce(removed_col, array().cast("array<int>")))
        .drop(key_col, removed_col)
    )


def _find_lines_to_remove(docs: DataFrame, similarity: LineSimilarity) -> StagedTable:
    """Return the key and the line numbers to remove for each document with duplicate lines."""
    docs = docs.select("doc_id", _doc_key().alias("doc_key"), "text")
    signatures = similarity.signatures(_explode_lines(docs), skip_large_hashes=True)
    staged_signatures = materialize(signatures, sparse=count_if("sparse"))
    rebucketed = (
        _rebucket_sparse_lines(docs, staged_signatures.rows, similarity)
        if staged_signatures.metrics["sparse"]
        else None
    )

    line_buckets = staged_signatures.rows.select("id", "buckets")
    if rebucketed:
        line_buckets = line_buckets.unionByName(rebucketed.rows.drop("sparse"))
    buckets = line_buckets.select("id", explode("buckets").alias("bucket")).dropna()
    labels = cluster_near_duplicates(
        buckets, _explode_lines(docs).select("id", "text"), similarity
    )

    removals = _select_duplicate_occurrences(
        with_component(
            staged_signatures.rows, as_lookup_table(labels), "id", "component"
        )
    )
    delete_staged(staged_signatures, rebucketed, labels)
    return removals


def _select_duplicate_occurrences(occurrences: DataFrame) -> StagedTable:
    """Collect, per document, the line numbers of all but the first occurrence in each component.

    Rank only matters in a component's first document; occurrences in later ones are always removed.
    """
    occurrences = occurrences.withColumn(
        "doc_id", coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    )
    agg_exprs = (F.min("doc_id").alias("first"), count("*").alias("n"))
    duplicate_groups = materialize(
        occurrences.groupBy("component").agg(*agg_exprs).filter("n > 1").drop("n")
    )
    doc_window = Window.partitionBy("doc_id", "component").orderBy("doc_key", "number")
    removals = materialize(
        occurrences.join(as_lookup_table(duplicate_groups), "component")
        .withColumn("rank", row_number().over(doc_window))
        .filter("doc_id > first OR rank > 1")
        .groupBy("doc_key")
        .agg(sort_array(collect_list("number")).alias("numbers")),
        lines=F.sum(F.size("numbers")),
    )
    delete_staged(duplicate_groups)
    return removals


def _rebucket_sparse_lines(
    docs: DataFrame, signatures: DataFrame, similarity: LineSimilarity
) -> StagedTable:
    """Compute extra buckets for sparse lines from all their hashes, using one document per line."""
    sparse_lines = materialize(
        signatures.filter("sparse").groupBy("id").agg(F.min("doc_key").alias("doc_key"))
    )
    source_docs = docs.join(
        with_join_hint(sparse_lines.rows.select("doc_key"), sparse_lines.row_count),
        "doc_key",
        "semi",
    )
    lines = (
        _explode_lines(source_docs)
        .join(as_lookup_table(sparse_lines), ["id", "doc_key"], "semi")
        .select("id", "text")
    )
    rebucketed = materialize(similarity.signatures(lines, skip_large_hashes=False))
    delete_staged(sparse_lines)
    return rebucketed


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", evaluate_once(col("doc_key")).alias("doc_key"), "text"
    ).select(
        "doc_id", "doc_key", posexplode(split("text", "\n")).alias("number", "text")
    )
    return lines.filter(has_word(col("text"))).select(
        "*", evaluate_once(xxhash64("text")).alias("id")
    )


def _doc_key() -> Column:
    return xxhash64("doc_id", "text")
