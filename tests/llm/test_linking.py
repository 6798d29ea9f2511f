import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from rosterlens.llm.common.steps import materialize
from rosterlens.llm.dedup import linking
from rosterlens.llm.dedup.components import connected_components, canonical_edge
from rosterlens.llm.dedup.documents import DocumentSimilarity
from tests.llm.support import generate_text, find_connected_components


class AdjacentNumberSimilarity:
    """Similarity stub: numeric text n has shingles n to n + 2, so it matches n - 1 and n + 1."""

    threshold_percent = 50

    def shingles(self, texts):
        return texts.selectExpr(
            "id", "explode(sequence(int(text), int(text) + 2)) AS shingle"
        )

    def links(self, pairs):
        return pairs.filter("abs(int(text) - int(pivot_text)) <= 1")

    def sketches(self, texts):
        return texts.selectExpr("id", "array(3L, bigint(text)) AS sketch")

    def may_link(self, sketch, other_sketch):
        return F.abs(sketch[1] - other_sketch[1]) <= 3


def _get_non_root_labels(labels: dict) -> dict:
    return {node: root for node, root in labels.items() if node != root}


def test_connected_components_handles_long_chain_star_and_cycles(table, no_broadcasts):
    nodes = random.Random(1).sample(range(-500, 500), 900)
    edge_list = [
        *pairwise(nodes[:300]),
        *((nodes[300], node) for node in nodes[300:800]),
    ]
    edge_list += [
        (nodes[850], nodes[851]),
        (nodes[851], nodes[850]),
        (nodes[860], nodes[860]),
    ]
    edges = materialize(
        table("a long, b long", edge_list).select(*canonical_edge(col("a"), col("b")))
    )
    actual = connected_components(edges).rows.collect()
    assert sorted(actual) == sorted(
        _get_non_root_labels(find_connected_components(nodes, edge_list)).items()
    )


def test_iterative_clustering_matches_all_pairs_comparison_per_bucket(
    table, monkeypatch
):
    monkeypatch.setattr(linking, "PIVOT_GROWTH", 9)
    monkeypatch.setattr(linking, "TILE_SIDE", 16)
    rng = random.Random(2)
    values = {node: rng.randrange(500) for node in range(200)}
    buckets = [rng.sample(range(200), size) for size in (130, 60, 9, 2, 1)]
    pairs = (pair for members in buckets for pair in combinations(members, 2))
    edges = [
        (left, right) for left, right in pairs if abs(values[left] - values[right]) <= 1
    ]
    expected = find_connected_components(values, edges)

    rows = [
        (node, bucket) for bucket, members in enumerate(buckets) for node in members
    ]
    texts = table(
        "id long, text string", [(node, str(value)) for node, value in values.items()]
    )
    result = linking.cluster_near_duplicates(
        table("id long, bucket long", rows * 2), texts, AdjacentNumberSimilarity()
    )
    assert dict(result.rows.collect()) == _get_non_root_labels(expected)


def test_large_cluster_with_unrelated_pivot_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_add_links = linking._add_links

    def add_links_spy(labels, pairs, *args):
        pair_counts.append(pairs.row_count)
        return original_add_links(labels, pairs, *args)

    monkeypatch.setattr(linking, "_add_links", add_links_spy)
    df = spark.range(5000).selectExpr(
        "id", "0L AS bucket", "if(id = 0, '100', '5') AS text"
    )
    result = linking.cluster_near_duplicates(
        df.drop("text"), df.drop("bucket"), AdjacentNumberSimilarity()
    )
    assert dict(result.rows.collect()) == dict.fromkeys(range(2, 5000), 1)
    assert sum(pair_counts) < 100 * 5000


def test_large_bucket_of_unrelated_texts_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    member_counts = []
    original_generate_pairs = linking._meetings

    def generate_pairs_spy(members, *args):
        member_counts.append(members.count())
        return original_generate_pairs(members, *args)

    monkeypatch.setattr(linking, "_meetings", generate_pairs_spy)
    doc_prefix = expr(
        "array_join(transform(sequence(1, 9), n -> id % 5999 || '-' || n), ' ')"
    )
    texts = spark.range(1, 6001).select(
        "id", concat_ws(" ", doc_prefix, lit(generate_text(1, 20)))
    )
    buckets = texts.select("id", lit(0).alias("bucket")).union(
        spark.sql("SELECT 0L, 0")
    )
    result = linking.cluster_near_duplicates(
        buckets, texts.toDF("id", "text"), DocumentSimilarity()
    )
    assert result.rows.collect() == [(6000, 1)]
    assert member_counts == [6000, 2]
