import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from rosterlens.llm import queries
from rosterlens.llm.mixing.flow import (
    STEPS_PER_EPOCH,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from rosterlens.llm.mixing.selection import MixSettings, cyclic_weights, plan_mix
from tests.llm.support import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import (
    to_sorted_pandas,
    collect_by_key,
    load,
    get_query_plan,
    records,
)

SCHEMA = "doc_id long, tags array<string>, tokens long"
TAGS, TOKENS = "tags", "tokens"


def _assign_mix(docs, settings):
    mix = plan_mix(docs, settings, col(TAGS), col(TOKENS))
    return mix, records(mix.assign(docs, col(TAGS), col(TOKENS) > 0))


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    caps = {"a": 10, "b": 50, "c": 500, "d": 9}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "d": 0,
    }
    assert allocate_capped_shares(8, weights, caps) == {"a": 5, "b": 2, "c": 1, "d": 0}


@pytest.mark.parametrize("seed", range(10))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3
    )
    quotas = {source: rng.randrange(25) for source in "abc"}
    flows = solve_min_cost_flow(
        dict.fromkeys(patterns, STEPS_PER_EPOCH), quotas, max_epochs=2
    )

    def is_feasible(supplies) -> bool:
        subsets = (
            subset for size in (1, 2, 3) for subset in combinations(patterns, size)
        )
        supply_by_pattern = dict(zip(patterns, supplies, strict=True))
        return all(
            sum(map(supply_by_pattern.get, s)) <= sum(map(quotas.get, {*sum(s, ())}))
            for s in subsets
        )

    def compute_objective(supplies) -> tuple[int, int]:
        return sum(supplies), -sum(amount**2 for amount in supplies)

    optimum = max(
        map(
            compute_objective,
            filter(is_feasible, product(range(2 * STEPS_PER_EPOCH + 1), repeat=3)),
        )
    )
    assert (
        compute_objective([sum(flows[pattern].values()) for pattern in patterns])
        == optimum
    )
    assert all(
        sum(flow.get(name, 0) for flow in flows.values()) <= quotas[name]
        for name in quotas
    )


def test_high_fanout_source_leaves_capacity_for_site_quotas():
    capacities = {("web", site): 8 for site in range(30_000)}
    quotas = {"web": 8 * 15_000} | dict.fromkeys(range(0, 30_000, 2), 8)
    flows = solve_min_cost_flow(capacities, quotas, max_epochs=2)
    assert flows == {
        ("web", site): {"web" if site % 2 else site: 8} for site in range(30_000)
    }


def test_assigns_shared_documents_to_avoid_oversampling(table, no_broadcasts):
    tags = [["web"], ["web"], ["web"], ["web", "science", "web"], ["science"]]
    docs = table(SCHEMA, [(n, tags[n % 5], 10) for n in range(1000)])
    mix, rows = _assign_mix(docs, MixSettings({"web": 1, "science": 1}, budget=0.8))
    assignment_counts = Counter(
        (len(row[TAGS]), source) for row in rows for source in row["taken_for"]
    )
    assert assignment_counts == {
        (1, "web"): 400,
        (3, "science"): 200,
        (1, "science"): 200,
    }
    assert max(len(row["taken_for"]) for row in rows) == 1
    sources = sorted(mix.sources.collect())
    assert sources == [("science", 4000, 4000, 4000), ("web", 8000, 4000, 4000)]


def test_sampling_depends_on_seed_but_not_partitioning(table):
    docs = table(SCHEMA, [(n, ["web"], 1 + n % 9) for n in range(300)])

    def get_sampled_ids(df, seed: int) -> set[int]:
        _, assignments = _assign_mix(df, MixSettings({"web": 1}, budget=0.5, seed=seed))
        return {row["doc_id"] for row in assignments if row["taken_for"]}

    assert (
        get_sampled_ids(docs, 1)
        == get_sampled_ids(docs.repartition(7), 1)
        != get_sampled_ids(docs, 2)
    )


def test_mix_handles_edge_case_rows(table):
    rows = [
        (1, [None], 10),
        (2, ["é"], 100),
        (2, ["é"], 100),
        (3, ["Z"], 0),
        (4, ["é"], None),
    ]
    rows += [(5, [], 50), (6, None, 50), (None, ["a"], 10)]
    docs = with_conflicting_columns(table(SCHEMA, rows))
    mix, _ = _assign_mix(docs, MixSettings(cyclic_weights(5, 2, 1)))
    targets = {
        name: row["target"]
        for name, row in collect_by_key(mix.sources, "source").items()
    }
    assert targets == {"Z": 0, "a": 20, "é": 290, None: 20}

    sample = mix.sample(docs, col(TAGS), col(TOKENS) > 0)
    assert sample.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(sample)) == {1: 2, 2: 2, None: 2}
    assert_conflicting_columns_preserved(records(sample))
    assert "hashpartitioning" not in get_query_plan(sample)


def test_empty_input_returns_empty_mix(table):
    mix, rows = _assign_mix(table(SCHEMA, []), MixSettings(cyclic_weights(1)))
    assert rows == mix.sources.collect() == []


def test_query_meets_each_target_within_half_a_document(spark, data_dir):
    actual = to_sorted_pandas(queries.source_mix(spark, data_dir), "doc_id")
    documents = load(data_dir, "documents").set_index("doc_id").sort_index()
    assert actual["size"].tolist() == [
        len(WORD_PATTERN.findall(text)) for text in documents.text
    ]
    assert actual.groupby("source").target.first().sum() == pytest.approx(
        1.5 * actual["size"].sum()
    )

    allocations = []
    for i, (_, group) in enumerate(actual.groupby(documents.source)):
        target = group.target.iloc[0]
        size = group["size"].sum()
        copies = group.taken / group["size"]
        assert (group.source_size == size).all()
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2 + 1
        assert set(copies) <= {target // size, -(-target // size)} <= {0, 1, 2}
        allocations.append((target / (5, 2, 1)[i % 3], target == 2 * size))
    assert all(
        is_capped or target_per_weight == pytest.approx(max(allocations)[0])
        for target_per_weight, is_capped in allocations
    )
