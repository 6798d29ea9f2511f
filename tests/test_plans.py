"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from rosterlens.queries.catalog import all_queries
from rosterlens.session import configured
from tests.support import get_query_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
MAX_COMPILED_METHOD_BYTES = 8000

MAP_ONLY_QUERIES = (
    "parse_export_fields",
    "salary_bands",
    "build_all_features",
    "equity_scores",
    "stratified_split",
    "score_open_cases",
)


@pytest.fixture
def query(spark, data_dir):
    return lambda name: all_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", MAP_ONLY_QUERIES)
def test_map_only_queries_avoid_shuffle_and_stay_under_jit_limit(spark, query, name):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        result = query(name)
        assert not re.search(
            r"\) (Exchange|Window|Sort|\w*Python|MapIn)", get_query_plan(result)
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(result, "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("name", ["salary_distribution", "salary_statistics"])
def test_median_avoids_percentile_aggregate_for_large_groups(scale_out, query, name):
    assert "percentile" not in get_query_plan(query(name))


def test_distinct_scores_are_shuffled_once_after_aggregation(query):
    exchanges = re.findall(
        r"Exchange (\w+)\(([^)]*), \d+\)", get_query_plan(query("roc_auc"), "simple")
    )
    assert [
        (partitioning, re.sub(r"#\d+", "", key)) for partitioning, key in exchanges
    ] == [("hashpartitioning", key) for key in ("tool", "tool, range", "tool, score")]


def test_scan_uses_column_pruning_and_predicate_pushdown(query):
    plan = get_query_plan(query("manager_changes_from_history"))
    assert (
        "ReadSchema: struct<employee_id:bigint,manager_id:bigint,change_date:timestamp>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(change_date", plan)


def test_top_risk_by_department_applies_group_limit_before_shuffle(query):
    plan = get_query_plan(query("top_risk_by_department"), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)
