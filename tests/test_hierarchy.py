"""Test hierarchy operators on edge-case graphs against a naive ancestor traversal."""

import random

import pytest

from rosterlens.operators.hierarchy import organisation_attrition, reporting_chains
from rosterlens.runtime import joins
from tests.support import collect_by_key


def _generate_random_hierarchy(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {
        emp_id: rng.choice([emp_id - 1, rng.randrange(205)]) for emp_id in range(200)
    }


HIERARCHIES = {
    "nobody": {},
    "only tops": {1: None, 2: 2, 3: 99},
    "long chain": {emp_id: emp_id - 1 for emp_id in range(130)},
    "loops of several lengths": {
        100 * length + offset: 100 * length + (offset + 1) % length
        for length in (2, 3, 4, 8, 37)
        for offset in range(length)
    },
    "long tail into a short loop": {
        0: 1,
        **{emp_id: emp_id - 1 for emp_id in range(1, 40)},
    },
    "random": _generate_random_hierarchy(1),
}


def _get_ancestors(links: dict, emp_id: int) -> list[int]:
    chain = [emp_id]
    while links[chain[-1]] in links and links[chain[-1]] not in chain:
        chain.append(links[chain[-1]])
    return chain[1:]


def _is_active(emp_id: int) -> bool | None:
    return (True, False, True, None)[emp_id % 4]


@pytest.fixture(params=HIERARCHIES)
def links(request):
    return HIERARCHIES[request.param]


@pytest.fixture
def employees(table, links):
    rows = [
        (emp_id, manager_id, _is_active(emp_id)) for emp_id, manager_id in links.items()
    ]
    return table("employee_id bigint, manager_id bigint, is_active boolean", rows)


def test_reporting_chains_match_naive_traversal(employees, links):
    expected = {}
    for emp_id in links:
        *descendants, root = emp_id, *_get_ancestors(links, emp_id)
        has_cycle = links[root] in links and links[root] != root
        expected[emp_id] = (
            [None, None, True] if has_cycle else [root, len(descendants), False]
        )
    actual = collect_by_key(reporting_chains(employees), "employee_id")
    assert {
        emp_id: list(row.values())[1:] for emp_id, row in actual.items()
    } == expected


def test_organisation_attrition_counts_each_employee_once_per_ancestor(
    employees, links
):
    expected = {}
    for emp_id in links:
        for ancestor in _get_ancestors(links, emp_id):
            status = _is_active(emp_id)
            increments = (
                links[emp_id] == ancestor,
                1,
                status is not None,
                status is False,
            )
            totals = expected.get(ancestor, [0] * 4)
            expected[ancestor] = [
                sum(pair) for pair in zip(totals, increments, strict=True)
            ]
    actual = collect_by_key(organisation_attrition(employees), "manager_id")
    assert {
        manager_id: list(row.values())[1:5] for manager_id, row in actual.items()
    } == expected


def test_salts_root_that_becomes_hot_key_in_later_iteration(
    table, scale_out, monkeypatch
):
    salted_keys = []
    original_join_salted = joins._join_salted

    def spy_join_salted(df, *args):
        salted_keys.append({row.pointer for row in df.filter("_salts > 1").collect()})
        return original_join_salted(df, *args)

    monkeypatch.setattr(joins, "_join_salted", spy_join_salted)
    monkeypatch.delattr(joins, "_sampled_counts")
    # Six-level ternary tree: the root and each of its children have 81 descendants 4 levels down.
    rows = [(emp_id, (emp_id - 1) // 3, True) for emp_id in range(364)]
    employees = table("employee_id bigint, manager_id bigint, is_active boolean", rows)
    actual = collect_by_key(organisation_attrition(employees), "manager_id")
    assert [actual[manager_id]["org_size"] for manager_id in (0, 1, 4, 13, 40)] == [
        363,
        120,
        39,
        12,
        3,
    ]
    assert salted_keys == [{0}]
