"""Traversal of reporting hierarchies of any depth, including those with cycles.

Both operators use pointer doubling: each iteration doubles the distance to a manager's ancestor
pointer, so a chain of length L takes about log2(L) iterations. Each iteration holds one row per
manager, never the transitive closure, and is staged to shared storage before the next one starts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from rosterlens.operators.attrition import outcome_count_aggs, with_attrition_rate
from rosterlens.operators.preparation import add_attrition
from rosterlens.runtime.joins import join_skewed
from rosterlens.runtime.limits import max_group_rows
from rosterlens.runtime.scratch import stage

_MANAGER_POINTER_SQL = "nullif(manager_id, employee_id) AS pointer"
_TOTALS = ("org_size", "headcount", "attritions")


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's root (``top_id``) and ``depth`` in the hierarchy.

    A root is an employee whose manager is null, themselves, or not in the table. Employees in or
    below a cycle are marked ``unresolved``.
    """
    # Each chain has been traversed ``depth`` hops up to ``top_id``, whose manager is ``pointer``.
    chains = employees.selectExpr(
        "employee_id", "employee_id AS top_id", "0L AS depth", _MANAGER_POINTER_SQL
    )
    manager_ids = chains.selectExpr("pointer AS employee_id").dropna().distinct()
    managers = stage(
        chains.join(manager_ids, "employee_id", "semi"), open=count("pointer")
    )

    # Depths are contiguous, so if an iteration resolves no chains, all remaining ones lead to cycles.
    previous_open_count = None
    while managers.metrics["open"] not in (0, previous_open_count):
        previous = managers
        previous_open_count = managers.metrics["open"]
        extended = _extend_chains(previous.rows, previous.rows)
        managers = stage(extended, open=count("pointer"))
        previous.folder.remove()

    return _extend_chains(chains, managers.rows).selectExpr(
        "employee_id",
        "IF(pointer IS NULL, top_id, NULL) AS top_id",
        "int(IF(pointer IS NULL, depth, NULL)) AS depth",
        "pointer IS NOT NULL AS unresolved",
    )


def organisation_attrition(employees: DataFrame) -> DataFrame:
    """Compute each manager's organisation size and attrition over direct and indirect reports.

    Members of a cycle count as reports of each other, but never of themselves.
    """
    nodes = add_attrition(employees).selectExpr(
        "employee_id", _MANAGER_POINTER_SQL, "attrition"
    )
    teams = (
        nodes.filter("pointer IS NOT NULL")
        .groupBy(col("pointer").alias("employee_id"))
        .agg(count("*").alias("org_size"), *outcome_count_aggs())
    )
    managers = stage(
        nodes.join(teams, "employee_id")
        .withColumn("team", struct(*_TOTALS))
        .selectExpr("*", "employee_id AS lowest_id", "org_size AS width"),
        widest=F.max("width"),
    )

    # If doubling the distance reaches the same set of managers, those managers are cycle members.
    finished_dfs: list[DataFrame] = []
    staged = managers
    active = managers.rows
    previous_reached_count = managers.row_count
    while True:
        staged = stage(
            _propagate_totals(active, staged.metrics["widest"] or 0),
            widest=F.max("width"),
            reached=count_if("reached"),
            renamed=count_if(expr("reached AND renamed")),
        )
        finished_dfs.append(staged.rows.filter("pointer IS NULL AND NOT reached"))
        active = staged.rows.filter("pointer IS NOT NULL OR reached")
        reached_count = staged.metrics["reached"]
        relabelled_count = staged.metrics["renamed"]
        if reached_count in (0, previous_reached_count) and not relabelled_count:
            break
        previous_reached_count = reached_count

    finished_dfs.append(active.filter("NOT reached"))
    if reached_count:
        finished_dfs.append(_compute_cycle_totals(active))
    organisations = reduce(DataFrame.unionByName, finished_dfs).selectExpr(
        "employee_id AS manager_id", "team.org_size AS direct_reports", *_TOTALS
    )
    return with_attrition_rate(organisations)


def _extend_chains(chains: DataFrame, managers: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain of the manager it points to."""
    ancestors = managers.selectExpr(
        "employee_id AS pointer", "struct(top_id, depth, pointer) AS above"
    )
    joined = join_skewed(
        chains.filter("pointer IS NOT NULL"), ancestors, ["pointer"], "left"
    )
    extended = joined.selectExpr(
        "employee_id",
        "coalesce(above.top_id, top_id) AS top_id",
        "depth + zeroifnull(above.depth + 1) AS depth",
        "above.pointer AS pointer",
    )
    return extended.unionByName(chains.filter("pointer IS NULL"))


def _propagate_totals(managers: DataFrame, max_width: int) -> DataFrame:
    """Double the number of levels that each manager's totals and pointer span.

    When the pointer is k hops up, a manager's totals cover k levels of reports. The next k levels
    come from the totals of the rows pointing to that manager. ``lowest_id`` is the minimum id on
    the path to the pointer; for cycle members, it converges to an identifier for the cycle.

    ``width`` counts the employees exactly k hops below a manager. It is an upper bound on the rows
    pointing to that manager, so hot keys are already known from the previous iteration.
    """
    unresolved = managers.filter("pointer IS NOT NULL")
    ancestors = managers.selectExpr(
        "employee_id AS pointer", "struct(pointer, lowest_id) AS above"
    )
    descendant_totals = unresolved.groupBy(col("pointer").alias("employee_id")).agg(
        _sum_totals("below"), F.sum("width").alias("width_below")
    )
    if max_width > max_group_rows(managers.sparkSession):
        key_counts = managers.selectExpr("employee_id AS pointer", "width AS _rows")
        joined = join_skewed(unresolved, ancestors, ["pointer"], "left", key_counts)
    else:
        joined = unresolved.join(ancestors, "pointer", "left")
    return (
        joined.unionByName(managers.filter("pointer IS NULL"), allowMissingColumns=True)
        .join(descendant_totals, "employee_id", "left")
        .selectExpr(
            "employee_id",
            "attrition",
            "team",
            "above.pointer AS pointer",
            "least(lowest_id, above.lowest_id) AS lowest_id",
            "above.lowest_id < lowest_id AS renamed",
            "below IS NOT NULL AS reached",
            "zeroifnull(width_below) AS width",
            *[f"{name} + zeroifnull(below.{name}) AS {name}" for name in _TOTALS],
        )
    )


def _compute_cycle_totals(managers: DataFrame) -> DataFrame:
    """For each cycle member, sum the team totals in and below its cycle, excluding the member itself.

    Every row in ``managers`` must already point to a member of its cycle.
    """
    cycle_members = managers.filter("reached")
    cycle_totals = (
        managers.select("pointer", "team.*")
        .groupBy(col("pointer").alias("employee_id"))
        .agg(_sum_totals("teams"))
        .join(cycle_members.select("employee_id", "lowest_id"), "employee_id")
        .select("lowest_id", "teams.*")
        .groupBy("lowest_id")
        .agg(_sum_totals("loop"))
    )
    return (
        join_skewed(cycle_members, cycle_totals, ["lowest_id"])
        .withColumns(
            {
                "org_size": expr("loop.org_size - 1"),
                "headcount": expr("loop.headcount - int(attrition IS NOT NULL)"),
                "attritions": expr("loop.attritions - zeroifnull(attrition)"),
            }
        )
        .drop("loop")
    )


def _sum_totals(name: str) -> Column:
    return struct(*[F.sum(column).alias(column) for column in _TOTALS]).alias(name)
