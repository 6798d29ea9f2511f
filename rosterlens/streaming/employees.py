"""Streaming jobs for employee record versions and manager assignments."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rosterlens.operators.attrition import outcome_sum_aggs, with_attrition_rate
from rosterlens.operators.cleaning import parse_fields
from rosterlens.operators.managers import manager_change_columns, recent_assignments
from rosterlens.operators.preparation import add_attrition
from rosterlens.operators.repeats import deduplicate_stream
from rosterlens.session import configured
from rosterlens.sources.schemas import EMPLOYEE_EXPORT, EXPORT_KEY, MANAGER_HISTORY
from rosterlens.sources.stored_table import VersionedTable
from rosterlens.streaming.feed import StreamConfig, RunningJob
from rosterlens.streaming.statuses import (
    entry_id_bits,
    compute_status_deltas,
    get_arrow_batch_settings,
)

_TOTALS_SCHEMA = (
    "department string, headcount bigint, attritions bigint, attrition_rate double"
)


def start_clean_export(feed: StreamConfig) -> RunningJob:
    """Parse, deduplicate and append employee record versions, however late duplicates arrive."""
    return feed.append(
        deduplicate_stream(parse_fields(feed.read(EMPLOYEE_EXPORT)), EXPORT_KEY)
    )


def start_manager_changes(feed: StreamConfig) -> RunningJob:
    """Maintain each employee's recent manager change count and last change date.

    State holds one key per employee-manager pair and two values per employee, so no state entry
    grows with the number of assignments.
    """
    recent_df = recent_assignments(feed.read(MANAGER_HISTORY), feed.config.report_date)
    dedup_keys = ["employee_id", "manager_id"]
    distinct_managers_df = deduplicate_stream(recent_df.select(*dedup_keys), dedup_keys)
    change_dates_df = recent_df.select("employee_id", "change_date")
    changes_df = (
        distinct_managers_df.unionByName(change_dates_df, allowMissingColumns=True)
        .groupBy("employee_id")
        .agg(
            *manager_change_columns(count("manager_id")),
            F.max("change_date").alias("last_change_date")
        )
    )
    return feed.upsert(changes_df, ["employee_id"])


def start_attrition_by_department(feed: StreamConfig) -> RunningJob:
    """Maintain attrition by department using each employee's latest record version.

    A streaming aggregation cannot retract an older version's contribution, so the job stores each
    employee's status in state and applies each micro-batch's deltas to the totals.
    """
    totals = feed.result_table(["department"], _TOTALS_SCHEMA)
    export_df = feed.read(EMPLOYEE_EXPORT).select(
        *EXPORT_KEY, "department", "is_active"
    )
    id_bits = entry_id_bits(feed)
    deltas_df = compute_status_deltas(add_attrition(parse_fields(export_df)), id_bits)
    with configured(deltas_df.sparkSession, get_arrow_batch_settings(id_bits)):
        return feed.maintain(
            totals, deltas_df.writeStream, partial(_move_totals, totals)
        )


def _move_totals(totals: VersionedTable, movements: DataFrame, batch: int) -> None:
    combined_df = movements.unionByName(totals.read().drop("attrition_rate"))
    updated_df = combined_df.groupBy("department").agg(*outcome_sum_aggs())
    totals.replace(with_attrition_rate(updated_df.filter("headcount > 0")), batch)
