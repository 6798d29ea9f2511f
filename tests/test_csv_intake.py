"""Tests that CSV ingestion never silently drops a field. All malformed lines are synthetic."""

import pytest

from rosterlens.cli import main
from rosterlens.plans.intake import run_validation
from rosterlens.session import configured
from rosterlens.sources.schemas import EMPLOYEE_EXPORT
from rosterlens.sources.tables import read_csv, read_input
from tests.support import collect_column, utc

HEADER = "employee_id,exported_at,level,department,gender,hire_date,is_active,manager_id,salary"
VALID_LINE = "1,2024-10-01 08:00:00,Mid,HR,Male,2020-01-05,yes,9,61000"

# Maps each invalid line to its expected validation error: (field_name, problem, raw_value).
INVALID_LINES = {
    "E" + VALID_LINE: ("employee_id", "unparseable", "E1"),
    VALID_LINE[1:]: ("employee_id", "missing", None),
    VALID_LINE.replace("2024-10-01 08:00:00", "45566"): (
        "exported_at",
        "unparseable",
        "45566",
    ),
    VALID_LINE.replace(",9,", ",nine,"): ("manager_id", "unparseable", "nine"),
    VALID_LINE.replace("61000", "61,000"): (
        "line",
        "malformed",
        VALID_LINE.replace("61000", "61,000"),
    ),
    VALID_LINE.removesuffix(",61000"): (
        "line",
        "malformed",
        VALID_LINE.removesuffix(",61000"),
    ),
}


@pytest.fixture
def export(tmp_path):
    def write_export(*lines: str) -> str:
        (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines, ""]))
        return str(tmp_path / "export.csv")

    return write_export


def test_validation_quarantines_invalid_rows_and_reports_raw_values(
    spark, export, tmp_path
):
    accepted_df, quarantine_df, problems_df = run_validation(
        spark, export(VALID_LINE, *INVALID_LINES), tmp_path / "out"
    )
    assert (accepted_df.count(), quarantine_df.count()) == (1, len(INVALID_LINES))
    actual = {
        tuple(row)
        for row in problems_df.select("field_name", "problem", "raw_value").collect()
    }
    assert actual == {*INVALID_LINES.values(), ("salary", "missing", None)}


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    "line", [line for line in INVALID_LINES if INVALID_LINES[line][1] != "missing"]
)
def test_read_input_fails_on_malformed_rows_despite_column_pruning(
    spark, export, line, line_breaks
):
    df = read_input(spark, export(VALID_LINE, line), EMPLOYEE_EXPORT, line_breaks)
    with pytest.raises(
        Exception, match=f"Unreadable input: .*{INVALID_LINES[line][2]}"
    ):
        df.select("level").count()


def test_cli_error_reports_unparseable_value(spark, tmp_path, caplog):
    lines = [
        "employee_id,is_active,department,hire_date,salary,satisfaction_score,rating_3"
    ]
    lines += [f"E{n},yes,HR,2020-01-05,100,5,3" for n in range(3)]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    assert (
        main(["analyze", str(tmp_path / "export.csv"), "-o", str(tmp_path / "out")])
        == 1
    )
    assert '"raw_value":"E0"' in caplog.messages[-1]


def test_timestamps_default_to_utc_unless_offset_is_specified(spark, export):
    timestamps = ["2024-10-01", " 2024-10-01 08:00:00.25 ", "2024-10-01T10:00:00+02:00"]
    lines = [f"{n},{timestamp},,,,,,," for n, timestamp in enumerate(timestamps)]
    actual = collect_column(
        read_csv(spark, export(*lines), EMPLOYEE_EXPORT), "exported_at"
    )
    assert actual == [
        utc(2024, 10, 1),
        utc(2024, 10, 1, 8, 0, 0, 250_000),
        utc(2024, 10, 1, 8),
    ]


def test_csv_is_split_into_partitions_when_multiline_is_disabled(spark, export):
    path = export(*[f"{n}{VALID_LINE[1:]}" for n in range(5000)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_input(spark, path, EMPLOYEE_EXPORT, line_breaks=False)
        assert df.rdd.getNumPartitions() > 4
        assert collect_column(df, "employee_id") == list(range(5000))
