"""High-cardinality tests on a synthetic corrupt feed with near-unique department values."""

import json

import pytest
from pyspark.sql.functions import expr, lit

from rosterlens.operators.encoding import OneHotEncoding
from rosterlens.operators.expected_pay import equity_scores
from rosterlens.operators.representation import representation_by_level
from rosterlens.plans import runs
from tests.support import records

NUM_GROUPS = 100_010


@pytest.fixture
def staff(spark):
    """Return two employees per department, with additive department and level salary effects."""
    return spark.range(2 * NUM_GROUPS).selectExpr(
        "id AS employee_id",
        "format_string('D%06d', id div 2) AS department",
        "concat('L', id % 3) AS job_level",
        "double(40000 + id div 2 % 977 + id % 3 * 5000) AS salary",
    )


def test_reports_include_every_department(spark, staff, tmp_path):
    constant_columns = {
        "hire_date": "2020-01-05",
        "satisfaction_score": "5",
        "rating_3": "3",
    }
    export = staff.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    export = export.withColumn("is_active", expr("employee_id % 4 > 0"))
    export.write.parquet(str(tmp_path / "in"))
    analysis = runs.run_analysis(spark, tmp_path / "in", tmp_path)
    assert analysis.groups.filter("dimension = 'department'").count() == NUM_GROUPS

    summary = json.loads((tmp_path / runs.ANALYTICS_SUMMARY_FILE).read_bytes())
    departments_by_rate = [
        f"D{n:06d}" for start in (0, 1) for n in range(start, NUM_GROUPS, 2)
    ]
    assert list(summary["attrition_by_department"]) == departments_by_rate
    salaries = summary["salary_statistics"]["by_department"]
    assert (len(salaries), salaries["D000000"]["median"]) == (NUM_GROUPS, 42_500)
    fairness = json.loads((tmp_path / runs.EQUITY_ANALYSIS_FILE).read_bytes())
    assert len(fairness["bias_ratios"][1]["rates_by_group"]) == NUM_GROUPS
    assert fairness["chi_square_tests"][0]["chi2"] == pytest.approx(2 * NUM_GROUPS / 3)


def test_one_hot_encoding_covers_every_department(staff):
    encoding = OneHotEncoding.fit(staff, ["department"])
    mismatched_df = encoding.indicators.filter(
        "format_string('D%06d', position) != category"
    )
    assert (encoding.indicators.count(), mismatched_df.count()) == (NUM_GROUPS - 1, 0)
    (row,) = records(encoding.apply(staff.filter("employee_id = 200002")))
    assert row["department_flags"] == [int(n == 100_001) for n in range(1, NUM_GROUPS)]


def test_representation_contingency_table_is_complete(staff):
    cells = representation_by_level(staff.withColumnRenamed("department", "gender"))
    agg_exprs = ("count(*)", "sum(observed)", "max(degrees_of_freedom)", "max(chi2)")
    expected = [3 * NUM_GROUPS, 2 * NUM_GROUPS, 2 * (NUM_GROUPS - 1), NUM_GROUPS]
    assert list(cells.selectExpr(*agg_exprs).first()) == pytest.approx(expected)


def test_expected_pay_recovers_every_department_effect(staff):
    agg_exprs = ("count(*)", "max(abs(expected_salary - salary)) < 1e-5")
    assert equity_scores(staff).selectExpr(*agg_exprs).first() == (2 * NUM_GROUPS, True)
