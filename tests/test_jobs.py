"""Tests for the end-to-end jobs, their configuration and the CLI."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Observation

from rosterlens.cli import main
from rosterlens.config import Config, ModelSettings, load_config
from rosterlens.model.classifier import AttritionModel, SingleClassError
from rosterlens.operators.cleaning import parse_fields
from rosterlens.operators.roc import roc_auc
from rosterlens.plans import runs
from rosterlens.plans.intake import (
    create_employee_table,
    employee_table,
    upsert_export,
    validate_export,
)
from rosterlens.queries.preparation import preprocess_employees
from rosterlens.queries.runs import train_run
from rosterlens.queries.sql import render_statement
from rosterlens.session import configured
from rosterlens.sources.schemas import MissingColumnsError
from rosterlens.sources.tables import read_csv, read_table, table_path, write_csv
from tests.support import assert_tables_equal, get_query_plan, records, run_sql


def _read_document(directory: Path, name: str) -> dict:
    return json.loads((directory / name).read_bytes())


def test_bundled_config_matches_defaults(spark):
    assert (
        load_config(spark, Path(__file__).parents[1] / "conf" / "rosterlens.yaml")
        == Config()
    )


def test_config_precedence_is_arguments_then_file_then_defaults(
    spark, tmp_path, caplog
):
    path = tmp_path / "settings.json"
    model_settings = {"random_state": 7, "cv_folds": 4, "x": 1}
    path.write_text(json.dumps({"report_date": "2024-07-01", "model": model_settings}))
    config = load_config(spark, path).override(
        model={"random_state": 0, "cv_folds": None}
    )
    assert config.model == ModelSettings(random_state=0, cv_folds=4)
    assert config.report_date == date(2024, 7, 1)
    assert "config.model.x" in caplog.text


@pytest.mark.parametrize(
    "model", [{"cv_folds": 1}, {"test_size": 1}, {"cv_folds": "5"}, 5]
)
def test_rejects_invalid_model_settings(model):
    with pytest.raises(ValueError, match="must"):
        Config().override(model=model)


def test_invalid_yaml_error_includes_file_name(spark, tmp_path):
    (tmp_path / "settings.yaml").write_text("model: [unclosed")
    with pytest.raises(ValueError, match="settings.yaml is not valid YAML"):
        load_config(spark, tmp_path / "settings.yaml")


def test_analysis_of_csv_export_writes_both_reports(spark, odd_dir, tmp_path):
    write_csv(
        read_table(spark, odd_dir, "employee_export").repartition(3),
        tmp_path / "export",
    )
    (tmp_path / runs.ANALYTICS_SUMMARY_FILE).write_text(
        "{ left by a run that was stopped"
    )
    analysis = runs.run_analysis(spark, tmp_path / "export", tmp_path)
    expected = run_sql(render_statement("analyze_run"), odd_dir)
    assert_tables_equal(analysis.groups.toArrow(), expected)

    summary = _read_document(tmp_path, runs.ANALYTICS_SUMMARY_FILE)
    fairness = _read_document(tmp_path, runs.EQUITY_ANALYSIS_FILE)
    tests = {test["feature"]: test for test in fairness["chi_square_tests"]}
    ratios = {
        ratio["group_column"]: ratio["bias_ratio"] for ratio in fairness["bias_ratios"]
    }
    assert (len(summary), len(tests), len(ratios)) == (7, 4, 3)
    for group in expected.to_pylist():
        dimension = group["dimension"]
        metrics = summary[f"attrition_by_{dimension.removesuffix('_band')}"][
            group["group_value"]
        ]
        assert metrics == {name: group[name] for name in metrics}
        assert tests[dimension]["p_value"] == pytest.approx(group["p_value"])
        assert ratios.get(dimension) == pytest.approx(group["bias_ratio"])


def test_train_run_auc_is_close_to_full_dataset_fit(spark, data_dir):
    enriched = run_sql(render_statement("full_run"), data_dir)
    valid_df = spark.createDataFrame(
        enriched.select(["attrition", *runs.EXPORT_FEATURES]).drop_null()
    )
    baseline = roc_auc(
        AttritionModel.fit(valid_df, runs.EXPORT_FEATURES).score(valid_df), []
    ).first()
    (actual,) = records(train_run(spark, data_dir))
    assert (actual["rows_used"], actual["leavers"]) == (
        baseline.leavers + baseline.stayers,
        baseline.leavers,
    )
    assert actual["tp"] + actual["fn"] == round(0.2 * baseline.leavers)
    assert actual["tn"] + actual["fp"] == round(0.2 * baseline.stayers)
    assert [actual["roc_auc"], actual["cv_auc_mean"]] == pytest.approx(
        [baseline.roc_auc] * 2, abs=0.06
    )


def test_jobs_raise_clear_errors_on_invalid_input(spark, tmp_path):
    single_class_path = tmp_path / "stayers.csv"
    single_class_path.write_text("is_active,salary\nyes,100\nyes,200\n")
    with pytest.raises(FileNotFoundError, match="absent"):
        runs.run_full(spark, tmp_path / "absent", tmp_path)
    with pytest.raises(MissingColumnsError, match="department, hire_date"):
        runs.run_analysis(spark, single_class_path, tmp_path)
    with pytest.raises(SingleClassError):
        runs.run_training(spark, single_class_path, tmp_path)
    with pytest.raises(ValueError, match="would replace the input"):
        runs.run_full(spark, tmp_path / runs.ENRICHED_DIR, tmp_path)


def test_union_of_accepted_and_quarantined_rows_equals_distinct_input(
    spark, odd_dir, tmp_path
):
    export = read_table(spark, odd_dir, "employee_export")
    allowed_values = {
        "level": ["Mid"],
        "department": ["Sales"],
        "gender": ["Male", "Female"],
    }
    assert validate_export(export, {}, tmp_path).accepted.isEmpty()
    accepted, quarantined, violations = validate_export(
        export, allowed_values, tmp_path
    )
    assert not accepted.isEmpty()
    assert_tables_equal(
        accepted.union(quarantined).toArrow(), export.distinct().toArrow()
    )
    assert violations.select("exported_at").distinct().count() == quarantined.count()
    with pytest.raises(MissingColumnsError, match="gender, salary"):
        validate_export(export.drop("salary", "gender"), allowed_values, tmp_path)


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    export = read_table(spark, odd_dir, "employee_export")
    newer, older = (
        export.where(f"exported_at {op} '2024-10-03'") for op in (">=", "<")
    )
    for batch in (newer, older, older):
        target = create_employee_table(
            read_table(spark, odd_dir, "employees"), tmp_path
        )
        merged = upsert_export(target, batch)
    assert_tables_equal(
        merged.toArrow(), run_sql(render_statement("upsert_employees"), odd_dir)
    )


def test_small_upsert_writes_only_changed_rows(spark, odd_dir, tmp_path):
    export = read_table(spark, odd_dir, "employee_export")
    target = create_employee_table(read_table(spark, odd_dir, "employees"), tmp_path)
    assert "Window" not in get_query_plan(
        upsert_export(target, export.where("employee_id % 20 = 0"))
    )
    merged = upsert_export(target, export.where("employee_id % 20 != 0"))
    assert [path.suffix for path in sorted(tmp_path.iterdir())[1:]] == [
        ".changes",
        ".snapshot",
    ]
    assert_tables_equal(
        merged.toArrow(), run_sql(render_statement("upsert_employees"), odd_dir)
    )


def test_full_command_applies_config(spark, data_dir, tmp_path):
    (tmp_path / "settings.yaml").write_text(
        "model: {cv_folds: 3}\nfeature_engineering: {avg_rating: false}\noutput: {output_dir: x}"
    )
    checkpoints_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    options = ["-o", str(tmp_path), "-c", str(tmp_path / "settings.yaml")]
    assert main(["full", table_path(data_dir, "employee_export"), *options]) == 0

    expected = run_sql(render_statement("full_run"), data_dir).select(
        ["hire_date", "salary", "is_active"]
    )
    metrics = _read_document(tmp_path, runs.MODEL_METRICS_FILE)
    reloaded_df = parse_fields(read_csv(spark, tmp_path / runs.ENRICHED_DIR, {}))
    assert_tables_equal(reloaded_df.select(expected.column_names).toArrow(), expected)
    overview = _read_document(tmp_path, runs.ANALYTICS_SUMMARY_FILE)["overview"]
    assert overview["total_employees"] == len(expected["is_active"].drop_null())
    assert metrics["roc_auc"] > 0.6 and len(metrics["cross_validation"]["scores"]) == 3
    assert set(runs.EXPORT_FEATURES) - set(metrics["feature_importance"]) == {
        "avg_rating"
    }
    assert list(metrics["classification_report"]) == [
        "0",
        "1",
        "macro avg",
        "weighted avg",
    ]
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == checkpoints_before
    )


def test_validate_command_accounts_for_every_distinct_row(
    spark, odd_dir, tmp_path, caplog
):
    assert (
        main(["validate", table_path(odd_dir, "employee_export"), "-o", str(tmp_path)])
        == 0
    )
    counts = re.search(r"Accepted (\d+) rows; quarantined (\d+)", caplog.text).groups()
    distinct_df = read_table(spark, odd_dir, "employee_export").distinct()
    assert sum(map(int, counts)) == distinct_df.count()


def test_pay_equity_command_accepts_header_aliases(spark, tmp_path, caplog):
    payroll_path = tmp_path / "payroll.csv"
    payroll_path.write_text(
        "Gender,JobLevel,Salary,Promotion\nMale,Mid,100,1\nFemale,Mid,80,0\n"
    )
    assert main(["pay-equity", str(payroll_path), "-o", str(tmp_path)]) == 0
    assert "Male staff are paid more on average, by 20.0%" in caplog.text
    assert spark.read.parquet(str(tmp_path / "promotion_rate_by_gender")).count() == 2


def test_audit_command_accepts_custom_outcome_and_group_columns(spark, tmp_path):
    (tmp_path / "staff.csv").write_text(
        "Site,Bonus\nOslo,yes\nOslo,no\nRome,yes\nRome,\n"
    )
    options = ["--by", "site", "--against", "site", "Rome", "-o", str(tmp_path)]
    assert main(["audit", str(tmp_path / "staff.csv"), "bonus", *options]) == 0
    sites = _read_document(tmp_path, "bonus_audit.json")["dimensions"]["site"]
    assert (sites["compared_with"], sites["impact_ratio"]) == ("Rome", 0.5)
    assert [group["records"] for group in sites["groups"].values()] == [2, 1]


def test_merge_command_requires_master_data_only_for_initial_load(
    spark, odd_dir, tmp_path
):
    merge_args = ["merge", table_path(odd_dir, "employee_export"), "-o", str(tmp_path)]
    assert main(merge_args) == 1
    with configured(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}):
        assert (
            main([*merge_args, "--master-data", table_path(odd_dir, "employees")]) == 0
        )
    assert main(merge_args) == 0
    merged = employee_table(spark, tmp_path).read()
    assert_tables_equal(
        merged.toArrow(), run_sql(render_statement("upsert_employees"), odd_dir)
    )


def test_stream_command_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "talent_profiles")
    for _ in range(2):
        assert main(["stream", "high-risk-alerts", source, "-o", str(tmp_path)]) == 0
    alerts = spark.read.parquet(str(tmp_path / "result"))
    assert_tables_equal(
        alerts.toArrow(), run_sql(render_statement("stream_high_risk_alerts"), odd_dir)
    )


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    assert (
        main(["query", "binary_metrics", odd_dir, "-o", table_path(tmp_path, "result")])
        == 0
    )
    result = read_table(spark, tmp_path, "result")
    assert_tables_equal(
        result.toArrow(), run_sql(render_statement("binary_metrics"), odd_dir)
    )


def test_query_command_applies_supported_settings_and_rejects_others(
    spark, odd_dir, tmp_path, caplog
):
    (tmp_path / "settings.yaml").write_text(
        "feature_engineering: {promotion_gap_threshold: 99999}"
    )
    options = [
        odd_dir,
        "-o",
        table_path(tmp_path, "result"),
        "-c",
        str(tmp_path / "settings.yaml"),
    ]
    assert main(["query", "configured_risk_score", *options]) == 0
    flags = (
        read_table(spark, tmp_path, "result").select("promotion_gap_flag").distinct()
    )
    assert flags.collect() == [(0,)]
    assert main(["query", "binary_metrics", *options]) == 1
    assert "would ignore these settings" in caplog.text


def test_feature_engineering_and_preprocessing_report_metrics(
    spark, odd_dir, tmp_path, caplog
):
    assert (
        main(["query", "build_all_features", odd_dir, "-o", str(tmp_path / "features")])
        == 0
    )
    scores = (
        run_sql(render_statement("build_all_features"), odd_dir)
        .to_pandas()
        .attrition_risk_score
    )
    logged_metrics = dict(message.split(": ") for message in caplog.messages[-3:])
    assert int(logged_metrics["high_risk"]) == (scores >= 50).sum()
    assert float(logged_metrics["mean_risk_score"]) == pytest.approx(scores.mean())

    observation = Observation()
    preprocessed = preprocess_employees(spark, odd_dir, observation).toArrow()
    assert (len(observation.get), observation.get["rows"]) == (
        11,
        preprocessed.num_rows,
    )
    assert observation.get["tenure band 3-5"] == preprocessed[
        "tenure_band"
    ].to_pylist().count("3-5")
    assert observation.get["salary band P0-20"] == preprocessed[
        "salary_band"
    ].to_pylist().count("P0-20")


def test_command_without_input_returns_exit_code_one(spark, caplog):
    assert main(["train"]) == 1
    assert "No input" in caplog.text
