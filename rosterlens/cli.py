"""CLI with one subcommand per job, for ``python -m rosterlens`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Observation, SparkSession

from rosterlens.config import Config, load_config
from rosterlens.plans import audit, intake, pay_equity, runs
from rosterlens.queries.catalog import all_queries
from rosterlens.runtime.filesystem import join_path
from rosterlens.session import build_session
from rosterlens.sources.tables import read_input, require_no_path_overlap, write_table
from rosterlens.streaming import employees, monitors, scoring
from rosterlens.streaming.feed import StreamConfig

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Config, argparse.Namespace], None]

STREAMING_JOBS = {
    "clean-export": employees.start_clean_export,
    "attrition-by-department": employees.start_attrition_by_department,
    "manager-changes": employees.start_manager_changes,
    "pay-gap": monitors.start_pay_gap,
    "monthly-metrics": monitors.start_monthly_metrics,
    "high-risk-alerts": scoring.start_high_risk_alerts,
    "attrition-scores": scoring.start_attrition_scores,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 for invalid input or configuration, else 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlens").setLevel(logging.INFO)
    spark = build_session(f"rosterlens {arguments.command}")
    try:
        arguments.run(spark, load_config(spark, arguments.config), arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc, exc_info=arguments.verbose)
        return 1
    except PySparkException as spark_exc:
        if spark_exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.error(
            "%s",
            spark_exc.getMessageParameters()["errorMessage"],
            exc_info=arguments.verbose,
        )
        return 1
    return 0


def _run_full_pipeline(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Clean and enrich an export, write both reports and train the classifier."""
    runs.run_full(spark, arguments.input, arguments.output, config)


def _run_analysis(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Write the descriptive report and the fairness report on an export."""
    runs.run_analysis(spark, arguments.input, arguments.output, config)


def _run_training(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Train and cross-validate the attrition classifier on an export."""
    runs.run_training(spark, arguments.input, arguments.output, config)


def _run_validation(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Split an export into accepted and quarantined rows, and report validation errors."""
    intake.run_validation(spark, arguments.input, arguments.output, config)


def _run_merge(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Merge an export into the employee table in the output directory."""
    table_path = arguments.output or join_path(config.output.output_dir, "employees")
    intake.run_merge(
        spark,
        arguments.input,
        table_path,
        arguments.master_data,
        config.data.line_breaks,
    )


def _run_pay_equity(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Write the pay-equity report and its findings from payroll records."""
    output_dir = arguments.output or config.output.output_dir
    pay_equity.run_pay_equity(
        spark, arguments.input, output_dir, config.data.line_breaks
    )


def _run_audit(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Test a boolean column of any table for group disparities, and write the audit as JSON."""
    outcome_col = arguments.outcome
    output_dir = arguments.output or config.output.output_dir
    df = read_input(
        spark, arguments.input, {outcome_col: "boolean"}, config.data.line_breaks
    )
    report_path = join_path(output_dir, f"{outcome_col}_audit.json")
    audit.audit_outcome(
        df, outcome_col, arguments.by, report_path, dict(arguments.against)
    )


def _run_stream(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Start a streaming job, or resume a previous run from the output directory."""
    output_dir = arguments.output or join_path(config.output.output_dir, arguments.name)
    stream_config = StreamConfig(
        spark, arguments.source, output_dir, arguments.interval, config=config
    )
    STREAMING_JOBS[arguments.name](stream_config).finish()
    log.info("%s is up to date", stream_config.path("result"))


def _run_query(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    """Run a built-in query on a directory of standard tables, and write the result as Parquet."""
    output_dir = arguments.output or join_path(config.output.output_dir, arguments.name)
    require_no_path_overlap(spark, arguments.data_dir, output_dir)
    query = all_queries()[arguments.name]
    available_options = {"config": config, "report": Observation()}
    options = {
        name: available_options[name]
        for name in available_options.keys() & inspect.signature(query).parameters
    }
    if "config" not in options and config != Config(
        data=config.data, output=config.output
    ):
        raise ValueError(
            f"{arguments.name} runs on the defaults, and would ignore these settings"
        )
    write_table(query(spark, arguments.data_dir, **options), output_dir)
    log.info("Wrote %s to %s", arguments.name, output_dir)
    for metric, value in (options["report"].get if "report" in options else {}).items():
        log.info("%s: %s", metric, value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterlens", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("-o", "--output", help="the folder to write to")
        subparser.add_argument("-c", "--config", help="a YAML or JSON file of settings")
        subparser.add_argument(
            "-v", "--verbose", action="store_true", help="show where errors arose"
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_help = "the export, as Parquet or headed CSV (default: data.input_path of the settings)"
    jobs = {
        "full": _run_full_pipeline,
        "analyze": _run_analysis,
        "train": _run_training,
        "validate": _run_validation,
    }
    for name, handler in jobs.items():
        add_command(name, handler).add_argument("input", nargs="?", help=input_help)
    add_command("pay-equity", _run_pay_equity).add_argument(
        "input", help="payroll, as Parquet or CSV"
    )

    audit_parser = add_command("audit", _run_audit)
    audit_parser.add_argument("input", help="any table, as Parquet or headed CSV")
    audit_parser.add_argument("outcome", help="the yes/no column to audit")
    audit_parser.add_argument(
        "--by", nargs="+", required=True, help="the columns that form groups"
    )
    audit_parser.add_argument(
        "--against",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "GROUP"),
        help="the group to test the others against (default: the largest)",
    )

    merge_parser = add_command("merge", _run_merge)
    merge_parser.add_argument("input", help="the export, as Parquet or headed CSV")
    merge_parser.add_argument(
        "--master-data", help="the typed employees that a new table starts from"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "name", choices=STREAMING_JOBS, metavar="name", help="%(choices)s"
    )
    stream_parser.add_argument(
        "source", help="the folder into which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="keep running at a pace such as '5 minutes'"
    )

    query_parser = add_command("query", _run_query)
    queries = all_queries()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {handler.__doc__}" for name, handler in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    return parser
