"""Read and write tables as Parquet or as directories of UTF-8 CSV files with headers."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rosterlens.functions.dates import format_utc_timestamp
from rosterlens.functions.names import verbatim
from rosterlens.runtime.filesystem import (
    Location,
    join_path,
    require_location,
    is_hidden,
)
from rosterlens.sources.declared import (
    MALFORMED_LINE,
    require_parseable,
    cast_to_schema,
)
from rosterlens.sources.schemas import (
    Schema,
    schema_to_ddl,
    normalise_column_names,
    normalise_columns,
)

_PARQUET_SIGNATURE = b"PAR1"
_FILE_PREFIX = "part-"

# Always overwrite the entire output and write a _SUCCESS marker, regardless of cluster defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_CSV_ROWS_PER_FILE = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_input(
    spark: SparkSession,
    path: str,
    schema: Schema,
    line_breaks: bool = True,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV file or directory, detecting the format and normalising column names.

    CSV files must have a header. Columns are cast to their declared types, but Parquet columns
    declared as strings keep their stored type. A failed cast or a CSV line with the wrong number
    of fields fails the job. With ``keep_unreadable``, the row is instead returned with its raw
    text in ``unreadable``.
    """
    if Location(spark, _find_first_file(spark, path)).starts_with(_PARQUET_SIGNATURE):
        raw_df = normalise_columns(spark.read.parquet(str(path)))
    else:
        raw_df = _read_csv_text(spark, path, line_breaks)
    typed_df = cast_to_schema(raw_df, schema)
    return typed_df if keep_unreadable else require_parseable(typed_df)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, line_breaks: bool = True
) -> DataFrame:
    """Read CSV like ``read_input``, casting declared columns by name and leaving others as strings.

    With ``line_breaks``, multiline fields are supported and each file is read by a single task.
    Otherwise files are splittable, and an embedded line break is reported as a malformed line.
    """
    return require_parseable(
        cast_to_schema(_read_csv_text(spark, path, line_breaks), schema)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files whose values round-trip through ``read_csv``.

    The only exception is empty strings, which are read back as null. Timestamps use the export
    format so that one job's output can be another job's input.
    """
    timestamps = {
        name: format_utc_timestamp(verbatim(name))
        for name, dtype in rows.dtypes
        if dtype == "timestamp"
    }
    writer = _create_overwrite_writer(rows.withColumns(timestamps), path)
    writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(str(path))


def write_table(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``split_by``, and read it back."""
    writer = _create_overwrite_writer(
        rows, path, f"{split_by}=" if split_by else _FILE_PREFIX
    )
    writer.parquet(str(path), partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def require_no_path_overlap(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting any output path would delete the input."""
    for output_path in output_paths:
        if Location(spark, output_path).contains(Location(spark, input_path)):
            raise ValueError(
                f"The output {output_path} would replace the input {input_path}"
            )


def _create_overwrite_writer(
    rows: DataFrame, path: str, expected_prefix: str = _FILE_PREFIX
) -> DataFrameWriter:
    """Create a writer that overwrites previous output, even if partial. Raise on unrelated files."""
    for name in Location(rows.sparkSession, path).names():
        if not (is_hidden(name) or name.startswith(expected_prefix)):
            raise FileExistsError(
                f"Not replacing {path}: {name} is not from an earlier output"
            )
    return rows.write.mode("overwrite").options(**_FULL_OVERWRITE_OPTIONS)


def _read_csv_text(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """Read all CSV columns as strings, taking the column order from the first file's header.

    A mismatched header fails the job rather than silently misaligning columns. Column pruning is
    disabled so that each line's field count is validated even when few columns are selected.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=line_breaks, columnPruning=False
    )
    header = reader.csv(_find_first_file(spark, path)).columns
    names = normalise_column_names(header)
    string_schema = dict.fromkeys([*header, MALFORMED_LINE], "string")
    options = {"enforceSchema": False, "columnNameOfCorruptRecord": MALFORMED_LINE}
    return reader.csv(str(path), schema_to_ddl(string_schema), **options).toDF(
        *names, MALFORMED_LINE
    )


def _find_first_file(spark: SparkSession, path: str) -> str:
    first_file = require_location(spark, path).first_data_file()
    if first_file is None:
        raise FileNotFoundError(f"Input path holds no data file: {path}")
    return first_file
