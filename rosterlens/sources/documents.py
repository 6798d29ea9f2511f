"""Read and write reports as single JSON documents. Reports hold aggregates, never per-person rows."""

import json
import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    map_values,
    struct,
    transform_values,
)
from pyspark.sql.types import DataType, MapType, StructType

from rosterlens.runtime.filesystem import Location, require_location
from rosterlens.runtime.summaries import iter_sorted_rows

log = logging.getLogger(__name__)

Document = dict[str, Any]


@dataclass(frozen=True)
class StreamedJsonObject:
    """A JSON object with one member per row of a materialised table, keyed by the ``key`` column.

    Rows are fetched lazily as the document is written, so they need not all fit in memory.
    """

    table: DataFrame
    key: str
    value: Callable[[Row], Any]
    where: Column | None = None
    order: str | None = None

    def items(self) -> Iterator[tuple[str, Any]]:
        rows = iter_sorted_rows(self.table, self.order or self.key, self.where)
        return ((row[self.key], self.value(row)) for row in rows)


def write_document(spark: SparkSession, document: Document, path: str) -> None:
    """Write standard JSON, overwriting any existing file. NaN and infinities become null."""
    Location(spark, path).write_text(chain(_iter_json_chunks(document, "\n"), "\n"))
    log.info("Wrote %s", path)


def read_document(spark: SparkSession, path: str) -> Document:
    return json.loads(require_location(spark, path, "Document").read_text())


def read_metrics(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Flatten a nested document's metrics into ``(path, value)`` rows with slash-separated paths.

    ``schema`` is a DDL string of structs and maps whose leaves are doubles.
    """
    document_df = spark.read.json(str(path), schema, multiLine=True, mode="FAILFAST")
    metric_arrays = [
        _flatten_metrics(col(field.name), field.dataType, [lit(field.name)])
        for field in document_df.schema
    ]
    return document_df.select(inline(concat(*metric_arrays)))


def _flatten_metrics(node: Column, dtype: DataType, keys: list[Column]) -> Column:
    """Recursively flatten a node into an array of ``(path, value)`` structs."""
    if isinstance(dtype, StructType):
        field_metrics = [
            _flatten_metrics(node[f.name], f.dataType, [*keys, lit(f.name)])
            for f in dtype
        ]
        return concat(*field_metrics)
    if isinstance(dtype, MapType):
        metrics_by_key = transform_values(
            node, lambda k, v: _flatten_metrics(v, dtype.valueType, [*keys, k])
        )
        return flatten(map_values(metrics_by_key))
    return array(struct(concat_ws("/", *keys).alias("path"), node.alias("value")))


def _iter_json_chunks(value: Any, newline_indent: str) -> Iterator[str]:
    """Yield indented JSON in chunks. The standard encoder needs each object fully in memory."""
    if isinstance(value, Mapping | StreamedJsonObject):
        members = (
            (f"{_encode_scalar(str(key))}: ", item) for key, item in value.items()
        )
        brackets = "{}"
    elif isinstance(value, list | tuple):
        members = (("", item) for item in value)
        brackets = "[]"
    else:
        yield _encode_scalar(value)
        return
    delimiter = brackets[0]
    for key_prefix, item in members:
        yield f"{delimiter}{newline_indent}  {key_prefix}"
        yield from _iter_json_chunks(item, f"{newline_indent}  ")
        delimiter = ","
    yield newline_indent + brackets[1] if delimiter == "," else brackets


def _encode_scalar(value: Any) -> str:
    if isinstance(value, float) and not math.isfinite(value):
        return "null"
    return json.dumps(value, ensure_ascii=False)
