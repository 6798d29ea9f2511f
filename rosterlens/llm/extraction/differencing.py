"""Main-text extraction by differencing each page against its nearest pages on the same host.

Pages that are adjacent in URL order share a template. Lines that align with a neighbour's, by
longest common subsequence, are removed as template lines. Markup then handles the two cases a diff
cannot detect: boilerplate that varies between pages, such as adverts and comments, and article
paragraphs that also appear in a neighbour.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    dense_rank,
    lag,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    replace,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.llm.common.buffers import iter_row_slices
from rosterlens.llm.common.columns import sanitize_text
from rosterlens.llm.common.neighbours import range_partition_with_overlap
from rosterlens.llm.extraction.alignment import find_lcs_indices
from rosterlens.llm.extraction.article import select_article_lines
from rosterlens.llm.extraction.markup import Line, parse_html_lines
from rosterlens.runtime.workers import share_package_with_workers

_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
_PATH_VARIANT = re.compile(r"(?:/index)?(?:\.[a-z]+)?/?(?:\?.*)?$")
_PAGES_PER_BATCH = 256


class Page(NamedTuple):
    host: str
    path: str
    lines: list[Line]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` (one block per line) and ``n_shared_lines``
    (the number of template lines removed) for each row of ``pages``.

    Pages are range-partitioned by host and path in a single shuffle, so a large host spans many
    tasks. Each task parses a page once and holds three at a time. Null or empty HTML yields empty
    text. A page with no usable URL, or no other page on its host, is extracted from its markup
    alone. Duplicates of a page are ignored for template detection. All rows with the same URL, such
    as duplicate rows and recrawls, are compared with the same two pages: ordered by id, the last
    page of the previous URL and the first page of the next.
    """

    def extract_url_part(group: int) -> Column:
        return regexp_extract(
            replace(sanitize_text("url"), lit("\t")), _URL_PATTERN, group
        )

    with_url_parts = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
        lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    with_address = with_url_parts.withColumn(
        "address", concat_ws("\t", "host", "path", lit(""))
    )
    with_sort_key = with_address.withColumn("key", concat_ws("", "address", "page_id"))
    partitioned = _defer_duplicate_urls(
        range_partition_with_overlap(with_sort_key, "key", run="address")
    )
    share_package_with_workers()
    return partitioned.mapInArrow(_extract_block, from_arrow_schema(_RESULT_SCHEMA))


def extract_page_text(page: Page, neighbours: Iterable[Page]) -> tuple[str, int]:
    """Return a page's article text and the number of shared lines removed."""
    shared_by_depth = defaultdict(list)
    for neighbour in neighbours:
        if indices := _find_shared_lines(page, neighbour):
            shared_by_depth[
                commonprefix([page.path, neighbour.path]).count("/")
            ].append(indices)
    shared_indices = set().union(*chain(*shared_by_depth.values()))
    template_indices = (
        set.intersection(*shared_by_depth[max(shared_by_depth)])
        if shared_indices
        else shared_indices
    )

    unique_indices = [
        i
        for i, line in enumerate(page.lines)
        if i not in shared_indices and line.may_be_content
    ]
    article_indices = select_article_lines(page.lines, unique_indices, template_indices)
    return "\n".join(page.lines[i].text for i in article_indices), len(
        shared_indices.difference(article_indices)
    )


def _defer_duplicate_urls(partitioned: DataFrame) -> DataFrame:
    """Sort a URL's duplicate rows after the next URL's first row, so they need no buffering."""
    url_window = Window.partitionBy("block").orderBy("guest", "address")
    url_key = struct("guest", "address")
    is_duplicate = url_key.eqNullSafe(lag(url_key).over(url_window))
    sort_rank = dense_rank().over(url_window) + is_duplicate.cast("int")
    ranked = partitioned.withColumns({"repeat": is_duplicate, "turn": sort_rank})
    return ranked.sortWithinPartitions("block", "turn", "repeat", "key").drop(
        "address", "key"
    )


def _extract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row_slice in iter_row_slices(b["html"])
        for row in b[row_slice].to_pylist()
    )
    parsed = (
        (row, Page(row["host"], row["path"], parse_html_lines(row.pop("html"))))
        for row in rows
    )

    def iter_results() -> Iterator[dict]:
        previous_page = last_processed = next_page = pending_row = None
        for row, page in parsed:
            if not row["repeat"]:
                # Buffer this page until its next neighbour arrives, and process the pending one.
                previous_page, (row, page), (pending_row, next_page) = (
                    last_processed,
                    (pending_row, next_page),
                    (row, page),
                )
            if row and not row["guest"]:
                text, n_shared_lines = extract_page_text(
                    page, (previous_page, next_page)
                )
                yield row | {"text": text, "n_shared_lines": n_shared_lines}
            last_processed = page

    results = iter_results()
    while batch := list(islice(results, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _RESULT_SCHEMA)


def _find_shared_lines(page: Page, neighbour: Page) -> set[int]:
    """Return the indices of the lines that align with ``neighbour``.

    The result is empty if the neighbour is on a different host or is a duplicate of the page.
    """
    if not page.host or page.host != neighbour.host:
        return set()
    page_keys, neighbour_keys = (
        [(line.block.style, line.text) for line in p.lines] for p in (page, neighbour)
    )
    shared_indices = set(find_lcs_indices(page_keys, neighbour_keys))
    content_indices = [i for i, line in enumerate(page.lines) if line.may_be_content]
    if shared_indices.issuperset(content_indices):
        return set()
    longest_index = max(content_indices, key=lambda i: len(page.lines[i].text))
    same_path = _PATH_VARIANT.sub("", page.path) == _PATH_VARIANT.sub(
        "", neighbour.path
    )
    return set() if same_path and longest_index in shared_indices else shared_indices
