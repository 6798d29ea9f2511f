import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from rosterlens.llm.common.buffers import iter_row_slices, to_utf8_buffers
from rosterlens.llm.common.columns import prefix_scan, words
from rosterlens.llm.common.neighbours import range_partition_with_overlap
from rosterlens.llm.common.offsets import with_cumulative_offset
from rosterlens.llm.common.steps import with_join_hint
from tests.llm.support import WORD_PATTERN
from tests.support import get_query_plan, records


def test_words_splits_only_on_ascii_whitespace(corpus):
    texts = ["", " \n", "a\tb\x0bc\x0cd\re\nf  g ", "no\u00a0break\u2003here \x1f"]
    actual = corpus(texts).select(words(col("text"))).collect()
    assert [row[0] for row in actual] == [WORD_PATTERN.findall(text) for text in texts]


def test_prefix_scan_handles_any_array_length(table):
    arrays = [
        random.Random(size).choices(range(50), k=size)
        for size in (0, 1, 2, 3, 8, 9, 100)
    ]
    df = table("a array<int>", [(array,) for array in arrays])
    result = df.select(
        prefix_scan(col("a"), lambda a, b: a + b), prefix_scan(col("a"), greatest)
    )
    expected = [([*accumulate(array)], [*accumulate(array, max)]) for array in arrays]
    assert [tuple(row) for row in result.collect()] == expected


def test_row_slices_cover_every_text_exactly_once():
    texts = pa.array(
        ["", "é", "x" * 5_000_000, "", "y" * 1_500_000, "z" * 1_500_000, "end"]
    )
    chunks = [texts[row_slice] for row_slice in iter_row_slices(texts)]
    assert len(chunks) > 2
    assert pa.concat_arrays(chunks) == texts
    data, offsets = to_utf8_buffers(pa.array(["skipped", "é", "", "ab"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


def test_cumulative_offsets_match_window_sum_per_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, -1) AS g", "id % 11 AS w"
    )
    sort_key = xxhash64("id")
    result = with_cumulative_offset(
        df, "offset", group="g", draw=sort_key, lanes=lit(13), weight=col("w")
    )
    expected = F.sum("w").over(Window.partitionBy("g").orderBy(sort_key)) - col("w")
    rows = records(result.withColumn("expected", expected))
    assert len(rows) == 3000
    assert all(row["offset"] == row["expected"] for row in rows)


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_range_partition_colocates_rows_with_cyclic_neighbours(spark, count):
    partitioned_df = range_partition_with_overlap(
        spark.range(count).selectExpr("id * id AS key"), "key"
    )
    rows = records(partitioned_df.withColumn("task", spark_partition_id()))
    primary_indices = [i for i, row in enumerate(rows) if not row["guest"]]
    assert [rows[i]["key"] for i in primary_indices] == [n * n for n in range(count)]
    for n, i in enumerate(primary_indices):
        assert len({row["task"] for row in rows[i - 1 : i + 2]}) == 1
        neighbour_keys = (rows[i - 1]["key"], rows[i + 1]["key"])
        assert neighbour_keys == (((n - 1) % count) ** 2, ((n + 1) % count) ** 2)
    assert count < 1000 or len({row["task"] for row in rows}) > 4


def test_join_hint_broadcasts_only_when_estimated_size_is_small(spark):
    left = spark.range(10**9)
    right = spark.range(10**8)
    assert "BroadcastHashJoin" in get_query_plan(
        left.join(with_join_hint(right, 1000), "id")
    )
    assert "ShuffledHashJoin" in get_query_plan(
        left.join(with_join_hint(right, 10**8), "id")
    )
    assert "ShuffledHashJoin" in get_query_plan(
        left.join(with_join_hint(right, 1000, extra_bytes=10**9), "id")
    )


def test_skewed_run_is_split_with_overlap_rows_from_adjacent_runs(table):
    runs = [500 if 500 <= n < 2500 else n - n % 5 for n in range(3000)]
    rows = range_partition_with_overlap(
        table("id long, run long", enumerate(runs)), "id", "run"
    ).collect()
    assert sorted(row.id for row in rows if not row.guest) == list(range(3000))
    for block in {row.block for row in rows}:
        prev_row, *primary_rows, next_row = [row for row in rows if row.block == block]
        assert len(primary_rows) < 1000
        assert (prev_row.guest, prev_row.id) == (-1, (primary_rows[0].run - 1) % 3000)
        assert (next_row.guest, next_row.id) == (
            1,
            (primary_rows[-1].run + runs.count(primary_rows[-1].run)) % 3000,
        )
