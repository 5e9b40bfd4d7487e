"""Test that ordering operators match standard window functions without sending a large group to a single task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterlake.operators.ordering import (
    MAX_MARKERS_PER_GROUP,
    SEGMENT_COLUMN,
    segment_groups,
    number_rows,
    with_running_totals,
    with_sparse_running_max,
    with_adjacent_rows,
)
from rosterlake.session import create_local_dataframe
from tests.support import as_if_large, assert_rows_equal


def apply_group_window(column):
    return column.over(Window.partitionBy("key").orderBy("id"))


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with two thirds of the rows on one key and sparse IDs across the full bigint range."""
    rng = random.Random(5)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(1000),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    }
    values = [
        (
            rng.choice([7, 7, rng.randrange(40)]),
            id_,
            rng.choice([None, rng.randrange(999)]),
        )
        for id_ in ids
    ]
    with as_if_large():
        yield create_local_dataframe(spark, values, "key int, id bigint, value bigint")


def test_number_rows_matches_window_row_number(rows):
    expected_df = rows.withColumn("n", apply_group_window(F.row_number()) - 1)
    assert_rows_equal(number_rows(rows, ["key"], ["id"], "n", start=0), expected_df)


def test_skewed_group_is_split_into_segments(rows):
    max_segment_size = (
        segment_groups(rows, ["key"], ["id"])
        .groupBy("key", SEGMENT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_segment_size < rows.count() / 3


def test_running_totals_span_segment_boundaries(rows):
    value = F.col("value")
    segmented_df = segment_groups(rows, ["key"], ["id"])
    totals_df = with_running_totals(
        segmented_df, ["key"], ["id"], sums={"total": value}, maxima={"most": value}
    )
    expected_df = rows.select(
        "id",
        F.zeroifnull(apply_group_window(F.sum(value))),
        apply_group_window(F.max(value)),
    )
    assert_rows_equal(totals_df.select("id", "total", "most"), expected_df)


@pytest.mark.parametrize(("one_in", "are_few"), [(40, True), (1, False)])
def test_running_max_matches_window_for_sparse_and_dense_markers(rows, one_in, are_few):
    marker = F.when(F.col("value") % one_in == 0, F.col("value"))
    assert (
        rows.where("key = 7").select(F.count(marker)).first()[0]
        <= MAX_MARKERS_PER_GROUP
    ) == are_few
    running_max_df = with_sparse_running_max(rows, ["key"], "id", marker, "mark")
    assert_rows_equal(
        running_max_df, rows.withColumn("mark", apply_group_window(F.max(marker)))
    )


def test_adjacent_rows_span_segment_boundaries(rows):
    adjacent_df = with_adjacent_rows(
        segment_groups(rows, ["key"], ["id"]), ["key"], ["id"], ["value"]
    )
    expected_df = rows.select(
        "id", apply_group_window(F.lag("value")), apply_group_window(F.lead("value"))
    )
    assert_rows_equal(
        adjacent_df.selectExpr("id", "previous.value AS before", "next.value AS after"),
        expected_df,
    )
