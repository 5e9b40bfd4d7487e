"""Row numbers, running totals and lag/lead values within groups that may be too large for one task.

A window partitioned by game would process a whole game in a single task. These operators range-partition the rows
evenly, process the partitions in parallel, and combine a group's results using one summary row per partition. A plain
window is used only when the entire input is small.

Keys must not be null, and the sort order must be unique within each group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import lookup_join
from rosterlake.operators.sizing import fits_one_task, shuffle_partitions, task_count
from rosterlake.scratch import materialize

SortOrder = Sequence[Column | str]

# The column that numbers the consecutive segments of a split group. It is null for an unsplit group.
SEGMENT_COLUMN = "_piece"

# With up to this many markers per group, comparing each row with all of them is still cheaper than sorting the rows.
MAX_MARKERS_PER_GROUP = 64

# A row with at least this many copies is worth deduplicating before a shuffle.
HOT_KEY_MIN_ROWS = 10_000
_HOT_KEY_SAMPLE_FRACTION = 0.002


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    start: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Add column `name` with consecutive row numbers within each group, beginning at `start`.

    A large input is shuffled once and materialized in order, so the result is cheap to reuse. With `distinct`,
    duplicate rows are dropped in the same shuffle; see `deduplicate_hot_keys` for heavily duplicated rows.
    """
    if fits_one_task(rows):
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint")
        )
        return (rows.distinct() if distinct else rows).withColumn(
            name, row_number + (start - 1)
        )
    partitioned = _range_partition_and_sort(rows, keys, order, distinct)
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_slot) AS _first_slot"))
        .withColumn("_rows_before", F.sum("_rows").over(preceding_ranges))
        .selectExpr(
            *keys,
            "_range",
            f"coalesce(_rows_before, 0) - _first_slot + {start} AS _shift",
        )
    )
    return lookup_join(partitioned, offsets, [*keys, "_range"]).selectExpr(
        *rows.columns, f"_slot + _shift AS {name}"
    )


def deduplicate_hot_keys(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate only the rows with enough copies to overload a task. Copies share the same `id_column` value.

    Hot ids are detected by sampling, at most two per shuffle partition. Only their rows are shuffled, after map-side
    deduplication. Other duplicates are kept.
    """
    sample_counts = (
        rows.select(id_column)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(id_column)
        .count()
    )
    hot_key_counts = sample_counts.where(
        F.col("count") >= HOT_KEY_MIN_ROWS * _HOT_KEY_SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    hot_ids = [row[0] for row in hot_key_counts.take(2 * shuffle_partitions(rows))]
    if not hot_ids:
        return rows
    is_hot_key = F.col(id_column).isin(hot_ids)
    return rows.where(~is_hot_key).union(rows.where(is_hot_key).distinct())


def segment_groups(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add `SEGMENT_COLUMN`, which `with_running_totals` and `with_adjacent_rows` require.

    Only the first and last groups in a range partition can span partitions, so only those are segmented.
    """
    if fits_one_task(rows):
        return _with_null_segment(rows)
    partitioned = _range_partition_and_sort(rows, keys, order)
    group_key = F.struct(*keys)
    boundary_groups = partitioned.groupBy("_range").agg(
        F.array_distinct(F.array(F.min(group_key), F.max(group_key))).alias("groups")
    )
    segments = boundary_groups.select(
        "_range", F.inline("groups"), F.col("_range").alias(SEGMENT_COLUMN)
    )
    return lookup_join(partitioned, segments, [*keys, "_range"]).drop("_range", "_slot")


def with_running_totals(
    segmented: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each group's rows, up to and including the current row.

    `keys` may include additional columns beyond those used for segmenting. Nulls are ignored, so the maximum of
    `when(condition, struct(position, value))` forward-fills the latest matching value.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    running_window = (
        Window.partitionBy(*keys, SEGMENT_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_segments = (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    preceding_totals = _aggregate_segments(segmented, keys, aggregates).select(
        *keys,
        SEGMENT_COLUMN,
        *(
            F.sum(name).over(preceding_segments).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.max(name).over(preceding_segments).alias(f"_carried_{name}")
            for name in maxima
        ),
    )
    within_segment = segmented.withColumns(
        {name: aggregate.over(running_window) for name, aggregate in aggregates.items()}
    )
    combined = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in sums
    }
    combined |= {name: F.greatest(name, f"_carried_{name}") for name in maxima}
    return (
        lookup_join(within_segment, preceding_totals, [*keys, SEGMENT_COLUMN])
        .withColumns(combined)
        .select(within_segment.columns)
    )


def with_sparse_running_max(
    rows: DataFrame, keys: Sequence[str], position: str, marker: Column, name: str
) -> DataFrame:
    """Add column `name`: the group's maximum `marker` up to and including each row. `marker` should be mostly null.

    If no group exceeds `MAX_MARKERS_PER_GROUP`, rows are range-joined to the intervals between markers, which avoids
    sorting them. Above that limit the join would become quadratic, so a regular running maximum is used.
    """

    def compute_with_sort() -> DataFrame:
        return with_running_totals(
            segment_groups(rows, keys, [position]),
            keys,
            [position],
            maxima={name: marker},
        ).drop(SEGMENT_COLUMN)

    if fits_one_task(rows):
        return compute_with_sort()
    markers = materialize(
        rows.select(*keys, position, marker.alias(name)).where(F.isnotnull(name))
    )
    if (
        not markers.groupBy(*keys)
        .count()
        .where(F.col("count") > MAX_MARKERS_PER_GROUP)
        .isEmpty()
    ):
        return compute_with_sort()

    window = Window.partitionBy(*keys).orderBy(position)
    intervals = markers.select(
        *(F.col(key).alias(f"_{key}") for key in keys),
        F.col(position).alias("_from"),
        F.lead(position).over(window).alias("_until"),
        F.max(name).over(window).alias(name),
    )
    same_group = " AND ".join(f"{key} = _{key}" for key in keys)
    in_interval = F.expr(
        f"{same_group} AND {position} >= _from AND ({position} < _until OR _until IS NULL)"
    )
    return lookup_join(rows, intervals, in_interval).select(*rows.columns, name)


def with_adjacent_rows(
    segmented: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add structs `previous` and `next` with `columns` of the adjacent rows in the group; null at group boundaries."""
    values = F.struct(*columns)
    sort_key = F.struct(*order)
    row_window = Window.partitionBy(*keys, SEGMENT_COLUMN).orderBy(*order)
    segment_window = Window.partitionBy(*keys).orderBy(SEGMENT_COLUMN)

    boundary_values = _aggregate_segments(
        segmented,
        keys,
        {"first": F.min_by(values, sort_key), "last": F.max_by(values, sort_key)},
    ).select(
        *keys,
        SEGMENT_COLUMN,
        F.lag("last").over(segment_window).alias("_previous"),
        F.lead("first").over(segment_window).alias("_next"),
    )
    within_segment = segmented.withColumns(
        {
            "previous": F.lag(values).over(row_window),
            "next": F.lead(values).over(row_window),
        }
    )
    combined = {name: F.coalesce(name, f"_{name}") for name in ("previous", "next")}
    return (
        lookup_join(within_segment, boundary_values, [*keys, SEGMENT_COLUMN])
        .withColumns(combined)
        .select(within_segment.columns)
    )


def _with_null_segment(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SEGMENT_COLUMN, F.lit(None).cast("int"))


def _range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, distinct: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, adding `_range` (the partition id) and `_slot` (consecutive per partition).

    The result must be materialized because Spark resamples the range boundaries on every evaluation. The partition
    count is fixed because adaptive query execution would coalesce a hot group's partitions, whose rows are similar and
    therefore appear small.
    """
    partitioned = rows.repartitionByRange(task_count(rows), *keys, *order)
    sorted_rows = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*keys, *order)
    position_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(position_columns))


def _aggregate_segments(
    segmented: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    segments = segmented.where(F.isnotnull(SEGMENT_COLUMN)).groupBy(
        *keys, SEGMENT_COLUMN
    )
    return segments.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
