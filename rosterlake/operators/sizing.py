"""Size checks for choosing between equivalent execution strategies.

Most use compressed file sizes and trigger no Spark job; an underestimate only makes a task spill. A broadcast cannot
spill, so `fits_broadcast` measures the decoded rows. PySpark has no public API for size estimates, so access to a
DataFrame's plan statistics is confined to this module.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

ONE_TASK_BYTES = 1024 * 1024
ONE_FILE_BYTES = 16 * 1024 * 1024

# Spark's minimum split size for a scan task.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores filters and grouping and multiplies sizes across joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(rows: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcast_candidate(table: DataFrame) -> bool:
    """Return whether the source files of `table` fit the broadcast limit. Its decoded rows may still be much larger."""
    return estimated_bytes(table) <= broadcast_limit(table)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether `rows` only projects a stored table, so materializing it would not improve its size estimate."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the decoded rows fit the broadcast limit. Scans the table only if `is_broadcast_candidate`."""
    return is_broadcast_candidate(table) and _decoded_bytes(table) <= broadcast_limit(
        table
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the total input of `rows` is small enough that no group can overload a task."""
    return _input_bytes(rows) <= ONE_TASK_BYTES


def fits_one_file(rows: DataFrame) -> bool:
    """Return whether the total input of `rows` is small enough to write one file per output directory."""
    return _input_bytes(rows) <= ONE_FILE_BYTES


def underutilizes_cores(rows: DataFrame) -> bool:
    """Return whether the total input of `rows` is so small that Spark would run fewer tasks than there are cores."""
    return (
        not rows.isStreaming
        and _input_bytes(rows) < core_count(rows) * SMALLEST_SPLIT_BYTES
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return a large input unchanged."""
    return (
        rows.repartition(core_count(rows), *keys) if underutilizes_cores(rows) else rows
    )


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks: one per core, more for larger inputs, capped at the session's shuffle partitions."""
    return min(
        shuffle_partitions(rows),
        max(core_count(rows), _input_bytes(rows) // SMALLEST_SPLIT_BYTES),
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def core_count(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _input_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).computeStats().sizeInBytes())
        for index in range(scans.size())
    )


def _decoded_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size of the rows in a single task. Intended for inputs of a few small files."""
    row_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return rows.coalesce(1).selectExpr(f"sum(8 + {row_size_sql})").collect()[0][0] or 0


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for a value's size: an 8-byte slot plus any variable-length or nested payload."""
    if isinstance(kind, StringType | BinaryType):
        payload_size_sql = f"octet_length({value})"
    elif isinstance(kind, StructType):
        payload_size_sql = " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_size_sql = f"aggregate({value}, 0L, (total, item) -> total + {_value_size_sql('item', kind.elementType)})"
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_size_sql = _value_size_sql(
            f"map_entries({value})", ArrayType(entry_type)
        )
    else:
        return "8L"
    return f"8L + coalesce({payload_size_sql}, 0)"
