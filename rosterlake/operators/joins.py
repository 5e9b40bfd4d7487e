"""Joins and per-key row selection that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    is_plain_scan,
    is_broadcast_candidate,
    shuffle_partitions,
)
from rosterlake.scratch import materialize
from rosterlake.session import run_concurrently

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 64


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    hot_keys: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that is usually much smaller, choosing the join strategy by its measured size.

    The table is measured eagerly, and is materialized first if derived from large inputs. If its decoded rows fit the
    session's broadcast threshold, it is broadcast and `df` is not shuffled. Otherwise both sides are shuffled. Skew is
    then handled by `salted_join`, which reads `df` twice, if `hot_keys` is set, or else by adaptive query execution.
    """
    table, can_broadcast = _check_broadcastable(table)
    on = list(on) if isinstance(on, tuple) else on
    if hot_keys and not can_broadcast:
        return salted_join(df, table, on, how)
    return df.join(table.hint("broadcast" if can_broadcast else "merge"), on, how)


def lookup_join_all(
    df: DataFrame, tables: Sequence[tuple[DataFrame, list[str]]]
) -> DataFrame:
    """Left join each table on its keys, as in `lookup_join`. The tables are measured concurrently."""
    measured_tables = run_concurrently(
        df.sparkSession, *(partial(_check_broadcastable, table) for table, _ in tables)
    )
    for (table, can_broadcast), (_, keys) in zip(measured_tables, tables):
        df = df.join(
            table.hint("broadcast" if can_broadcast else "merge"), keys, "left"
        )
    return df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a table of any size with few rows per key, salting hot keys to spread them across tasks.

    `how` is "inner", "left", "left_semi" or "left_anti". `counts` holds the keys and their row `count` in `df`;
    if omitted, `df` is read an extra time. Only the hashes of the most frequent keys are broadcast, two per shuffle
    partition, so any other key has less than half the rows of an average task.
    """
    keys = list(keys)
    num_partitions = shuffle_partitions(df)
    counts = df.groupBy(*keys).count() if counts is None else counts
    key_hash = F.xxhash64(*keys)
    hot_key_salts = (
        counts.where(F.col("count") > ROWS_PER_SALT)
        .select(key_hash.alias("_key_hash"), "count")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(2 * num_partitions)
        .groupBy("_key_hash")
        .agg(
            F.least(
                F.ceil(F.max("count") / ROWS_PER_SALT), F.lit(4 * num_partitions)
            ).alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_key_salts), "_key_hash", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, F.pmod(F.xxhash64(*_hashable_columns(df)), num_salts))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    table: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the join keys in `df` with a broadcast semi join, if `table` is large and `df` is small.

    Spark cannot broadcast the preserved side of an outer or anti join, so it would otherwise shuffle an entire
    warehouse table to join one small batch.
    """
    distinct_keys = df.select(*keys).distinct()
    if (
        is_broadcast_candidate(table)
        or estimated_bytes(table) < 10 * estimated_bytes(df)
        or not fits_broadcast(distinct_keys)
    ):
        return table
    return table.join(F.broadcast(distinct_keys), list(keys), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any `aggregates`. Each task shuffles at most one row per key."""
    return _pick_row_per_key(F.max_by, df, keys, order, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any `aggregates`."""
    return _pick_row_per_key(F.min_by, df, keys, order, aggregates)


def _check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    if not is_broadcast_candidate(table) and not is_plain_scan(table):
        table = materialize(table)
    return table, fits_broadcast(table)


def _pick_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked"), *aggregates
    )
    return aggregated.select("*", "_picked.*").drop("_picked")


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
