"""Connected components of edge lists, and of similarity graphs within groups of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.frames import aggregate_groups, join_group_totals, store
from rosterlake.operators.joins import lookup_join, salted_join
from rosterlake.operators.sizing import task_count

# Takes a task's rows and returns a function that selects the candidate rows matching a given row.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

# Target bytes of a group per task. Each member adds `MEMBER_BYTES` of overhead, which bounds the members per task.
SPLIT_BYTES = 4 << 20
MEMBER_BYTES = 8 << 10

# This many edges take 4 MB and can be resolved in a single task.
EDGES_PER_TASK = 250_000

# Approximate number of a group's members that are replicated to all of its splits.
_NUM_ANCHORS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `id` to a smaller `component`, map each non-root node to the smallest id it can reach.

    Each iteration redirects every node's edge to its minimum neighbor to that neighbor's own minimum, and moves its
    other edges to the minimums of their endpoints (Liu and Tarjan, 2019). The edge count never grows, path lengths
    halve, and the edges of a high-degree node are spread across many tasks. Once at most `EDGES_PER_TASK` edges
    remain, a single task runs the remaining iterations.
    """
    edges = store(edges)
    while edges.count() > EDGES_PER_TASK:
        endpoints = edges.selectExpr(
            "inline(array(struct(id, component AS below), struct(component AS id, NULL AS below)))"
        )
        nodes = aggregate_groups(endpoints, ["id"], F.min("below").alias("best"))
        active_nodes = store(nodes.where("n_members > 1 AND best IS NOT NULL"))
        if active_nodes.isEmpty():
            return edges
        targets = active_nodes.withColumnsRenamed(
            {"id": "component", "best": "target_best"}
        )
        updated_edges = join_group_totals(
            join_group_totals(edges, active_nodes, ["id"], "left"),
            targets,
            ["component"],
            "left",
        ).select(
            F.when(F.col("best") < F.col("component"), F.col("best"))
            .otherwise(F.col("id"))
            .alias("one"),
            F.coalesce("target_best", "component").alias("other"),
        )
        oriented_edges = updated_edges.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS component"
        )
        edges = store(oriented_edges.where("id != component").distinct())
    return store(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "id long, component long"
        )
    )


def split_count(member_bytes: Column) -> Column:
    """Return the `n_pieces` aggregate (splits per group) required by `find_components_within_groups`."""
    return F.least(
        F.ceil(F.sum(member_bytes + MEMBER_BYTES) / SPLIT_BYTES), F.count("*")
    ).alias("n_pieces")


def find_components_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the `connected_components` of all matching pairs within each group, without materializing the pairs.

    `members` has `group`, `id`, `n_members`, `n_pieces` and `hub`, the member most likely to match the others.
    `payloads` has `id` and the columns that `matcher` reads. Both are scanned several times. Each task returns only a
    spanning forest and skips rows that are already connected.

    A large group is divided into splits that share the hub and a few other anchors, which connects a cluster of
    duplicates in linear time. Members left outside the group's largest component are then compared with the whole
    group, in tiles of bounded size.
    """
    is_anchor = (_hash_bucket("anchor", "n_members") < _NUM_ANCHORS) | (
        F.col("id") == F.col("hub")
    )
    split_ids = F.when(is_anchor, _index_range("n_pieces")).otherwise(
        F.array(_hash_bucket("piece", "n_pieces"))
    )
    tiles = members.select(
        "group",
        F.explode(split_ids).alias("tile"),
        "id",
        F.col("id").alias("component"),
    )
    role_flags = {"probes": F.lit(True), "answers": F.lit(True)}
    components = connected_components(
        _find_spanning_edges(tiles.withColumns(role_flags), payloads, matcher)
    )

    split_members = members.where("n_pieces > 1")
    if split_members.isEmpty():
        return components
    labeled_members = store(
        lookup_join(split_members, components, "id").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    new_edges = store(
        _find_spanning_edges(_build_unmatched_tiles(labeled_members), payloads, matcher)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges))
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["id"], batch["component"]] for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while not np.array_equal(*parents[node_indices]):
        np.minimum.at(
            parents,
            parents[node_indices].max(axis=0),
            parents[node_indices].min(axis=0),
        )
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    is_non_root = nodes != nodes[parents]
    yield pa.record_batch(
        {"id": nodes[is_non_root], "component": nodes[parents[is_non_root]]}
    )


def _build_unmatched_tiles(labeled_members: DataFrame) -> DataFrame:
    """Pair each split of the members outside a group's largest component with each split of the whole group."""
    component_sizes = labeled_members.groupBy(
        "group", "n_members", "n_pieces", "component"
    ).count()
    unmatched_fraction = 1 - F.max("count") / F.col("n_members")
    largest_components = component_sizes.groupBy("group", "n_members", "n_pieces").agg(
        F.max_by("component", F.struct("count", "component")).alias("core"),
        F.ceil(F.col("n_pieces") * unmatched_fraction).alias("n_outer"),
    )
    largest_components = store(
        largest_components.where("n_outer > 0").selectExpr(
            "group", "core", "n_outer", "n_members AS count"
        )
    )
    joined = salted_join(
        labeled_members, largest_components, ["group"], counts=largest_components
    )

    def assign_tiles(df: DataFrame, tile_ids: Column, is_probe: bool) -> DataFrame:
        role_flags = F.lit(is_probe).alias("probes"), F.lit(not is_probe).alias(
            "answers"
        )
        return df.select(
            "group", F.explode(tile_ids).alias("tile"), "id", "component", *role_flags
        )

    probe_tiles = F.transform(
        _index_range("n_pieces"),
        lambda i: i * F.col("n_outer") + _hash_bucket("outer", "n_outer"),
    )
    candidate_tiles = F.transform(
        _index_range("n_outer"),
        lambda j: _hash_bucket("piece", "n_pieces") * F.col("n_outer") + j,
    )
    return assign_tiles(
        joined.where("component != core"), probe_tiles, is_probe=True
    ).unionByName(assign_tiles(joined, candidate_tiles, is_probe=False))


def _find_spanning_edges(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges connecting the components in each tile wherever a `probes` row matches an `answers` row."""

    def merge_components(tile: pa.Table) -> pa.Table:
        find_matches = matcher(tile)
        initial_components = tile["component"].to_numpy()
        components = initial_components.copy()
        is_candidate = tile["answers"].to_numpy().copy()
        for row in np.flatnonzero(tile["probes"].to_numpy()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (components != components[row]))
            if len(candidates) and len(matches := find_matches(row, candidates)):
                merged = components[np.append(matches, row)]
                components[np.isin(components, merged)] = merged.min()
        has_changed = components != initial_components
        return pa.table(
            {
                "id": initial_components[has_changed],
                "component": components[has_changed],
            }
        )

    joined = tiles.join(payloads.hint("merge"), "id").repartition(
        task_count(payloads), "group", "tile"
    )
    return joined.groupBy("group", "tile").applyInArrow(
        merge_components, "id long, component long"
    )


def _hash_bucket(salt: str, n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id"), n_buckets_col)


def _index_range(size_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(size_col) - 1)
