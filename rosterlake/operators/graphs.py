"""Iterative graph operators. Every graph is scoped by `game_id`, so no path crosses games.

Each iteration is materialized before the next starts, so query plans stay short and a lost executor costs at most one
iteration. There is no iteration limit: each loop runs until it converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.scratch import materialize

_EDGE_COLUMNS = ("source", "target")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve chains in which each `source` has one `target`, returning the final `target` and the number of `hops`.

    Both are null for a source that is in a cycle or leads into one. Pointer jumping doubles the distance covered per
    iteration, so a chain of n hops takes log2(n) iterations. If an iteration resolves no source, only cycles remain.
    """
    edges = materialize(edges)
    non_terminal_nodes = edges.selectExpr(
        "game_id", "source AS target", "false AS ended"
    )
    paths = materialize(
        lookup_join(
            edges, non_terminal_nodes, ["game_id", "target"], hot_keys=True
        ).selectExpr(
            "game_id", "source", "target", "1L AS hops", "ended IS NULL AS ended"
        )
    )
    previous_count = None
    while (unresolved_count := paths.where("NOT ended").count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        next_paths = paths.selectExpr(
            "game_id", "source AS target", "struct(target, hops, ended) AS ahead"
        )
        extended = lookup_join(
            paths.where("NOT ended"),
            next_paths,
            ["game_id", "target"],
            "inner",
            hot_keys=True,
        )
        extended = extended.selectExpr(
            "game_id",
            "source",
            "ahead.target",
            "hops + ahead.hops AS hops",
            "ahead.ended",
        )
        paths = materialize(paths.where("ended").unionByName(extended))
    return paths.selectExpr(
        "game_id",
        "source",
        "IF(ended, target, NULL) AS target",
        "IF(ended, hops, NULL) AS hops",
    )


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from but not in `start_nodes`, with its shortest path length as `depth`.

    At depths 1, 2, 4, 8 ... edges into visited nodes and edges of finished games are pruned, and the rest are
    materialized. Each level therefore reads only the remaining graph and the nodes visited since the last pruning.
    """
    frontier = materialize(start_nodes.select("game_id", "node"))
    levels, recent_frontiers = [], [frontier]
    while not levels or not frontier.isEmpty():
        depth = len(levels) + 1
        if depth.bit_count() == 1:
            active_edges = lookup_join(
                edges,
                frontier.select("game_id").distinct(),
                ["game_id"],
                "left_semi",
                hot_keys=True,
            )
            visited = union_all(recent_frontiers).selectExpr(
                "game_id", "node AS target"
            )
            edges = materialize(
                lookup_join(
                    active_edges,
                    visited,
                    ["game_id", "target"],
                    "left_anti",
                    hot_keys=True,
                )
            )
            recent_frontiers = []
        outgoing_edges = edges.join(
            frontier.selectExpr("game_id", "node AS source"),
            ["game_id", "source"],
            "left_semi",
        )
        neighbours = outgoing_edges.selectExpr(
            "game_id", "target AS node", f"{depth} AS depth"
        ).distinct()
        frontier = materialize(
            neighbours.join(
                union_all(recent_frontiers), ["game_id", "node"], "left_anti"
            )
            if recent_frontiers
            else neighbours
        )
        levels.append(frontier)
        recent_frontiers.append(frontier)
    return union_all(levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that is an endpoint of an edge (`source`, `target`) with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Every node merges into its first neighbour in a hash order that changes with each iteration. The graph shrinks by a
    constant factor per iteration regardless of its shape, and the edge count never grows.
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        representatives = materialize(_pick_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", representatives), "target", representatives
        ).where("source != target")
        normalized = contracted.select(
            "game_id",
            F.least(*_EDGE_COLUMNS).alias("source"),
            F.greatest(*_EDGE_COLUMNS).alias("target"),
        )
        edges = materialize(normalized.distinct())
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node`, pick as `component` the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in _EDGE_COLUMNS
    )
    return (
        edges.select(
            "game_id",
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
            F.least(*ranked_endpoints).alias("first_end"),
        )
        .groupBy("game_id", "node")
        .agg(F.min("first_end")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unmatched nodes unchanged."""
    mapping = components.selectExpr(
        "game_id", f"node AS {column}", "component AS new_name"
    )
    return (
        lookup_join(df, mapping, ["game_id", column])
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )
