"""Classify URLs with manual rules and a learned per-host tree of path templates, using only Spark expressions.

Each path is a branch of its host's tree, with one node per segment. The tree is generalised in two steps:

1. Mask variable parts with `*`: first numbers and long hexadecimal ids, then segments that are rare at their depth.
2. Merge sibling nodes into a single `+` node if their corresponding leaves have statistically similar labels.

Each resulting leaf is a template, which is blocked if the smoothed fraction of bad URLs among those labelled is high.
All counts use partial aggregation, so no host is processed by a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.frames import (
    ascii_lower,
    aggregate_groups,
    join_group_totals,
    pack_rows,
    store,
    unpack_rows,
    with_totals,
)

ALLOW, BLOCK = "allow", "block"
VARIABLE, MERGED = "*", "+"

# Deeper segments are treated as part of the segment at this depth.
MAX_DEPTH = 32

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"[0-9a-fA-F-]{16,}|[0-9]+"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class TemplateTreeSettings(NamedTuple):
    """Thresholds for building and scoring a template tree.

    A segment needs at least `min_urls` URLs to stay literal. Leaves need at least `min_labels` labels to be comparable,
    and are similar if within `max_z` standard errors. Purity is smoothed with `prior_labels` pseudo-counts, half of
    them bad, and a template is blocked if its purity is at least `min_purity`.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.5
    prior_labels: float = 4.0
    min_purity: float = 0.8


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first "://" up to "/", "?" or "#". Empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to "?" or "#". Empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as a (`name`, `verdict`) struct, or null. Ties go to the first rule listed."""
    cases = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateTreeSettings = TemplateTreeSettings(),
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `template`, template `purity` and `verdict` for each `url`.

    A matching rule determines both the verdict and the training label. Otherwise the verdict comes from the template
    and the label from `is_bad`, which is null for unlabelled URLs. Templates with no labels are allowed.

    URLs that are null or lack "://" get an empty host and path and are classified together as an ordinary group.
    Duplicate rows are all counted, and URLs are never truncated. Existing columns are preserved unless they share an
    output column's name. Empty input yields no rows.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    urls = pack_rows(
        pages,
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        is_bad.alias("is_bad"),
    )
    masked_path = F.regexp_replace(path, _IDENTIFIER_PATTERN, VARIABLE)
    urls = urls.withColumns(
        {"rule": longest_matching_rule(host, path, rules), "shape": masked_path}
    )
    label = F.coalesce(rule["verdict"] == BLOCK, F.col("is_bad").cast("boolean"))
    shapes = aggregate_groups(
        urls,
        ["host", "shape"],
        F.count(label).alias("n_labelled"),
        F.count_if(label).alias("n_bad"),
    )
    templates = store(
        _infer_templates(
            store(shapes.withColumnRenamed("n_members", "n_urls")), settings
        )
    )

    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return unpack_rows(
        join_group_totals(urls.drop("is_bad"), templates, ["host", "shape"]),
        host=host,
        path=path,
        rule=rule["name"],
        template=F.col("template"),
        purity=F.col("purity"),
        verdict=F.coalesce(rule["verdict"], template_verdict),
    )


def _infer_templates(shapes: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Infer the `template` and its `purity` for each host and `shape` (a path with its ids masked)."""
    branches = store(_mask_rare_segments(shapes, settings))
    leaves = store(aggregate_groups(branches, ["host", "branch"], *_count_aggregates()))
    merged = store(
        _merge_similar_nodes(
            leaves.withColumnRenamed("n_members", "n_shapes"), settings
        )
    )

    prior = settings.prior_labels
    purity = F.coalesce(
        F.try_divide(F.sum("n_bad") + prior / 2, F.sum("n_labelled") + prior),
        F.lit(0.5),
    )
    scored = with_totals(merged, ["host", "template"], purity.alias("purity"))
    scored = store(
        scored.selectExpr(
            "host", "branch", "template", "purity", "n_shapes AS n_members"
        )
    )
    joined = join_group_totals(branches, scored, ["host", "branch"])
    return joined.selectExpr(
        "host", "shape", "template", "purity", "n_urls AS n_members"
    )


def _mask_rare_segments(shapes: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    nodes = with_totals(
        _explode_segments(shapes, "shape"),
        ["host", "depth", "segment"],
        F.sum("n_urls").alias("support"),
    )
    is_rare = (F.col("support") < settings.min_urls) & (F.col("segment") != "")
    return _rebuild_paths(nodes, shapes.columns, F.when(is_rare, VARIABLE), "branch")


def _merge_similar_nodes(
    leaves: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Add `template` by merging similar siblings. A leaf's peers at a node are the leaves that differ only there.

    A node is merged if at least one of its leaves is comparable with its peers and none differs significantly.
    """
    segments = _split_path("branch")
    depth = F.col("depth")
    parent_hash = F.xxhash64(F.slice(segments, 1, depth))
    nodes = _explode_segments(leaves, "branch").withColumns(
        {
            "node": F.xxhash64(depth, parent_hash, "segment"),
            "peers": F.xxhash64(
                depth,
                parent_hash,
                F.size(segments),
                F.slice(segments, depth + 2, MAX_DEPTH),
            ),
        }
    )
    totals = F.sum("n_labelled").alias("all_labels"), F.sum("n_bad").alias("all_bad")
    pooled = with_totals(nodes, ["host", "peers"], *totals)

    leaf_labels = F.col("n_labelled").cast("double")
    peer_labels = F.col("all_labels") - F.col("n_labelled")
    bad_rate = F.try_divide("all_bad", "all_labels")
    variance = (
        bad_rate
        * (1 - bad_rate)
        * F.try_divide(leaf_labels * peer_labels, leaf_labels + peer_labels)
    )
    differs = (
        F.abs(F.col("n_bad") - leaf_labels * bad_rate)
        > settings.max_z * F.sqrt(variance) + 0.5
    )
    is_comparable = F.least(leaf_labels, peer_labels) >= settings.min_labels
    tested = store(
        pooled.withColumns(
            {"differs": differs.eqNullSafe(True), "is_comparable": is_comparable}
        )
    )

    flagged = with_totals(
        tested,
        ["host", "node"],
        (F.some("is_comparable") & ~F.some("differs")).alias("is_merged"),
    )
    return _rebuild_paths(
        flagged, leaves.columns, F.when(F.col("is_merged"), MERGED), "template"
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _split_path(path_col: str) -> Column:
    return F.split(path_col, "/", MAX_DEPTH + 1)


def _explode_segments(paths: DataFrame, path_col: str) -> DataFrame:
    return paths.select(
        "*", F.posexplode(_split_path(path_col)).alias("depth", "segment")
    )


def _rebuild_paths(
    nodes: DataFrame, keys: Sequence[str], wildcard: Column, output_col: str
) -> DataFrame:
    """Rebuild each path from its segments, substituting `wildcard` wherever it is non-null."""
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct("depth", F.coalesce(wildcard, "segment").alias("segment"))
        )
    )
    return nodes.groupBy(*keys).agg(
        F.array_join(sorted_segments["segment"], "/").alias(output_col)
    )
