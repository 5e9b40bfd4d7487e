"""Document Merkle trees in Spark expressions. Equal roots mean equal texts, and differing subtrees locate edits.

A document consists of sections, a section of paragraphs (lines), and a paragraph of sentences. Sections use
content-defined chunking: they end at a blank line or at a paragraph whose hash marks a boundary (one in eight on
average). An insertion therefore changes only its own subtree and leaves later ones unchanged.

Every node is a struct of `hash` (SHA-256 in hex) and `n_chars`, and every internal node has `children`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.frames import evaluate_once

_SENTENCE_BOUNDARY = r"(?<=[.!?] )"
_SECTION_END_DIGITS = ("0", "1")
_LEVELS = ("section", "paragraph", "sentence")


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text. The root `hash` is the text's fingerprint.

    Null is treated as empty text, which has one empty paragraph. Every paragraph's `n_chars` includes a newline, even the last.
    Runs per row in linear time, so duplicate rows, extra columns and empty tables need no special handling.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return _build_parent_node(
        "document", evaluate_once(paragraphs, _build_section_nodes)
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct sentences, in [0, 1]. Only equal texts score 1."""

    def weighted_jaccard(leaf_sets: Column) -> Column:
        total_length = _total_leaf_length(leaf_sets[0]) + _total_leaf_length(
            leaf_sets[1]
        )
        # The roots differ, so add one unshared character to keep the score below 1.
        return evaluate_once(
            _total_leaf_length(F.array_intersect(leaf_sets[0], leaf_sets[1])),
            lambda overlap: overlap / (total_length - overlap + 1),
        )

    similarity = evaluate_once(
        F.array(_distinct_leaves(left), _distinct_leaves(right)), weighted_jaccard
    )
    return F.when(left["hash"] == right["hash"], 1.0).otherwise(similarity)


def locate_edits(
    pairs: DataFrame,
    key_col: str = "doc_id",
    old_col: str = "old_tree",
    new_col: str = "new_tree",
) -> DataFrame:
    """Return the sentences present in only one of two trees, traversing only unmatched subtrees.

    Each row has `key_col`, `side` ("old" or "new"), the `section`, `paragraph` and `sentence` indices within their
    parents, and `start` and `n_chars` in code points. Positions are zero-based. Moved text is not reported as an edit.
    Equal or null trees yield no rows, and duplicate pairs are reported once. Only hashes of differing pairs are shuffled.
    """
    pair_key = F.struct(
        F.col(key_col).alias("key"),
        F.col(old_col)["hash"].alias("old"),
        F.col(new_col)["hash"].alias("new"),
    )
    trees_by_side = F.create_map(
        F.lit("old"), F.col(old_col), F.lit("new"), F.col(new_col)
    )
    nodes = (
        pairs.where(F.col(old_col)["hash"] != F.col(new_col)["hash"])
        .select(pair_key.alias("pair"), trees_by_side.alias("sides"))
        .dropDuplicates(["pair"])
        .select(
            "pair", F.lit(0).alias("start"), F.explode("sides").alias("side", "node")
        )
    )
    for depth, level in enumerate(_LEVELS):
        ancestor_levels = _LEVELS[:depth]
        sibling_window = Window.partitionBy("pair", "side", *ancestor_levels).orderBy(
            level
        )
        nodes = (
            nodes.select(
                "pair",
                "side",
                "start",
                *ancestor_levels,
                F.posexplode("node.children").alias(level, "node"),
            )
            .withColumn(
                "start",
                F.col("start")
                + F.sum("node.n_chars").over(sibling_window)
                - F.col("node.n_chars"),
            )
            .withColumn(
                "nth",
                F.row_number().over(
                    Window.partitionBy("pair", "node.hash", "side").orderBy("start")
                ),
            )
            .withColumn(
                "n_sides",
                F.count("*").over(Window.partitionBy("pair", "node.hash", "nth")),
            )
            .where("n_sides = 1")
        )
    return nodes.select(
        F.col("pair.key").alias(key_col), "side", *_LEVELS, "start", "node.n_chars"
    )


def _build_paragraph_node(line: Column) -> Column:
    sentences = F.transform(
        F.split(line, _SENTENCE_BOUNDARY),
        lambda text: _build_node("sentence", text, F.length(text)),
    )
    return _build_parent_node("paragraph", sentences, own_chars=1)


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_boundary(index: Column) -> Column:
        previous = F.get(paragraphs, index - 1)
        ends_section = (previous["n_chars"] == 1) | F.left(
            previous["hash"], F.lit(1)
        ).isin(*_SECTION_END_DIGITS)
        return (index == 0) | (index == F.size(paragraphs)) | ends_section

    def split_sections(bounds: Column) -> Column:
        def build_section(end: Column) -> Column:
            return _build_parent_node(
                "section",
                F.slice(paragraphs, bounds[end - 1] + 1, bounds[end] - bounds[end - 1]),
            )

        return F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), build_section)

    return evaluate_once(
        F.filter(F.sequence(F.lit(0), F.size(paragraphs)), is_boundary), split_sections
    )


def _build_parent_node(node_type: str, children: Column, own_chars: int = 0) -> Column:
    def build_parent(nodes: Column) -> Column:
        n_chars = _array_sum(nodes, lambda node: node["n_chars"]) + own_chars
        return _build_node(
            node_type, F.array_join(nodes["hash"], ""), n_chars, nodes.alias("children")
        )

    return evaluate_once(children, build_parent)


def _build_node(
    node_type: str, content: Column, n_chars: Column, *extra_fields: Column
) -> Column:
    """Build a node struct. The type is hashed for domain separation, so a leaf cannot be mistaken for an internal node."""
    digest = F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)
    return F.struct(
        digest.alias("hash"), n_chars.cast("long").alias("n_chars"), *extra_fields
    )


def _distinct_leaves(tree: Column) -> Column:
    """Return the distinct sentences as "length hash" strings, which Spark's set functions handle in linear time."""
    sentences = F.flatten(F.flatten(tree["children"]["children"])["children"])
    return F.array_distinct(
        F.transform(
            sentences, lambda leaf: F.concat_ws(" ", leaf["n_chars"], leaf["hash"])
        )
    )


def _total_leaf_length(leaves: Column) -> Column:
    return _array_sum(leaves, lambda leaf: F.substring_index(leaf, " ", 1).cast("long"))


def _array_sum(items: Column, get_value: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda acc, item: acc + get_value(item)
    )
