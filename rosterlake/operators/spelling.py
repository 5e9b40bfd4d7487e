"""Find spellings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import lookup_join


def build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges connecting a game's spellings that differ by one code point insertion, deletion or substitution.

    `spellings` must be a materialized table of distinct (game_id, spelling) rows, each with a unique `node`.

    Two spellings are one edit apart if and only if they share a prefix and suffix with at most one code point between.
    Each spelling is grouped under all its (prefix, suffix) blocking keys and linked to each group's lowest node, so a
    group of n needs n - 1 edges. A group has at most one spelling per code point. Prefixes and suffixes are compared by
    hash, so each candidate edge is verified against the actual spellings to rule out collisions.
    """
    min_node = F.min("node").over(Window.partitionBy("game_id", "head", "tail"))
    edges = (
        _hash_prefixes_and_suffixes(spellings)
        .select("game_id", min_node.alias("source"), F.col("node").alias("target"))
        .where("source != target")
        .distinct()
    )
    for side in ("source", "target"):
        edges = lookup_join(
            edges,
            spellings.selectExpr(f"node AS {side}", f"spelling AS {side}_spelling"),
            side,
            "inner",
        )
    return edges.where("levenshtein(source_spelling, target_spelling, 1) = 1").select(
        "game_id", "source", "target"
    )


def _hash_prefixes_and_suffixes(spellings: DataFrame) -> DataFrame:
    """Hash the prefix before each position (`head`) and the suffixes including and excluding that position (`tail`).

    Each hash is the XOR of its characters' hashes, which include the offset from the start (prefix) or end (suffix).
    Cumulative XORs therefore compute all hashes in time linear in the length of the spelling.
    """
    # Append a sentinel character to cover insertions at the end of the string.
    chars = spellings.repartition("node").selectExpr(
        "game_id",
        "node",
        "length(spelling) AS size",
        "posexplode(split(concat(spelling, '$'), '')) AS (place, letter)",
    )
    window = Window.partitionBy("node").orderBy("place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    prefix_char_hash = F.expr("xxhash64(letter, place)")
    suffix_char_hash = F.expr("xxhash64(letter, size - place)")
    hashed = chars.withColumns(
        {
            "head": F.bit_xor(prefix_char_hash)
            .over(running_window)
            .bitwiseXOR(prefix_char_hash),
            "tail_after": F.bit_xor(suffix_char_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(suffix_char_hash).over(running_window)),
        }
    )
    suffix_hashes = F.array(
        "tail_after", F.col("tail_after").bitwiseXOR(suffix_char_hash)
    )
    return hashed.select(
        "game_id", "node", "head", F.explode(suffix_hashes).alias("tail")
    )
