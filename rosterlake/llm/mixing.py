"""Mix sources to target weights by Webster/Sainte-Lague apportionment, using only native Spark expressions.

Each source's documents are put in a seeded random order, repeated up to a limit, and split into fixed-size blocks of
words. Blocks are the seats of the apportionment: each goes to the source with the highest target / (2 * seats + 1).
The method is house-monotone (no allocation shrinks as the total grows), so a shard's quotas are the difference of two
apportionments and every prefix of the shards is balanced. A seeded permutation selects the blocks for each quota.

Only document sizes are shuffled, and no source is processed by a single task.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.frames import (
    WORD_PATTERN,
    document_key,
    aggregate_groups,
    join_group_totals,
    pack_rows,
    store,
    unpack_rows,
)
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.ordering import (
    segment_groups,
    number_rows,
    with_running_totals,
)
from rosterlake.operators.sizing import shuffle_partitions, repartition_if_small

MAX_BLOCK_WORDS = 2048

# A small corpus gets smaller blocks, so that an average source has at least this many.
_BLOCKS_PER_SOURCE = 500
# A prime larger than any block count, so multiplying by it modulo the block count is a permutation.
_PRIME = 999_999_999_999_999_989


class Mixture(NamedTuple):
    """The sampling plan for a data mixture.

    - `documents`: each input row's `doc_id`, `source`, `size` in words, `source_size`, source `target`, and `taken`
      (words sampled, including repeats). `doc` and `version` are the join keys used by `materialize_mixture`.
    - `quotas`: the `quota` of blocks for each `shard` and `source`.
    - `pieces`: the document spans in each `shard`, `source` and `block`: `n_words` of `doc_id`, starting at `first_word`.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `share` times the total word count, allocated across `source` values by `weight`.

    `weight` may reference `source`, `source_size` and `source_rank` (zero-based, in code point order, nulls last).
    Targets are capped at `max_repeats` times the source size, and the excess is redistributed by weight. Each source
    meets its target to within about one block. Repeat counts within a source differ by at most one, and at most one of
    its documents is truncated. By default a shard has 4096 blocks or 64 per source, whichever is larger.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled, nor are sources with a
    null or non-positive weight. Ties go to the earlier source. Every row counts, including duplicates and rows with a
    null id, and long texts span multiple blocks. Other columns are ignored, and empty input yields an empty mixture.
    """
    source_key = F.coalesce(
        F.concat(F.lit("named "), F.col("source").cast("string")), F.lit("null")
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = repartition_if_small(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        "source",
        *document_key("source", "text"),
        source_key.alias("source_key"),
        word_count.alias("size"),
    )
    doc_sizes = store(doc_sizes.withColumn("row_no", F.monotonically_increasing_id()))
    sources = store(
        aggregate_groups(
            doc_sizes, ["source_key", "source"], F.sum("size").alias("source_size")
        )
    )
    sources = number_rows(sources, [], ["source_key"], "source_rank", start=0)
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    sources = _with_targets(sources, share, max_repeats)

    n_sources, total_target = sources.agg(
        F.count_if(F.col("target") > 0), F.zeroifnull(F.sum("target"))
    ).first()
    block_words = block_words or min(
        MAX_BLOCK_WORDS,
        max(1, int(total_target / (_BLOCKS_PER_SOURCE * max(n_sources, 1)))),
    )
    # Round up for sources at their repeat cap, to include the final partial block.
    target_blocks = F.col("target") / block_words
    requested_blocks = F.when(
        F.col("target") >= max_repeats * F.col("source_size"), F.ceil(target_blocks)
    ).otherwise(target_blocks)
    source_votes = sources.where("target > 0").select(
        "source_rank", requested_blocks.alias("votes")
    )
    quotas = store(
        apportion(
            source_votes, "source_rank", blocks_per_shard or max(4096, 64 * n_sources)
        )
    )

    block_counts = quotas.groupBy("source_rank").agg(F.sum("quota").alias("n_blocks"))
    sources = store(
        sources.join(block_counts, "source_rank", "left").fillna({"n_blocks": 0})
    )
    doc_offsets = store(
        join_group_totals(
            _with_offsets(doc_sizes, seed), sources.drop("source"), ["source_key"]
        )
    )
    spans = _split_into_blocks(doc_offsets, block_words, max_repeats).join(
        _select_blocks(quotas, sources, seed).hint("merge"), ["source_rank", "block"]
    )

    sampled_words = spans.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_words.hint("merge"), "row_no", "left").fillna(
        {"taken": 0}
    )
    return Mixture(
        documents.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "doc",
            "version",
        ),
        quotas.join(sources, "source_rank").select("shard", "source", "quota"),
        spans.select("shard", "source", "block", "doc_id", "first_word", "n_words"),
        block_words,
    )


def materialize_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of `docs` by its rounded sampling count. Counts are averaged across duplicate rows."""
    copies = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    copy_counts = store(
        mixture.documents.groupBy("doc", "version")
        .agg(copies.alias("copies"))
        .where("copies > 0")
    )
    sampled_docs = lookup_join(
        pack_rows(docs, *document_key("source", "text")),
        copy_counts,
        ["doc", "version"],
        "inner",
    )
    return unpack_rows(
        sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def apportion(parties: DataFrame, party_col: str, seats_per_shard: int) -> DataFrame:
    """Allocate as many seats as there are `votes` across shards, returning `party_col`, `shard`, `seats_before` and `quota`.

    With `h` seats and `n` parties, a party's allocation lies between its rounded shares of `h - n/2` and `h + n/2`.
    Only the few quotients per party in that range are ranked, so each shard is computed independently.
    """
    n_parties, total_votes = parties.agg(
        F.count("*"), F.coalesce(_deterministic_sum("votes"), F.lit(1.0))
    ).first()
    n_seats = round(total_votes)
    n_shards = math.ceil(n_seats / seats_per_shard)
    cumulative_seats = F.least(F.col("boundary") * seats_per_shard, F.lit(n_seats))

    def rounded_share(seat_count: Column) -> Column:
        return F.floor(
            F.col("votes") / total_votes * F.greatest(seat_count, F.lit(0)) + 0.5
        )

    boundary_window = Window.partitionBy("boundary")
    quotient_window = boundary_window.orderBy(
        (F.col("votes") / (2 * F.col("seat") + 1)).desc(), party_col
    )
    guaranteed_seats = F.sum(
        F.when(F.col("seat") == F.col("certain"), F.col("certain"))
    ).over(boundary_window)
    allocations = (
        parties.withColumn(
            "boundary", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards)))
        )
        .withColumn("certain", rounded_share(cumulative_seats - n_parties / 2 - 1))
        .withColumn(
            "seat",
            F.explode(
                F.sequence(
                    "certain", rounded_share(cumulative_seats + n_parties / 2 + 1)
                )
            ),
        )
        .withColumn(
            "wins",
            F.row_number().over(quotient_window) <= cumulative_seats - guaranteed_seats,
        )
        .groupBy("boundary", party_col)
        .agg((F.min("certain") + F.count_if("wins")).alias("seats"))
    )
    return (
        allocations.withColumn(
            "shard", F.explode(F.array(F.col("boundary") - 1, "boundary"))
        )
        .groupBy(party_col, "shard")
        .agg(
            F.min("seats").alias("seats_before"),
            (F.max("seats") - F.min("seats")).alias("quota"),
        )
        .where("quota > 0")
    )


def _deterministic_sum(column: str) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(F.col(column).cast("decimal(28, 9)")).cast("double")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    Sources saturate in order of capacity per unit weight. The remaining words per unit weight rise for as long as
    sources saturate, so their maximum is the rate for all uncapped sources.
    """
    sources = store(
        sources.withColumns(
            {"room": max_repeats * F.col("source_size"), "everyone": F.lit(0)}
        )
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), _deterministic_sum("weight")
    ).first()
    weighted_sources = sources.where("weight > 0").withColumn(
        "room_per_weight", F.col("room") / F.col("weight")
    )
    sort_cols = ["room_per_weight", "source_rank"]
    sum_exprs = {"room_so_far": F.col("room"), "weight_so_far": F.col("weight")}
    running_totals = with_running_totals(
        segment_groups(weighted_sources, ["everyone"], sort_cols),
        ["everyone"],
        sort_cols,
        sum_exprs,
    )
    remaining_words = share * total_words - (F.col("room_so_far") - F.col("room"))
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("weight_so_far") - F.col("weight")), "weight"
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target",
        F.least(F.col("room").cast("double"), words_per_weight * F.col("weight")),
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word `offset` within its source, ordering documents by a seeded hash.

    The hash's high bits split each source into evenly sized ranges, so only the range totals go through a single task.
    """
    range_bits = (8 * shuffle_partitions(doc_sizes)).bit_length()
    hashed_docs = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "doc", "version"))
    hashed_docs = hashed_docs.withColumn("range", F.shiftright("lot", 64 - range_bits))
    range_totals = hashed_docs.groupBy("source_key", "range").agg(
        F.sum("size").alias("words")
    )
    range_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("range")
    ) - F.col("words")
    offset_in_range = F.sum("size").over(
        Window.partitionBy("source_key", "range").orderBy("lot", "row_no")
    ) - F.col("size")
    range_starts = range_totals.select(
        "source_key", "range", range_offset.alias("range_start")
    )
    joined = hashed_docs.join(range_starts.hint("merge"), ["source_key", "range"])
    return joined.select(
        *doc_sizes.columns, (F.col("range_start") + offset_in_range).alias("offset")
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Split documents into spans at block boundaries, keeping only the first `n_blocks` blocks of each source."""
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    span_end = F.least("end", block_start + block_words)
    return (
        doc_offsets.withColumn(
            "repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        .withColumn("start", F.col("repeat") * F.col("source_size") + F.col("offset"))
        .withColumn(
            "end",
            F.least(F.col("start") + F.col("size"), F.col("n_blocks") * block_words),
        )
        .where("start < end")
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start DIV {block_words}, (end - 1) DIV {block_words})"
                )
            ),
        )
        .withColumns(
            {
                "first_word": span_start - F.col("start"),
                "n_words": span_end - span_start,
            }
        )
    )


def _select_blocks(quotas: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Assign each source's blocks to shards according to `quotas`, using a seeded permutation."""
    slots = lookup_join(
        quotas, sources.select("source_rank", "n_blocks"), "source_rank", "inner"
    )
    slots = slots.withColumn(
        "seat", F.explode(F.expr("sequence(seats_before, seats_before + quota - 1)"))
    )
    shifted_index = (
        F.col("seat") + F.pmod(F.xxhash64(F.lit(seed), "source_rank"), "n_blocks")
    ).cast("decimal(18, 0)")
    block = F.pmod(
        shifted_index * F.lit(_PRIME).cast("decimal(18, 0)"), "n_blocks"
    ).cast("long")
    return slots.select("source_rank", "shard", block.alias("block"))
