"""Approximate statistics computed from sketches, which use bounded memory regardless of input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.web import has_page_content
from rosterlake.model import CHARACTER_RECORDS, PAGE_FETCHES, Table
from rosterlake.sources.store import Store

DISTINCT_SKETCHES = Table(
    "distinct_value_sketches", "game_id bigint, column_name string, sketch binary"
)

# 2**14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# With 1,000 counters the error is below 0.2 percent of a game's rows. A 4.5 percent threshold therefore keeps every
# value with a share of at least 5 percent and none below 4 percent. At most 25 values can reach 4 percent.
_MAX_ITEMS_TRACKED = 1000
_MIN_FREQUENT_SHARE = 0.045
_MAX_FREQUENT_VALUES = 25


def approx_distinct_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct names and affiliations per game and overall.

    Each run appends its sketches to those in `output_dir`, and the estimates cover their union. Later runs therefore
    need only the new records, and duplicate records are not counted twice.
    """
    output = Store.for_output(spark, output_dir)
    records = Store(spark, data_dir).read(CHARACTER_RECORDS)
    values = records.unpivot("game_id", ["name", "affiliation"], "column_name", "value")
    # The sketch ignores empty strings, so prefix every value. Nulls stay null.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "value"), _HLL_PRECISION_BITS)
    output.append(
        DISTINCT_SKETCHES,
        values.groupBy("game_id", "column_name").agg(sketch.alias("sketch")),
    )
    return (
        output.read(DISTINCT_SKETCHES)
        .withColumn(
            "scope_key",
            F.explode(F.array(F.col("game_id").cast("string"), F.lit("all"))),
        )
        .groupBy("scope_key", "column_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum page size in bytes, per game and page kind."""
    sizes = (
        Store(spark, data_dir)
        .read(PAGE_FETCHES)
        .where(has_page_content())
        .selectExpr(
            "fetch_id",
            "game_id",
            "IF(listing_no IS NULL, 'character', 'listing') AS page_kind",
            "bigint(octet_length(html)) AS bytes",
        )
        .distinct()
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return sizes.groupBy("game_id", "page_kind").agg(
        F.count("*").alias("fetches"),
        *(
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("bytes").alias("max_bytes"),
    )


def approx_frequent_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions or factions in roughly 5 percent or more of a game's input rows, including duplicates."""
    records = (
        Store(spark, data_dir).read(CHARACTER_RECORDS).where("affiliation IS NOT NULL")
    )
    top_k = F.expr(
        f"approx_top_k(affiliation, {_MAX_FREQUENT_VALUES}, {_MAX_ITEMS_TRACKED})"
    )
    return (
        records.groupBy("game_id")
        .agg(top_k.alias("commonest"), F.count("*").alias("game_rows"))
        .select(
            "game_id",
            F.inline("commonest").alias("affiliation", "estimate"),
            "game_rows",
        )
        .where(F.col("estimate") >= F.col("game_rows") * _MIN_FREQUENT_SHARE)
    )
