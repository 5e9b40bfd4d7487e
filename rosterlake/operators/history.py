"""Convert repeated snapshots of a page's values into versions with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.web import FETCH_ORDER, PAGE_KEY
from rosterlake.operators.ordering import (
    SEGMENT_COLUMN,
    segment_groups,
    with_running_totals,
    with_adjacent_rows,
)

_FIELD_KEY = (*PAGE_KEY, "field")


def build_field_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a field's value, given distinct fetches with a `shown` map of fields."""
    segmented = segment_groups(snapshots, PAGE_KEY, FETCH_ORDER)
    field_values = (
        with_adjacent_rows(segmented, PAGE_KEY, FETCH_ORDER, ["shown", "fetched_at"])
        .select("*", F.explode("shown").alias("field", "value"))
        .selectExpr(
            *_FIELD_KEY,
            *FETCH_ORDER,
            SEGMENT_COLUMN,
            "value",
            "int(value IS DISTINCT FROM previous.shown[field]) AS is_new",
            "next.fetched_at AS next_fetched_at",
        )
    )
    return (
        with_running_totals(
            field_values, _FIELD_KEY, FETCH_ORDER, sums={"version_no": F.col("is_new")}
        )
        .groupBy(*_FIELD_KEY, "version_no", "value")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.when(
                F.every(F.isnotnull("next_fetched_at")), F.max("next_fetched_at")
            ).alias("valid_to"),
            F.count("*").alias("fetches"),
        )
    )
