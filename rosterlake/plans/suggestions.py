"""Model-based suggestions for missing source values, as an alternative to imputing a fixed default."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.text import fold_name
from rosterlake.model import INFOBOX_REGION, PAGE_FETCHES, Table
from rosterlake.operators import token_votes
from rosterlake.operators.extractors import UNKNOWN, DEFAULT_GENDER
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.pages import build_current_pages, field_value
from rosterlake.scratch import materialize
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)

GENDER_MODEL = Table("gender_model", token_votes.MODEL_SCHEMA)
AFFILIATION_MODEL = Table("affiliation_model", token_votes.MODEL_SCHEMA)

_ACCURACY_SCHEMA = "labelled bigint, accuracy double, baseline_accuracy double"
GENDER_ACCURACY = Table("gender_model_accuracy", _ACCURACY_SCHEMA)
AFFILIATION_ACCURACY = Table("affiliation_model_accuracy", _ACCURACY_SCHEMA)

_ENDING_SIZES = (1, 2, 3)


def predict_missing_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict 'Female' or 'Male' from name suffixes for named records whose gender is one of these or missing.

    Each prediction excludes the labels of the record's own name, so accuracy is measured on held-out names. It is
    saved with the default-gender baseline. The model is saved too; `suggest_genders` applies it to new records.
    """
    output = Store.for_output(spark, output_dir)
    records = materialize(
        Store(spark, data_dir)
        .records("name", "gender")
        .where(
            f"name != '' AND coalesce(gender, '') IN ('Female', 'Male', '', '{UNKNOWN}')"
        )
        .selectExpr(
            "record_id",
            "game_id",
            "name",
            "IF(gender IN ('Female', 'Male'), gender, NULL) AS known_gender",
        )
    )
    names = records.groupBy("name").agg(F.collect_set("known_gender").alias("labels"))
    examples = materialize(_build_name_examples(names))
    model = output.overwrite(GENDER_MODEL, token_votes.train(examples))
    scored = _with_gender_prediction(records, token_votes.predict(examples, model))
    accuracy = scored.selectExpr(
        "count(known_gender) AS labelled",
        "avg(int(known_gender = predicted_gender)) AS accuracy",
        f"avg(int(known_gender = '{DEFAULT_GENDER}')) AS baseline_accuracy",
    )
    _report_accuracy(output, GENDER_ACCURACY, accuracy)
    return scored


def suggest_genders(records: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_gender` and `female_probability` to any DataFrame with a `name` column, using a saved model."""
    model = Store(records.sparkSession, model_dir).read(GENDER_MODEL)
    names = (
        records.select("name")
        .distinct()
        .withColumn("labels", F.array().cast("array<string>"))
    )
    return _with_gender_prediction(
        records, token_votes.predict(_build_name_examples(names), model)
    )


def predict_missing_affiliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a region for every character page from its prose, with one model per game.

    Each prediction excludes the page's own label. Accuracy on labelled pages is saved with the majority-class
    baseline, which always predicts each game's most frequent region.
    """
    source = Store(spark, data_dir)
    output = Store.for_output(spark, output_dir)
    games = source.games().with_layout(INFOBOX_REGION)
    pages = (
        build_current_pages(source.read(PAGE_FETCHES), games)
        .usable("fields", "prose")
        .where("listing_no IS NULL")
    )
    examples = materialize(_build_page_examples(pages))
    model = output.overwrite(AFFILIATION_MODEL, token_votes.train(examples))
    scored = materialize(
        token_votes.predict(examples, model).selectExpr(
            "scope AS game_id",
            "example AS url",
            "get(labels, 0) AS known_affiliation",
            "predicted AS predicted_affiliation",
            "confidence",
        )
    )
    _report_accuracy(output, AFFILIATION_ACCURACY, _affiliation_accuracy(scored))
    return scored


def _build_name_examples(names: DataFrame) -> DataFrame:
    """Tokenize each name into word suffixes, tagged as given name or other. All games share one model scope."""

    def suffix_tokens(word: Column, index: Column) -> Column:
        tag = F.when(index == 0, "given -").otherwise("other -")
        return F.array(
            *(
                F.concat(tag, F.substring(word, -length, length))
                for length in _ENDING_SIZES
            )
        )

    tokens = F.array_distinct(
        F.flatten(F.transform(F.split(fold_name("name"), "[ ,-]+"), suffix_tokens))
    )
    return names.select(
        F.expr("0L AS scope"),
        F.col("name").alias("example"),
        "labels",
        tokens.alias("tokens"),
    )


def _build_page_examples(pages: DataFrame) -> DataFrame:
    """Tokenize each page's prose and label it with its region, unless the region is missing or a placeholder."""
    region = field_value("nation", "birthplace")
    words = F.regexp_extract_all(F.lower("prose"), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return pages.select(
        F.col("game_id").alias("scope"),
        F.col("url").alias("example"),
        F.array_compact(
            F.array(F.when(~region.isin("", UNKNOWN, "None"), region))
        ).alias("labels"),
        F.array_distinct(words).alias("tokens"),
    )


def _with_gender_prediction(records: DataFrame, predictions: DataFrame) -> DataFrame:
    probabilities = predictions.selectExpr(
        "example AS name",
        "IF(predicted = 'Female', confidence, 1 - confidence) AS chance",
    )
    female_probability = F.coalesce("chance", F.lit(0.5))
    return lookup_join(records, probabilities, ["name"], hot_keys=True).select(
        *records.columns,
        F.when(female_probability >= 0.5, "Female")
        .otherwise("Male")
        .alias("predicted_gender"),
        female_probability.alias("female_probability"),
    )


def _affiliation_accuracy(scored: DataFrame) -> DataFrame:
    is_correct = F.expr("predicted_affiliation = known_affiliation")
    return (
        scored.where("known_affiliation IS NOT NULL")
        .groupBy("game_id", "known_affiliation")
        .agg(F.count("*").alias("pages"), F.count_if(is_correct).alias("hits"))
        .groupBy("game_id")
        .agg(
            F.sum("pages").alias("labelled"),
            F.sum("hits").alias("hits"),
            F.max("pages").alias("commonest"),
        )
        .selectExpr(
            "coalesce(sum(labelled), 0) AS labelled",
            "sum(hits) / sum(labelled) AS accuracy",
            "sum(commonest) / sum(labelled) AS baseline_accuracy",
        )
    )


def _report_accuracy(output: Store, table: Table, accuracy: DataFrame) -> None:
    log.info("%s: %s", table.name, output.overwrite(table, accuracy).first().asDict())
