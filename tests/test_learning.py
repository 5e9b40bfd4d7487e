"""Test that model predictions outperform their baselines on held-out rows. All names and pages are synthetic."""

import random

import pytest

from rosterlake.plans import layouts, suggestions
from rosterlake.session import create_local_dataframe
from rosterlake.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    to_multiset,
    make_character_page,
    make_fetch,
    game,
    run_sql,
)


def generate_random_word(rng):
    return "".join(rng.choices("bdegiklmnoprstu", k=7))


def read_accuracy(spark, output_dir, table):
    return Store(spark, output_dir).read(table).first()


def test_gender_model_beats_majority_baseline_and_is_persisted(
    spark, sample_dir, output_dir
):
    scored_df = suggestions.predict_missing_gender(spark, sample_dir, output_dir)
    labelled_rows = scored_df.where("known_gender IS NOT NULL").collect()
    accuracy = sum(
        row.known_gender == row.predicted_gender for row in labelled_rows
    ) / len(labelled_rows)
    male_share = sum(row.known_gender == "Male" for row in labelled_rows) / len(
        labelled_rows
    )
    assert accuracy >= max(male_share, 1 - male_share) + 0.15
    assert read_accuracy(
        spark, output_dir, suggestions.GENDER_ACCURACY
    ) == pytest.approx((len(labelled_rows), accuracy, male_share))

    unlabelled_df = scored_df.join(
        scored_df.where("known_gender IS NOT NULL"), "name", "left_anti"
    )
    inference_df = unlabelled_df.select("record_id", "game_id", "name", "known_gender")
    assert_rows_equal(
        suggestions.suggest_genders(inference_df, output_dir),
        unlabelled_df.select(scored_df.columns),
    )


def test_gender_prediction_has_no_label_leakage(spark, tables):
    rng = random.Random(1)
    training_examples = [
        (generate_random_word(rng) + suffix, gender)
        for suffix, gender in [("lia", "Female"), ("rok", "Male")] * 40
    ]

    def predict_with_labels(*genders):
        records = [
            (n, n % 2, *example)
            for n, example in enumerate(
                training_examples + [("Twinlia", gender) for gender in genders]
            )
        ]
        scored_df = suggestions.predict_missing_gender(
            spark, tables(character_records=records)
        ).where("name = 'Twinlia'")
        return {
            (row.predicted_gender, row.female_probability)
            for row in scored_df.collect()
        }

    [(gender, probability)] = predict_with_labels(None)
    assert gender == "Female" and predict_with_labels("Male", "Male", "Unknown") == {
        (gender, probability)
    }


def test_gender_model_learns_from_sparse_labels(spark, tables):
    rng = random.Random(2)
    suffix_labels = [("lia", "Female"), ("rok", "Male")]
    records = [
        (
            n,
            1,
            generate_random_word(rng) + suffix_labels[n % 2][0],
            suffix_labels[n % 2][1] if n < 100 else None,
        )
        for n in range(20_000)
    ]
    scored_df = suggestions.predict_missing_gender(
        spark, tables(character_records=records)
    )
    assert scored_df.where("known_gender = predicted_gender").count() == 100


def test_affiliation_model_learns_from_sparse_labels(spark, tables):
    def make_page_fetch(fetch_id):
        nation, body_text = [("North", "snow and ice"), ("South", "sand and sun")][
            fetch_id % 2
        ]
        return make_fetch(
            fetch_id,
            1,
            fetch_id,
            html=make_character_page("P", nation=nation if fetch_id < 30 else "")
            + f"<p>{body_text}",
        )

    data_dir = tables(games=[game(1)], page_fetches=map(make_page_fetch, range(6000)))
    scored_df = suggestions.predict_missing_affiliation(spark, data_dir)
    assert scored_df.where("known_affiliation = predicted_affiliation").count() == 30


def test_gender_model_scores_all_eligible_records_on_edge_case_data(
    spark, odd_dir, output_dir
):
    scored_df = suggestions.predict_missing_gender(spark, odd_dir, output_dir)
    reference_sql = """
        SELECT DISTINCT record_id, game_id, name, if(gender IN ('Female', 'Male'), gender, NULL), true
        FROM character_records WHERE name != '' AND coalesce(gender, '') IN ('Female', 'Male', '', 'Unknown')"""
    is_valid_expr = "female_probability BETWEEN 0 AND 1 AND predicted_gender = IF(female_probability >= 0.5, 'Female', 'Male')"
    assert_rows_equal(
        scored_df.selectExpr(*scored_df.columns[:4], is_valid_expr),
        run_sql(odd_dir, reference_sql),
    )
    inference_df = create_local_dataframe(
        spark, [("Never Seen",), ("",), (None,)], "name string"
    )
    assert (
        suggestions.suggest_genders(inference_df, output_dir)
        .where(is_valid_expr)
        .count()
        == 3
    )


def test_affiliation_model_beats_majority_baseline_and_is_deterministic(
    spark, sample_dir, output_dir
):
    scored_df = suggestions.predict_missing_affiliation(spark, sample_dir, output_dir)
    labelled_rows = scored_df.where("known_affiliation IS NOT NULL").collect()
    accuracy = sum(
        row.known_affiliation == row.predicted_affiliation for row in labelled_rows
    ) / len(labelled_rows)
    metrics = read_accuracy(spark, output_dir, suggestions.AFFILIATION_ACCURACY)
    assert (
        metrics.accuracy == pytest.approx(accuracy)
        and accuracy > metrics.baseline_accuracy
    )
    assert to_multiset(
        suggestions.predict_missing_affiliation(spark, sample_dir)
    ) == to_multiset(scored_df)


def test_affiliation_prediction_has_no_label_leakage(spark, tables):
    def make_page_fetch(fetch_id, nation, body_text):
        return make_fetch(
            fetch_id,
            1,
            f"P{fetch_id}",
            html=make_character_page("P", nation=nation) + f"<p>{body_text}</p>",
        )

    training_fetches = [
        make_page_fetch(
            n, *[("North", "snow and ice"), ("South", "sand and sun")][n % 2]
        )
        for n in range(1, 30)
    ]

    def predict_with_label(nation):
        data_dir = tables(
            games=[game(1)],
            page_fetches=[
                make_page_fetch(0, nation, "Ice, more ice"),
                *training_fetches,
            ],
        )
        return (
            suggestions.predict_missing_affiliation(spark, data_dir)
            .where("url LIKE '%P0'")
            .first()[3:]
        )

    assert predict_with_label("Unknown") == predict_with_label("South")
    assert predict_with_label("Elsewhere")[0] == "North"


def test_predicted_affiliations_belong_to_same_game_on_edge_case_data(spark, odd_dir):
    reference = brute_force.ReferenceModel(odd_dir)
    pages = [
        page
        for config in reference.with_layout("infobox_region")
        for page in reference.usable(config).values()
    ]
    scored_rows = suggestions.predict_missing_affiliation(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scored_rows],
        [(page.game_id, page.url) for page in pages if page.listing_no is None],
    )
    known_labels = {
        (row.game_id, row.known_affiliation)
        for row in scored_rows
        if row.known_affiliation
    }
    assert all(
        (row.game_id, row.predicted_affiliation) in known_labels
        and 0 <= row.confidence <= 1
        for row in scored_rows
    )


def test_detects_renamed_fields_and_ignores_unrelated_fields(spark, tables):
    rng = random.Random(6)

    def make_page_fetch(fetch_id):
        name = generate_random_word(rng)
        region = rng.choice(["North", "South"])
        release_date = f"May {fetch_id % 28 + 1}, {1980 + fetch_id}"
        drifted_fields = {
            "nation": None,
            "homeland": region,
            "releaseDate": None,
            "debut": f"{release_date} (v2)",
            "gender": None,
        }
        fields = (
            drifted_fields
            if fetch_id >= 20
            else {"nation": region, "releaseDate": release_date}
        )
        return make_fetch(
            fetch_id,
            1,
            name,
            html=make_character_page(
                name, tool=generate_random_word(rng), birthday="May 5", **fields
            ),
        )

    rules_df = layouts.learn_extraction_rules(
        spark,
        tables(games=[game(1)], page_fetches=[*map(make_page_fetch, range(32))] * 2),
    )
    assert_rows_equal(
        rules_df.select(
            "column_name",
            "pages",
            "broken_pages",
            "proposed_rule",
            "recovered_pages",
            "proposed_since",
        ),
        [
            ("name", 32, 0, None, None, None),
            ("gender", 32, 12, None, None, None),
            ("affiliation", 32, 12, "homeland", 12, make_timestamp(20)),
            ("release_date", 32, 12, "debut", 12, make_timestamp(20)),
        ],
    )


def test_rule_page_counts_match_weekly_layout_drift_totals(spark, data_dir):
    totals = {}
    for game_id, _, field, page_count, missing_count, *_ in brute_force.layout_drift(
        data_dir
    ):
        total_pages, total_missing = totals.get((game_id, field), (0, 0))
        totals[game_id, field] = (
            total_pages + page_count,
            total_missing + missing_count,
        )
    rules = (
        layouts.learn_extraction_rules(spark, data_dir)
        .where("column_name != 'name'")
        .collect()
    )
    assert {
        (row.game_id, row.current_rule.split()[0]): (row.pages, row.broken_pages)
        for row in rules
    } == totals
