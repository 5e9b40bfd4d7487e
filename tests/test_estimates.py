"""Test that sketches and samples stay within their stated error bounds relative to exact results."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from rosterlake.plans import estimates, quality
from tests.support import (
    make_timestamp,
    to_multiset,
    make_fetch,
    read_table,
    write_tables,
)


@pytest.fixture(scope="module", params=["odd", "sample", "beyond_sketch_size"])
def data_dir(request, tmp_path_factory):
    if request.param != "beyond_sketch_size":
        return request.getfixturevalue(f"{request.param}_dir")
    rng = random.Random(2)
    labels = (
        ["five percent"] * 3000
        + ["under four"] * 2399
        + [""] * 20_000
        + [f"rare {n}" for n in range(34_601)]
    )
    rng.shuffle(labels)
    return write_tables(
        tmp_path_factory.mktemp("many"),
        character_records=[
            (n, 1, None, None, label, None, make_timestamp(0))
            for n, label in enumerate(labels)
        ],
        page_fetches=[
            make_fetch(n, 1, "A", html="é" * int(rng.expovariate(1 / 300)))
            for n in range(30_000)
        ],
    )


def test_distinct_values(spark, data_dir):
    distinct_values = defaultdict(set)
    for row in read_table(data_dir, "character_records"):
        for scope in (str(row["game_id"]), "all"):
            for column in ("name", "affiliation"):
                distinct_values[scope, column] |= {row[column]} - {None}
    actual = estimates.approx_distinct_values(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(distinct_values)
    for scope, column, estimate in actual:
        assert estimate == pytest.approx(
            len(distinct_values[scope, column]), rel=0.05, abs=2
        )


def test_sketches_merge_across_runs(spark, tables, output_dir):
    for names in (["Ada", "Bo", ""], ["Bo", "Cy", None]):
        data_dir = tables(
            character_records=[(n, 1, name) for n, name in enumerate(names)]
        )
        estimates_df = estimates.approx_distinct_values(spark, data_dir, output_dir)
    assert dict(
        estimates_df.where("scope_key = 'all'").drop("scope_key").collect()
    ) == {"name": 4, "affiliation": 0}


def test_page_size_quantiles(spark, data_dir):
    sizes = defaultdict(dict)
    for row in read_table(data_dir, "page_fetches"):
        if row["status"] == 200 and row["html"] is not None:
            page_type = "character" if row["listing_no"] is None else "listing"
            sizes[row["game_id"], page_type][row["fetch_id"]] = len(
                row["html"].encode()
            )
    actual = estimates.approx_page_size_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(sizes)
    for game_id, page_type, count, *quantiles, max_size in actual:
        sorted_sizes = sorted(sizes[game_id, page_type].values())
        assert (count, max_size, quantiles) == (
            len(sorted_sizes),
            sorted_sizes[-1],
            sorted(quantiles),
        )
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert size in sorted_sizes[max(min_rank - 1, 0) : max_rank]


def test_frequent_affiliations(spark, data_dir):
    rows = [
        row
        for row in read_table(data_dir, "character_records")
        if row["affiliation"] is not None
    ]
    totals = Counter(row["game_id"] for row in rows)
    counts = Counter((row["game_id"], row["affiliation"]) for row in rows)
    actual = estimates.approx_frequent_affiliations(spark, data_dir).collect()
    assert {key for key, count in counts.items() if 20 * count >= totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for game_id, label, estimate, game_row_count in actual:
        assert game_row_count == totals[game_id] <= 25 * counts[game_id, label]
        assert abs(estimate - counts[game_id, label]) <= math.ceil(game_row_count / 100)


def test_sample_preserves_records_and_ignores_input_order_and_duplicates(
    spark, odd_dir, tables
):
    rows = read_table(odd_dir, "character_records")
    records_by_id = {row["record_id"]: row for row in rows}
    totals = Counter(row["game_id"] for row in records_by_id.values())
    sample = quality.review_sample(spark, odd_dir, size=70).collect()

    assert Counter(row.game_id for row in sample) == {
        game_id: min(70, total) for game_id, total in totals.items()
    }
    assert len(sample) == len({row.record_id for row in sample})
    for row in sample:
        assert list(row) == [
            *list(records_by_id[row.record_id].values())[:-1],
            totals[row.game_id],
        ]
    assert to_multiset(
        quality.review_sample(spark, tables(character_records=rows[::-1] * 2), size=70)
    ) == to_multiset(sample)


def test_sample_has_no_position_bias(spark, tables):
    data_dir = tables(character_records=[(n, n // 200) for n in range(12_000)])
    sample = quality.review_sample(spark, data_dir).collect()
    assert len(sample) == 60 * 25
    assert 0.45 < mean((row.record_id % 200 + 0.5) / 200 for row in sample) < 0.55
