"""Test graph operators on topologies where an iteration limit or heuristic would give incorrect results."""

import random
from itertools import combinations

from rosterlake.operators.graphs import (
    breadth_first_search,
    connected_components,
    resolve_chains,
)
from rosterlake.operators.spelling import build_single_edit_edges
from rosterlake.session import create_local_dataframe
from tests.support import assert_rows_equal

EDGE_SCHEMA = "game_id bigint, source bigint, target bigint"


def find_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_long_chains_resolve_and_cycles_return_null(spark):
    chain = [(1, node, node + 1) for node in range(70)]
    cycles = [(2, 0, 1), (2, 1, 2), (2, 2, 3), (2, 3, 1), (2, 70, 70)]
    expected = [(1, node, 70, 70 - node) for node in range(70)] + [
        (2, source, None, None) for _, source, _ in cycles
    ]
    assert_rows_equal(
        resolve_chains(create_local_dataframe(spark, chain + cycles, EDGE_SCHEMA)),
        expected,
    )


def test_bfs_finds_shortest_paths_within_game(spark):
    edges = [
        (1, 0, 1),
        (1, 1, 2),
        (1, 2, 3),
        (1, 0, 3),
        (1, 0, 3),
        (1, 3, 0),
        (1, 3, 4),
        (1, 8, 9),
        (2, 4, 5),
    ]
    start_nodes_df = create_local_dataframe(
        spark, [(1, 0)], "game_id bigint, node bigint"
    )
    assert_rows_equal(
        breadth_first_search(
            start_nodes_df, create_local_dataframe(spark, edges, EDGE_SCHEMA)
        ),
        [(1, 1, 1), (1, 2, 2), (1, 3, 1), (1, 4, 2)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1500)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    actual = connected_components(
        create_local_dataframe(spark, [(1, *edge) for edge in edges], EDGE_SCHEMA)
    ).collect()
    assert len(actual) == len({row.node for row in actual})
    assert find_connected_components(
        (row.node, row.component) for row in actual
    ) == find_connected_components(edges)


def test_single_edit_components_match_all_pairs_comparison(spark):
    def generate_deletions(word):
        return [word[:index] + word[index + 1 :] for index in range(len(word))]

    def is_one_edit_apart(word_a, word_b):
        if abs(len(word_a) - len(word_b)) > 1:
            return False
        is_substitution = any(
            left == right
            for left, right in zip(
                generate_deletions(word_a), generate_deletions(word_b)
            )
        )
        return (
            is_substitution
            or word_a in generate_deletions(word_b)
            or word_b in generate_deletions(word_a)
        )

    rng = random.Random(4)
    short_words = {
        "".join(rng.choices("ab$ 🜁", k=rng.choice([1, 4, 5, 6]))) for _ in range(300)
    }
    words = list(enumerate([*sorted(short_words), "a" * 3000, "a" * 3001]))
    reference_edges = [
        (i, j)
        for (i, word_a), (j, word_b) in combinations(words, 2)
        if is_one_edit_apart(word_a, word_b)
    ]
    spellings_df = create_local_dataframe(
        spark, [(1, *word) for word in words], "game_id int, node int, spelling string"
    )
    assert find_connected_components(
        (row.source, row.target)
        for row in build_single_edit_edges(spellings_df).collect()
    ) == find_connected_components(reference_edges)
