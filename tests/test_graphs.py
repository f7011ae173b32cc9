"""Tests that graph operators match reference computations on small graphs with hubs, chains and dangling nodes."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from carrel.lending.networks import co_borrowed_books
from carrel.operators.communities import bipartite_communities
from carrel.operators.cooccurrence import find_overlapping_items
from carrel.operators.graphs import bipartite_k_core, connected_components, page_rank
from tests.helpers import to_multiset, make_df, rows, get_shuffle_row_counts


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    groups = [nodes[:300], nodes[300:302], nodes[302:]]
    edges = [
        *pairwise(groups[0]),
        tuple(groups[1]),
        *((groups[2][0], node) for node in groups[2]),
        (999, 999),
    ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert to_multiset(
        rows(connected_components(make_df(spark, "a bigint, b bigint", edges * 2)))
    ) == to_multiset(expected)


def test_k_core_matches_sequential_peeling(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(250)}
    core = set(edges)
    while True:
        degrees = Counter(node for edge in core for node in enumerate(edge))
        low_degree_nodes = [node for node, degree in degrees.items() if degree < 3]
        if not low_degree_nodes:
            break
        core = {edge for edge in core if low_degree_nodes[0] not in enumerate(edge)}
    assert 0 < len(core) < len(edges)
    assert to_multiset(
        rows(bipartite_k_core(make_df(spark, "a bigint, b bigint", edges), 3))
    ) == to_multiset(core)


def test_page_rank_converges_to_exact_solution(spark, join_strategy):
    rng, num_nodes = random.Random(6), 80
    weights = Counter(
        (rng.randrange(60), rng.choice([0, rng.randrange(70)])) for _ in range(200)
    )
    weights.update([(70, 71), (71, 70), (5, 70)])
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[target, source] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = dict(rows(page_rank(spark.range(num_nodes).toDF("node"), edges)))
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlaps_are_exact_with_several_high_degree_members(
    scattered_spark, min_shared
):
    rng = random.Random(7)
    memberships = {(rng.randrange(60), rng.randrange(5, 80)) for _ in range(500)}
    memberships |= {
        (item, member)
        for item, member in product(range(600), range(5))
        if rng.random() < 0.5
    }
    members = defaultdict(set)
    for item, member in memberships:
        members[item].add(member)
    expected = [
        (
            a,
            b,
            len(members[a] & members[b]),
            len(members[a] & members[b]) / len(members[a] | members[b]),
        )
        for a, b in combinations(sorted(members), 2)
        if len(members[a] & members[b]) >= min_shared
    ]
    result = find_overlapping_items(
        make_df(scattered_spark, "item bigint, member bigint", memberships), min_shared
    )
    assert to_multiset(
        rows(result, "item_a", "item_b", "shared", "similarity")
    ) == to_multiset(expected)


def test_randomly_cooccurring_pairs_are_shuffled_at_most_once(scattered_spark):
    rng = random.Random(9)
    memberships = [
        (item, member) for member in range(1500) for item in rng.sample(range(3000), 30)
    ]
    result = find_overlapping_items(
        make_df(scattered_spark, "item bigint, member bigint", memberships), 3
    )
    largest, second_largest, *_ = sorted(get_shuffle_row_counts(result), reverse=True)
    total_pairs = len(memberships) * 29 // 2
    assert second_largest <= len(memberships) and largest < total_pairs / 3


def test_co_borrowing_ignores_null_orphaned_and_duplicate_rows(scattered_spark):
    loans = [
        (1, *pair) for pair in product([1, 2, 3, 9, None], [10, 11, 99, None])
    ] * 2 + [(2, 4, 10)]
    tables = {
        "loans": loans,
        "students": zip([1, 1, 2, 3, 4, None]),
        "books": zip([10, 10, 11, None]),
    }
    result = co_borrowed_books(
        **{
            name: make_df(scattered_spark, name, table)
            for name, table in tables.items()
        }
    )
    assert rows(result) == [(10, 11, 3, 0.75)]


def test_communities_recover_planted_groups_despite_hubs(spark):
    rng = random.Random(8)
    planted_edges = {
        (member, member // 100 * 100 + rng.randrange(30))
        for member in range(600)
        for _ in range(8)
    }
    hub_edges = {(member, 999) for member in range(600)} | {
        (999, item) for _, item in planted_edges
    }
    edges = make_df(
        spark, "member bigint, item bigint", planted_edges | hub_edges | {(2000, 2000)}
    )
    seeds = make_df(
        spark,
        "item bigint, item_community bigint",
        [(item, item) for item in range(0, 600, 100)],
    )

    labeled_edges = [
        edge
        for edge in rows(bipartite_communities(edges, seeds))
        if 999 not in edge[:2]
    ]
    assert len(labeled_edges) == len(planted_edges) + 1
    correct_edges = [
        edge for edge in labeled_edges if edge[2] == edge[3] == edge[0] // 100 * 100
    ]
    assert (2000, 2000, 2000, 2000) in correct_edges and len(
        correct_edges
    ) > 0.98 * len(labeled_edges)
