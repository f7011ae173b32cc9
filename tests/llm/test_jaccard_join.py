"""Tests that the Jaccard similarity join and near-duplicate groups match a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from carrel.llm import jaccard_join
from carrel.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from tests.helpers import to_multiset, rows
from tests.llm.corpora import make_documents, random_passage, random_words


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_pairs(sets_by_id, threshold):
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        sorted(sets_by_id.items()), 2
    ):
        if left_set and len(left_set & right_set) >= Fraction(str(threshold)) * len(
            left_set | right_set
        ):
            yield left_id, right_id, len(left_set & right_set) / len(
                left_set | right_set
            )


def make_near_duplicates(seed):
    """Generate shuffled clusters of texts of varying length, each variant up to three word edits from an earlier one."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 9, 12, 25, 40, 40, 90, 300):
        cluster = [random_words(length, rng.random())]
        for _ in range(rng.randint(4, 30)):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                position = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant[position : position + rng.randint(0, 1)] = random_words(
                    rng.randint(0, 1), rng.random()
                )
            cluster.append(variant)
        texts += [" ".join(variant) for variant in cluster]
    return rng.sample(texts, len(texts))


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)


@pytest.mark.parametrize(("length", "threshold"), [(4, 0.85), (2, 0.5)])
def test_finds_each_similar_class_pair_exactly_once(
    spark, tiny_blocks, length, threshold
):
    texts = make_near_duplicates(length)
    shingle_sets = [shingles(text, length) for text in texts]
    members = [
        (doc_id, len(doc_set), shingle_sets.index(doc_set) if doc_set else doc_id)
        for doc_id, doc_set in enumerate(shingle_sets)
    ]
    result = similarity_join(make_documents(spark, texts), length, threshold)
    assert to_multiset(rows(result.members)) == to_multiset(members)
    expected = to_multiset(
        brute_force_pairs(
            {class_id: shingle_sets[class_id] for _, _, class_id in members}, threshold
        )
    )
    assert len(expected) > 50 and to_multiset(rows(result.pairs)) == expected


def test_groups_are_connected_components(scattered_spark, tiny_blocks, join_strategy):
    texts = make_near_duplicates(7)
    component_ids = list(range(len(texts)))
    for left_id, right_id, _ in brute_force_pairs(
        dict(enumerate(shingles(text, 5) for text in texts)), 0.8
    ):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [low if label == high else label for label in component_ids]
    groups_df = find_near_duplicate_groups(make_documents(scattered_spark, texts))
    assert sorted(rows(groups_df, "doc_id", "component_id")) == list(
        enumerate(component_ids)
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    long_doc_words = random_words(150_000, 1)
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
        (None, " ".join(words)),
    ]
    docs += [
        (4, None),
        (5, None),
        (6, " "),
        (7, "É a"),
        (8, "é a"),
        (9, "É\tA"),
        (9, "É\tA"),
    ]
    docs += [(10, " ".join(long_doc_words)), (11, " ".join(long_doc_words[50:]))]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, docs).withColumn("component_id", lit("x")), 4, 0.85
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (None, None),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 7),
        (9, 7),
        (10, 10),
        (11, 10),
    ]
    assert to_multiset(rows(groups_df)) == to_multiset(
        (doc_id, len(shingles(text, 4)), component_id)
        for (doc_id, text), (_, component_id) in zip(docs, expected)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_passage(80, 1)
    docs_df = make_documents(
        spark,
        [(3, text), (3, text), (4, f"{text} x"), (None, text), (5, None), (6, None)],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumn("n_shingles", lit("mine"))
    )
    assert to_multiset(rows(deduplicated_df, "doc_id", "n_shingles")) == to_multiset(
        (doc_id, "mine") for doc_id in (3, None, 5, 6)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    tile_row_counts = []
    original_per_tile = jaccard_join._per_tile
    monkeypatch.setattr(
        jaccard_join,
        "_per_tile",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_per_tile(tiles_df, *args),
    )
    base_words = random_words(150, 1)
    texts = [
        " ".join(base_words),
        *(
            " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
            for n in range(900)
        ),
    ]
    assert set(
        rows(find_near_duplicate_groups(make_documents(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(tile_row_counts) < 4 * len(texts)


def test_empty_input(spark):
    assert rows(find_near_duplicate_groups(make_documents(spark, []))) == []
