"""Tests that nearest-neighbour search meets its recall target, returns exact scores and breaks ties by smaller id."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from carrel.llm import neighbours
from carrel.llm.neighbours import (
    build_index,
    calibrate,
    find_nearest_neighbours,
    search,
)
from tests.helpers import rows


def make_embeddings(spark, pairs):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def test_recall_on_clusters_with_unequal_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 200)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 12)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    queries = embeddings.filter("vec_id % 10 = 0")
    index = build_index(embeddings, branching=4, sample_values=12_000)
    calibration = calibrate(index, queries, 10, 0.95, sample_size=150)
    actual = sorted(rows(search(index, queries, 10, calibration.leaf_visits)))

    assert (
        index.leaf_sizes.sum() == 3000
        and calibration.leaf_visits < np.count_nonzero(index.leaf_sizes) / 3
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 10) for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[2] for row in actual[:10]] == list(range(3, 33, 3))

    scores = np.round(vectors @ vectors.T, 9)
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query, neighbour)
        for query in range(0, 3000, 10)
        for neighbour in np.argsort(-scores[query], kind="stable")[:10]
    }
    assert calibration.recall >= 0.95 and len(
        exact & {(row[0], row[2]) for row in actual}
    ) >= 0.9 * len(exact)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (3, [3.0, 0.0]),
        (3, [4.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = make_embeddings(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows]
    ).withColumns({"leaf": lit("x"), "score": lit(0)})
    result = find_nearest_neighbours(embeddings.filter("vec_id != 3"), embeddings, 20)
    assert sorted(rows(result)) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -3.0),
    ]


@pytest.mark.parametrize("indexed", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, indexed):
    assert (
        rows(
            find_nearest_neighbours(
                make_embeddings(spark, [(1, [1.0])]), make_embeddings(spark, indexed), 5
            )
        )
        == []
    )
