"""The solver avoids reshuffling its matrix, handles skewed nodes, and refines only the unconverged equations."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from carrel.lending import networks
from carrel.models import rating_bias
from carrel.operators import graphs, joins, linear
from tests.helpers import make_df, rows, track_shuffles


@pytest.fixture
def shuffled(monkeypatch):
    """Disable size-based broadcasts and record the row count of each shuffle."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    return track_shuffles(monkeypatch)


def test_reviews_are_not_reshuffled_every_iteration(scattered_spark, shuffled):
    reviews = scattered_spark.range(30_000).selectExpr(
        "string(id % 200) AS book_id",
        "string(id DIV 200) AS reviewer",
        "int(1 + id % 5) AS rating",
    )
    actual = dict(
        rows(rating_bias.bias_adjusted_ratings(reviews), "book_id", "adjusted_rating")
    )
    assert actual == pytest.approx(
        {str(book): 3 + (book % 5 - 2) * 150 / 155 for book in range(200)}, abs=2e-4
    )
    assert 0 < sum(shuffled) <= 5 * 30_000


def test_book_edges_are_not_reshuffled_every_iteration(scattered_spark, shuffled):
    books = scattered_spark.range(150).toDF("book_id")
    students = scattered_spark.range(150 * 150).toDF("student_id")
    loans = students.selectExpr(
        "student_id",
        "posexplode(array(student_id % 150, student_id DIV 150)) AS (turn, book_id)",
    ).selectExpr(
        "student_id",
        "book_id",
        "2 * student_id + turn AS loan_id",
        "DATE '2023-01-01' AS borrowed_on",
    )
    ranks = rows(networks.read_next_rank(loans, students, books))
    assert sorted(ranks) == [(book, pytest.approx(1 / 150), 149) for book in range(150)]
    edge_count, loan_count = 150 * 149, 2 * 150 * 150
    assert 0 < sum(edge_count <= count < loan_count for count in shuffled) <= 5


def test_high_degree_node_is_spread_across_partitions(scattered_spark):
    edges = scattered_spark.range(8000).selectExpr(
        "IF(id < 6000, 0, id) AS source", "id AS target", "1e-4 AS weight"
    )
    matrix = linear._partition_factor(*linear._materialize_factor(edges), partitions=4)
    partition_sizes = [
        size for _, size in rows(matrix.entries.groupBy(spark_partition_id()).count())
    ]
    product = rows(
        linear._multiply(
            matrix, make_df(scattered_spark, "node bigint, amount double", [(0, 2.0)])
        )
    )
    matrix.entries.unpersist()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 4000
    assert sorted(product) == [(target, 2e-4) for target in range(6000)]


def test_only_unconverged_equations_are_refined(spark, monkeypatch):
    vector_sizes = []
    multiply = linear._multiply
    size = 30_000
    monkeypatch.setattr(
        linear,
        "_multiply",
        lambda matrix, vector: vector_sizes.append(vector.count())
        or multiply(matrix, vector),
    )
    equations = spark.range(size).selectExpr(
        "id AS node", "1 AS constant", "1e-3 AS tolerance"
    )
    edges = spark.range(size).selectExpr(
        "id AS source", "id ^ 1 AS target", "IF(id < 2, 9e-1, 1e-4) AS weight"
    )
    solution = dict(rows(linear.solve(equations, [edges], steps=1)))
    residuals = [
        1 + (0.9 if node < 2 else 1e-4) * solution[node ^ 1] - solution[node]
        for node in range(size)
    ]
    assert max(map(abs, residuals)) <= 1e-3
    assert vector_sizes == [size, 2]


def test_closed_cycles_do_not_add_full_passes_over_edges(spark, monkeypatch):
    vector_sizes = []
    multiply = linear._multiply
    base_node_count = 12_000
    monkeypatch.setattr(
        linear,
        "_multiply",
        lambda matrix, vector: vector_sizes.append(vector.count())
        or multiply(matrix, vector),
    )
    rng = np.random.default_rng(9)
    edges = [
        (node, int(target))
        for node in range(base_node_count)
        for target in rng.integers(base_node_count, size=6)
    ]
    edges += [
        edge
        for node in range(1, base_node_count, 20)
        for edge in ((0, node), (node, 0))
    ]
    node_count = base_node_count
    for length in (2, 3, 5):
        edges += [
            (length, node_count),
            *((node_count + i, node_count + (i + 1) % length) for i in range(length)),
        ]
        node_count += length
    sources, targets = np.array(edges).T
    expected = np.ones(node_count)
    for _ in range(200):
        expected = 1 + 0.85 * np.bincount(
            targets, (expected / np.bincount(sources))[sources]
        )

    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, 1) for edge in edges],
    )
    scores = dict(
        rows(graphs.page_rank(spark.range(node_count).toDF("node"), edges_df))
    )
    assert [scores[node] for node in range(node_count)] == pytest.approx(
        expected / expected.sum(), rel=1e-3
    )
    assert sum(vector_sizes) / node_count < 13
