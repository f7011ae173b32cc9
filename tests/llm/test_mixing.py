"""Tests that source mixing meets its targets, samples documents without bias and is independent of partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from carrel.llm import mixing
from carrel.llm.jobs import assign_round_robin_weights
from carrel.llm.mixing import mix_sources, plan_mix
from tests.helpers import to_multiset, make_df, collect_dicts, rows
from tests.llm.corpora import make_documents


def weights(spark, weight_by_source):
    return make_df(spark, "source string, weight double", weight_by_source.items())


def make_sized_docs(sources_and_sizes):
    return [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sources_and_sizes)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_documents(
        spark, make_sized_docs([("a", 10), ("b", 100), ("c", 890), ("d", 0)])
    )
    plan = plan_mix(docs, weights(spark, {"a": 1, "b": 1, "c": 1, "d": 1}))
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "d": 0}
    )


def test_deep_tree_meets_targets_within_half_a_document_without_size_bias(
    spark, scattered_spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    rng = random.Random(0)
    docs = make_sized_docs(
        (rng.choice(["hot", "hot", "hot", "b", None]), rng.choice([2, 40]))
        for _ in range(5000)
    )
    weight_by_source = {"hot": 1, "b": 2, None: 1.5}
    plan = collect_dicts(
        plan_mix(make_documents(spark, docs), weights(spark, weight_by_source))
    )
    for source in weight_by_source:
        source_rows = [row for row in plan if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert (
            abs(
                sum(row["copies"] * row["size"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 20
        )
        assert {row["copies"] for row in source_rows} == {int(rate), int(rate) + 1}
        small_doc_copies = [row["copies"] for row in source_rows if row["size"] == 2]
        assert sum(small_doc_copies) / len(small_doc_copies) == pytest.approx(
            rate, abs=0.07
        )

    session = scattered_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    repartitioned_plan = plan_mix(
        make_documents(session, docs[::-1], 7), weights(session, weight_by_source)
    )
    assert to_multiset(rows(repartitioned_plan)) == to_multiset(
        row.values() for row in plan
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, "x"),
        (2, None, None, "x"),
        (3, "", None, "x"),
    ]
    docs = make_documents(
        spark, [*docs, (4, "w " * 200_000, None, "unweighted")]
    ).withColumn("size", lit("mine"))
    weights_df = weights(spark, {"x": 1, "absent": 5})
    expected = [
        (1, 2, 3),
        (1, 2, 3),
        (None, 1, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_000, 0),
    ]
    assert to_multiset(
        rows(plan_mix(docs, weights_df), "doc_id", "size", "copies")
    ) == to_multiset(expected)
    mixed = rows(mix_sources(docs, weights_df), "doc_id", "size", "copy")
    assert Counter(mixed) == Counter(
        (doc_id, "mine", copy) for doc_id in (1, 1, None) for copy in (1, 2, 3)
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark,
        make_sized_docs((source, 1) for source in [None, "é", "b", "B", "a", "a"]),
    )
    assert dict(rows(assign_round_robin_weights(docs))) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert rows(mix_sources(docs, assign_round_robin_weights(docs))) == []
