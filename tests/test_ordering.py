"""Row numbers, running sums and row expansions match single-machine results regardless of partitioning."""

import random
from itertools import accumulate, groupby
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from carrel.operators import joins, ordering
from carrel.operators.inequality import explode_ranges_above, explode_value_ranges
from carrel.operators.quantiles import exact_percentiles
from carrel.operators.tables import append_with_ids, evolve_schema
from tests.helpers import to_multiset, make_df, rows


@pytest.fixture(scope="module")
def events():
    """Return skewed (group, id, value) rows with one hot group key and one null group key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 7 + ["a", "z", None]),
            key,
            rng.choice([None, *range(-5, 50)]),
        )
        for key in range(400)
    ]


def group_events(events):
    ordered = sorted(events, key=lambda event: (str(event[0]), event[1]))
    return [list(group) for _, group in groupby(ordered, key=lambda event: event[0])]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=30, max_size=200, unique=True),
    st.integers(1, 9),
)
def test_row_numbers_are_dense_and_ordered(scattered_spark, keys, partitions):
    df = make_df(scattered_spark, "key bigint", [(key,) for key in keys]).repartition(
        partitions
    )
    numbered_df = ordering.with_row_numbers(df, ["key"], "number", start=2**40)
    assert rows(numbered_df, "number", "key") == list(enumerate(sorted(keys), 2**40))


def test_running_sums_carry_across_partitions(scattered_spark, events):
    df = make_df(scattered_spark, "name string, id int, value int", events)
    expected = [
        (event[1], total)
        for group in group_events(events)
        for event, total in zip(group, accumulate(value or 0 for _, _, value in group))
    ]
    summed_df = ordering.with_running_sums(
        df, ["name"], ["id"], total=col("value")
    ).fillna(0)
    assert to_multiset(rows(summed_df, "id", "total")) == to_multiset(expected)


def test_previous_row_is_found_across_partitions(scattered_spark, events):
    df = make_df(scattered_spark, "name string, id int, value int", events)
    expected = [
        (event[1], *previous[1:])
        for group in group_events(events)
        for event, previous in zip(group, [(None,) * 3, *group])
    ]
    result_df = ordering.with_previous_row(df, ["name"], ["id"], "value").selectExpr(
        "id AS own", "previous.*"
    )
    assert to_multiset(rows(result_df)) == to_multiset(expected)


def test_skewed_group_is_split_across_tasks(scattered_spark):
    df = scattered_spark.range(4000).withColumn(
        "name", expr("IF(id < 3900, 'hot', string(id))")
    )
    summed_df = ordering.with_running_sums(df, ["name"], ["id"], total=lit(1))
    partition_sizes = rows(
        summed_df.groupBy(spark_partition_id()).agg(count("total").alias("rows")),
        "rows",
    )
    assert max(partition_sizes) < (3200,)


def test_percentiles_are_exact(scattered_spark, events):
    keyed_events = [event for event in events if event[0]]
    df = make_df(scattered_spark, "name string, id int, value int", keyed_events)
    expected = []
    for group in group_events(keyed_events):
        values = sorted(value for _, _, value in group if value is not None)
        expected.append(
            (
                group[0][0],
                *(
                    values[ceil(len(values) * percent / 100) - 1]
                    for percent in (1, 50, 100)
                ),
            )
        )
    result_df = exact_percentiles(
        df, ["name"], "value", {"low": 1, "median": 50, "high": 100}
    )
    assert to_multiset(rows(result_df)) == to_multiset(expected)


def test_fan_out_numbers_every_copy_once(spark):
    counts = {
        1: 0,
        2: 1,
        3: joins.FAN_OUT_BLOCK_SIZE,
        4: 2 * joins.FAN_OUT_BLOCK_SIZE + 1,
        5: None,
    }
    copies_df = joins.fan_out(
        make_df(spark, "id int, n int", counts.items()), "id", col("n"), "copy"
    )
    assert sorted(rows(copies_df, "id", "copy")) == [
        (key, copy + 1) for key, n in counts.items() for copy in range(n or 0)
    ]


def test_range_join_matches_once_iff_value_exceeds_bound(spark):
    numbers = [*range(20), 2**31, 2**62, 2**63 - 2, 2**63 - 1]
    df = make_df(spark, "n bigint", [(n,) for n in numbers])
    values_df = df.select(col("n").alias("value"), explode_value_ranges("n"))
    bounds_df = df.select(col("n").alias("bound"), explode_ranges_above("n"))
    matches = rows(values_df.join(bounds_df, "span"), "value", "bound")
    assert sorted(matches) == [
        (value, bound) for value in numbers for bound in numbers if value > bound
    ]


def test_overloaded_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOOM_FILTER_WORDS", 100)
    keys_df = spark.range(0, 10_000, 10)
    candidates = rows(
        joins.bloom_prefilter(spark.range(10_000), keys_df.union(keys_df), "id")
    )
    assert (
        set(rows(keys_df)) < set(candidates)
        and len(set(candidates)) == len(candidates) < 2_500
    )


def test_lookup_allows_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000).selectExpr("id", "IF(id % 50 = 0, id, 0) AS key")
    joined_df = joins.lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("stored", "high_water", "first"),
    [([], None, 1), ([(7, "x")], None, 8), ([(7, "x")], 20, 21)],
)
def test_appended_rows_continue_id_sequence(spark, stored, high_water, first):
    existing_df = make_df(spark, "id bigint, name string", stored)
    new_df = make_df(spark, "name string, turn int", [("b", 2), ("a", 1)])
    change = append_with_ids(existing_df, new_df, "id", ["turn"], high_water)
    assert sorted(rows(change.table)) == [*stored, (first, "a"), (first + 1, "b")]


def test_schema_evolution_adds_only_missing_columns(spark):
    target_schema = {"id": "bigint", "author": "string"}
    evolved_df = evolve_schema(
        make_df(spark, "shelf string, id bigint", [("", 1)]), target_schema
    )
    assert evolved_df.dtypes == [
        ("id", "bigint"),
        ("author", "string"),
        ("shelf", "string"),
    ]
    assert (
        rows(evolve_schema(evolved_df, target_schema))
        == rows(evolved_df)
        == [(1, None, "")]
    )
