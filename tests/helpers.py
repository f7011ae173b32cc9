"""Helpers for building test inputs and comparing results."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from carrel.plans.specifications import load_sql_spec
from carrel.sources.schemas import COLUMNS
from carrel.sources.store import TableStore

TODAY = date(2024, 2, 1)
NOON = datetime(2024, 1, 15, 12)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


class JobExample(NamedTuple):
    """Test case for a job: input tables, output columns to check, and expected rows."""

    tables: dict
    columns: str
    expected: list


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_lookup_requests(route, *requests):
    return [
        {"request_id": request_id, "route": route, **request}
        for request_id, request in enumerate(requests, 1)
    ]


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples. Missing keys and omitted trailing values become null."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a declared table name or a DDL string such as ``"id int, name string"``."""
    columns = COLUMNS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    return spark.createDataFrame(
        make_arrow_table(columns, rows),
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
    )


def add_parquet_file(input_dir, table, rows):
    """Append one Parquet file to a table in the input directory."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(COLUMNS[table], rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(input_dir, **tables):
    """Write the input tables and feeds and return their directory. Any not provided are written empty."""
    for table in COLUMNS.keys() - {"catalog"}:
        add_parquet_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect a DataFrame, or the given columns, as a list of tuples, preserving row order."""
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns) if columns else df)
    ]


def to_multiset(records):
    """Return a multiset of rows for order-insensitive comparison, rounding doubles to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in records)


def query_duckdb(input_dir, sql):
    """Run a DuckDB query over the tables in the input directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql_spec(name, input_dir, columns, actual):
    """Assert that the columns and rows match the job's SQL spec, including row order if it ends with ORDER BY."""
    sql = load_sql_spec(name)
    expected_columns, expected = query_duckdb(input_dir, sql)
    assert columns == expected_columns
    assert to_multiset(actual) == to_multiset(expected)
    if sql.splitlines()[-1].startswith("ORDER BY"):
        assert actual == expected


def submit_all(function, names):
    """Return futures of ``function(name)`` keyed by name. Small Spark jobs mostly wait, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(function, name) for name in names}


def get_selected_names(request):
    """Return the ``name`` parameter of each selected test in the requesting module that uses the requesting fixture."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    return [
        item.callspec.params["name"]
        for item in tests
        if request.fixturename in item.fixturenames
    ]


@cache
def _trigrams(text):
    normalized = re.sub("[^a-z0-9]", "", text.lower())
    return {normalized[i : i + 3] for i in range(len(normalized) - 2)}


def trigram_similarity(left, right):
    """Return the Jaccard similarity of two strings' trigram sets."""
    return len(_trigrams(left) & _trigrams(right)) / (
        len(_trigrams(left) | _trigrams(right)) or 1
    )


def physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def on_computing(patch, function):
    """Call ``function`` with every DataFrame that is checkpointed or written while the patch is active."""

    def with_callback(action):
        def wrapper(table):
            function(table)
            return action(table)

        return wrapper

    patch.setattr(DataFrame, "checkpoint", with_callback(DataFrame.checkpoint))
    patch.setattr(DataFrame, "write", property(with_callback(DataFrame.write.fget)))


def get_shuffle_row_counts(table):
    """Execute the DataFrame's plan and return the number of rows written by each shuffle."""
    execution = table.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        nodes += map(children.apply, range(children.size()))
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def track_shuffles(patch):
    """Return a list that accumulates shuffle row counts for every checkpoint or write while the patch is active."""
    counts = []
    on_computing(patch, lambda table: counts.extend(get_shuffle_row_counts(table)))
    return counts


def find_single_partition_steps(plans):
    """Return the plan nodes whose output is shuffled to a single partition, excluding global aggregates."""
    exchange_inputs = [
        node
        for plan in plans
        for node in re.findall(r"Exchange SinglePartition.*\n[ :+-]*(.*)", plan)
    ]
    return [
        node
        for node in exchange_inputs
        if not re.match(r"\w+Aggregate\(keys?=\[\]", node)
    ]


def read_stored_tables(spark, root):
    """Read every table in an output directory as a multiset of rows, keyed by table name."""
    store = TableStore(spark, str(root))
    return {name: to_multiset(rows(store.read(name))) for name in store.table_names()}
