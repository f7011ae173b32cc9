"""Readers for an input directory containing one Parquet file or directory, ``<name>.parquet``, per table.

A batch job can also use an earlier job's output directory as its input. Tables missing from it fall back
to the input it was last written from. Multiple directories can be given as a comma-separated list; each
table is read from the first directory that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrel.files import HadoopDirectory
from carrel.operators.tables import deduplicate_feed, get_max_id
from carrel.sources.schemas import COLUMNS, LENDING_TABLES, get_schema_ddl, key_of
from carrel.sources.store import TableStore

_INPUT_FOLDERS_KEY = "input folders"


def scan_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with its declared column types. Raises if the table does not exist.

    If no schema is declared or provided, it is inferred from the files. Values that a job stored in a
    wider type, such as a year submitted as free text, become null if they cannot be cast.
    """
    df = scan_with_stored_schema(spark, data_dir, name, schema)
    declared_types = {} if schema else COLUMNS.get(name, {})
    cast_columns = [
        column
        for column, dtype in df.dtypes
        if declared_types.get(column, dtype) != dtype
    ]
    return (
        df.withColumns(
            {
                column: col(column).try_cast(declared_types[column])
                for column in cast_columns
            }
        )
        if cast_columns
        else df
    )


def scan_with_stored_schema(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table like ``scan_table``, but keep the stored types of tables in an output directory."""
    source = _resolve_source(spark, data_dir, name)
    if source.holds(name):
        return source.read(name)
    schema = schema or (get_schema_ddl(name) if name in COLUMNS else None)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{source.root}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``scan_table`` would find the table."""
    return _source_has_table(_resolve_source(spark, data_dir, name), name)


def _resolve_source(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """Search the directories, then their upstream inputs, for the table. Return the first match or the last source."""
    roots = data_dir.split(",")
    for root in roots:
        source = TableStore(spark, root)
        roots += [
            upstream
            for upstream in source.marks.get(_INPUT_FOLDERS_KEY, [])
            if upstream not in roots
        ]
        if root == roots[-1] or _source_has_table(source, name):
            break
    return source


def _source_has_table(source: TableStore, name: str) -> bool:
    return source.holds(name) or HadoopDirectory(source.spark, source.root).exists(
        f"{name}.parquet"
    )


def scan_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables, keyed by name. Defaults to the five lending tables."""
    return {name: scan_table(spark, data_dir, name) for name in names or LENDING_TABLES}


def scan_lookups(
    spark: SparkSession, data_dir: str, routes: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``request_id`` and ``columns`` of the deduplicated lookup requests for the given ``routes``."""
    requests_df = scan_table(spark, data_dir, "lookup_requests").filter(
        col("route").isin(*routes)
    )
    return deduplicate_feed(requests_df, "request_id", *columns)


def open_store(
    spark: SparkSession, data_dir: str, root: str | None, *names: str
) -> TableStore:
    """Open the store at ``root``, initializing any named tables it lacks from the input directory."""
    store = TableStore(spark, root)
    store.initial = {
        name: scan_with_stored_schema(spark, data_dir, name)
        for name in names
        if not store.holds(name)
    }
    if input_dirs := [path for path in data_dir.split(",") if path != store.root]:
        store.marks[_INPUT_FOLDERS_KEY] = input_dirs
    return store


def high_water_mark_key(name: str) -> str:
    """Return the metadata key for a table's highest assigned ID, which persists even if that row is deleted."""
    return f"last id of {name}"


def last_given_id(store: TableStore, name: str) -> int:
    """Return a table's highest assigned ID. New rows are numbered after it so that IDs are never reused."""
    max_id = get_max_id(store.read(name), key_of(name))
    return max(max_id, store.marks.get(high_water_mark_key(name), max_id))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in COLUMNS[name].items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
