"""Jobs that inspect, copy and export whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carrel.lending import reports
from carrel.operators.joins import union_all
from carrel.scratch import materialize, write_scratch
from carrel.sources import exports
from carrel.sources.schemas import LENDING_TABLES, key_of
from carrel.sources.store import TableStore
from carrel.sources.tables import scan_table, scan_tables


def show_table(spark: SparkSession, data_dir: str, table: str = "loans") -> DataFrame:
    """Read a table from the input directory with its declared schema."""
    return scan_table(spark, data_dir, table)


def dump_table(spark: SparkSession, data_dir: str, table: str = "fines") -> DataFrame:
    """Return a table sorted by primary key."""
    return scan_table(spark, data_dir, table).orderBy(key_of(table))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five lending tables."""
    return reports.table_counts(scan_tables(spark, data_dir))


def reload_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the five lending tables in the output directory with the input tables, and return their row counts."""
    store = TableStore(spark, output_dir)
    store.commit(replace=scan_tables(spark, data_dir))
    return reports.table_counts(store.read_all(*LENDING_TABLES))


def export_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "books",
) -> DataFrame:
    """Export a table as JSON Lines, and read the export back."""
    export_name = f"{table}_json"
    return exports.export_json(
        spark, {export_name: scan_table(spark, data_dir, table)}, output_dir
    ).read(export_name)


def dump_lending_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five lending tables as JSON Lines sorted by primary key, and list the exported rows.

    ``position`` is a row's ordinal across its table's files and ``null_fields`` is its null count.
    Both are computed from the written files, so the result can be used to validate the dump.
    """
    sorted_tables = {
        f"{name}_json": dump_table(spark, data_dir, name) for name in LENDING_TABLES
    }
    dump = exports.export_json(spark, sorted_tables, output_dir)

    def read_row_metadata(name: str) -> DataFrame:
        df = dump.read(f"{name}_json")
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{key_of(name)} AS row_id",
            " + ".join(f"int({column} IS NULL)" for column in df.columns)
            + " AS null_fields",
            "int(split_part(_metadata.file_name, '-', 2)) AS file_number",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
        )

    row_metadata = materialize(union_all(map(read_row_metadata, LENDING_TABLES)))
    block_keys = ["table_name", "file_number", "block"]
    block_offsets = (
        row_metadata.groupBy(*block_keys)
        .agg(expr("count(*) AS lines"), expr("max(line) AS last_line"))
        .selectExpr(
            *block_keys,
            "sum(lines) OVER (PARTITION BY table_name ORDER BY file_number, block) - last_line AS shift",
        )
    )
    return row_metadata.join(
        write_scratch(block_offsets), block_keys, "left"
    ).selectExpr("table_name", "row_id", "line + shift AS position", "null_fields")
