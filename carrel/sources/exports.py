"""Export tables as JSON Lines files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carrel.sources.store import TableStore


def export_json(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None
) -> TableStore:
    """Write each table to a directory of JSON Lines files, including null fields and replacing any previous export.

    Sort order is preserved within each file and across files in file name order. The returned store
    provides the output paths and reads the tables back with their original schemas.
    """
    store = TableStore(spark, root, file_format="json")
    store.commit(replace=tables)
    return store
