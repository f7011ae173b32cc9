"""Jobs that ingest submitted books into the catalog and migrate its schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carrel.catalog import payloads
from carrel.files import HadoopDirectory
from carrel.operators.tables import append_with_ids, evolve_schema
from carrel.scratch import materialize
from carrel.sources.schemas import COLUMNS
from carrel.sources.store import TableStore
from carrel.sources.tables import (
    empty_table,
    last_given_id,
    high_water_mark_key,
    open_store,
    scan_table,
)

# Each store has one books table, read by all searches and reports. Loads convert it to the catalog schema.
BOOKS = "books"
CATALOG = "catalog"
ADDED_BOOKS = "added_books"
REJECTED_BOOKS = "refused_books"


def to_catalog_schema(books: DataFrame) -> DataFrame:
    """Convert books to the catalog schema, which stores the publication year as the raw submitted string."""
    return evolve_schema(
        books.withColumn("publication_year", expr("string(publication_year)")),
        COLUMNS[CATALOG],
    )


def add_to_catalog(store: TableStore, payloads_df: DataFrame) -> None:
    """Validate unprocessed payloads and commit the accepted and rejected books atomically."""
    pending_df = store.unseen(payloads_df, "payload_id", ADDED_BOOKS, REJECTED_BOOKS)
    items = materialize(payloads.validate_items(payloads.validate_payloads(pending_df)))
    catalog_df = to_catalog_schema(store.read(BOOKS))
    accepted_df = payloads.get_accepted_books(items)
    last_id = last_given_id(store, BOOKS)
    updated_catalog_df, inserted_df = append_with_ids(
        catalog_df, accepted_df, "book_id", ["payload_id", "position"], last_id
    )
    audit_tables = {
        ADDED_BOOKS: inserted_df.select("payload_id", "position", *COLUMNS[CATALOG]),
        REJECTED_BOOKS: payloads.get_rejected_books(items),
    }
    high_water_marks = {high_water_mark_key(BOOKS): last_id + inserted_df.count()}
    if store.holds(BOOKS) and store.read(BOOKS).dtypes == catalog_df.dtypes:
        store.commit(
            append={BOOKS: inserted_df.select(*COLUMNS[CATALOG]), **audit_tables},
            marks=high_water_marks,
        )
    else:
        store.commit(
            replace={BOOKS: updated_catalog_df},
            append=audit_tables,
            marks=high_water_marks,
        )


def load_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid books from all three routes into the catalog with new IDs, and return them with their source payload."""
    store = open_store(spark, data_dir, output_dir, BOOKS)
    add_to_catalog(store, scan_table(spark, data_dir, "book_payloads"))
    return store.read(ADDED_BOOKS)


def _stage_route(
    spark: SparkSession, output_dir: str | None, route: str, items: DataFrame
) -> None:
    """Write one route's accepted and rejected books to staging tables, without IDs, for review before a load."""
    staging_tables = {
        f"{route}_books": payloads.get_accepted_books(items),
        f"refused_{route}_books": payloads.get_rejected_books(items),
    }
    TableStore(spark, output_dir).commit(replace=staging_tables)


def _ingest_single_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    route: str,
    judge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    items = materialize(judge(scan_table(spark, data_dir, "book_payloads")))
    _stage_route(spark, output_dir, route, items)
    return items.select("payload_id", "error", *payloads.BOOK_FIELDS)


def ingest_books_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and stage books sent to the strict route, which requires a title, an author and a cover."""
    return _ingest_single_books(
        spark, data_dir, output_dir, "strict", payloads.ingest_books_strict
    )


def ingest_books_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and stage books sent through the web form, which requires only a title."""
    return _ingest_single_books(
        spark, data_dir, output_dir, "lenient", payloads.ingest_books_lenient
    )


def bulk_load_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and stage bulk payloads, and return the number of complete books accepted from each."""
    bulk_payloads_df = materialize(
        payloads.validate_payloads(
            scan_table(spark, data_dir, "book_payloads").filter("route = 'bulk'")
        )
    )
    _stage_route(spark, output_dir, "bulk", payloads.validate_items(bulk_payloads_df))
    return payloads.summarize_payloads(bulk_payloads_df)


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON structure of every submitted item to show what clients actually send."""
    return payloads.parse_payloads(scan_table(spark, data_dir, "book_payloads"))


def migrate_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensure the output directory has a catalog with all current columns. Idempotent, so safe to run at startup.

    An existing catalog only gains its missing columns. Otherwise the catalog is built from the files under
    the input's ``catalog.parquet``, merging their schemas, or is created empty if there are none.
    """
    store = TableStore(spark, output_dir)
    if store.holds(BOOKS):
        catalog_df = store.read(BOOKS)
    elif HadoopDirectory(spark, data_dir).exists(f"{CATALOG}.parquet"):
        catalog_df = spark.read.parquet(
            f"{data_dir}/{CATALOG}.parquet", mergeSchema=True, recursiveFileLookup=True
        )
    else:
        catalog_df = empty_table(spark, CATALOG)
    if not store.holds(BOOKS) or set(COLUMNS[CATALOG]) - set(catalog_df.columns):
        store.commit(replace={BOOKS: evolve_schema(catalog_df, COLUMNS[CATALOG])})
    return store.read(BOOKS)
