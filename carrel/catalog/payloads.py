"""Parsing and validation of book submissions: JSON payloads sent to the ``strict``, ``lenient`` or ``bulk`` route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    isnull,
    lit,
    map_keys,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from carrel.functions.json_values import (
    as_text,
    is_empty,
    is_mistyped_text,
    json_type,
    try_cast_variant,
)
from carrel.functions.text import strip_to_null
from carrel.operators.documents import with_parsed_json
from carrel.operators.tables import deduplicate_feed

BOOK_FIELDS = ("title", "publication_year", "author", "image_url")

# Error messages returned to the client.
BAD_TYPE = "bad type"
NOT_A_LIST = "Expected a JSON list of book objects"
TITLE_MISSING = "Title is required"
FIELDS_MISSING = "title, author, and image_url are required"
UNKNOWN_ROUTE = "unknown route"

_BOOK_SCHEMA = "struct<" + ", ".join(f"{field}: variant" for field in BOOK_FIELDS) + ">"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each non-empty JSON array body into one row per item. Any other body yields one row at position 0.

    Each row has the JSON type and, for an object, its keys and the raw values of its string-typed book fields.
    """
    item = col("item")
    return (
        with_parsed_json(
            deduplicate_feed(payloads, "payload_id", "body"), "payload_id", "body"
        )
        .withColumn("items", try_cast_variant(col("document"), "array<variant>"))
        .selectExpr(
            "payload_id",
            "IF(size(items) > 0, NULL, document) AS whole",
            "posexplode_outer(items)",
        )
        .selectExpr(
            "payload_id",
            "coalesce(pos + 1, 0) AS position",
            "coalesce(col, whole) AS item",
        )
        .select(
            "payload_id",
            "position",
            coalesce(json_type(item), lit("malformed")).alias("json_type"),
            sort_array(map_keys(try_cast_variant(item, "map<string, variant>"))).alias(
                "members"
            ),
            *(
                as_text(try_variant_get(item, f"$.{field}", "variant")).alias(field)
                for field in ("title", "author", "image_url", "publication_year")
            ),
        )
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload, with its cleaned ``items`` and any ``error`` that rejects the whole payload.

    A missing, malformed or empty body is treated as one book with no fields, or as an empty list on the
    bulk route. Fields are stripped, and set to null if blank or empty. An item that is not an object, or
    has a non-empty, non-string field value, fails the whole payload with ``bad type``.
    """

    def has_type_error(item: Column) -> Column:
        return isnull(item) | exists(
            array(*(item[field] for field in BOOK_FIELDS)), is_mistyped_text
        )

    def clean_item(item: Column) -> Column:
        return struct(
            *(strip_to_null(as_text(item[field])).alias(field) for field in BOOK_FIELDS)
        )

    document = col("document")
    is_bulk = expr("route = 'bulk'")
    empty_document = expr("IF(route = 'bulk', parse_json('[]'), parse_json('{}'))")
    bulk_items = try_cast_variant(document, f"array<{_BOOK_SCHEMA}>")
    single_item = array(try_cast_variant(document, _BOOK_SCHEMA))
    error = (
        when(expr("route NOT IN ('strict', 'lenient', 'bulk')"), UNKNOWN_ROUTE)
        .when(isnull("items"), NOT_A_LIST)
        .when(exists("items", has_type_error), BAD_TYPE)
    )
    return (
        with_parsed_json(
            deduplicate_feed(payloads, "payload_id", "route", "body"),
            "payload_id",
            "body",
        )
        .withColumn(
            "document", when(is_empty(document), empty_document).otherwise(document)
        )
        .withColumn("items", when(is_bulk, bulk_items).otherwise(single_item))
        .select(
            "payload_id",
            "route",
            "body",
            error.alias("error"),
            transform("items", clean_item).alias("items"),
        )
    )


def validate_items(validated_payloads: DataFrame) -> DataFrame:
    """Return one row per submitted book, with its 1-based ``position`` and either its fields or an ``error``.

    A payload-level error yields one row with a null position. Title is always required; author and cover are
    required except on the lenient route. ``body`` is retained only when the whole payload is rejected.
    """
    missing_field_error = f"""CASE
        WHEN route = 'lenient' THEN IF(item.title IS NULL, '{TITLE_MISSING}', NULL)
        WHEN NOT {_is_complete("item")} THEN '{FIELDS_MISSING}' END"""
    return (
        validated_payloads.selectExpr(
            "payload_id",
            "route",
            "error",
            "IF(route = 'bulk' AND error IS NULL, NULL, body) AS body",
            "IF(error IS NULL, items, NULL) AS items",
        )
        .selectExpr(
            "payload_id",
            "route",
            "error",
            "body",
            "posexplode_outer(items) AS (index, item)",
        )
        .filter("index IS NOT NULL OR error IS NOT NULL")
        .withColumn("error", expr(f"coalesce(error, {missing_field_error})"))
        .selectExpr(
            "payload_id",
            "index + 1 AS position",
            "route",
            "error",
            *(
                f"IF(error IS NULL, item.{field}, NULL) AS {field}"
                for field in BOOK_FIELDS
            ),
            "IF(error IS NULL, NULL, body) AS body",
        )
    )


def _is_complete(item: str) -> str:
    return f"({item}.title IS NOT NULL AND {item}.author IS NOT NULL AND {item}.image_url IS NOT NULL)"


def ingest_books_strict(payloads: DataFrame) -> DataFrame:
    """Validate single-book payloads on the strict route, which requires a title, an author and a cover."""
    return validate_items(validate_payloads(payloads.filter("route = 'strict'")))


def ingest_books_lenient(payloads: DataFrame) -> DataFrame:
    """Validate single-book payloads on the lenient route, which requires only a title."""
    return validate_items(validate_payloads(payloads.filter("route = 'lenient'")))


def summarize_payloads(validated_payloads: DataFrame) -> DataFrame:
    """Return each payload's error, its number of ``items`` and how many of them are ``inserted``."""
    return validated_payloads.selectExpr(
        "payload_id",
        "error",
        "bigint(coalesce(array_size(items), 0)) AS items",
        f"bigint(IF(error IS NULL, size(filter(items, item -> {_is_complete('item')})), 0)) AS inserted",
    )


def get_accepted_books(items: DataFrame) -> DataFrame:
    """Return the items that passed validation and should be inserted."""
    return items.filter("error IS NULL").select("payload_id", "position", *BOOK_FIELDS)


def get_rejected_books(items: DataFrame) -> DataFrame:
    """Return the items and payloads that failed validation, with the error."""
    return items.filter("error IS NOT NULL").select(
        "payload_id", "position", "route", "error", "body"
    )
