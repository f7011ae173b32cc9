"""Tests for search, title matching and loading, using a catalog small enough to verify by hand."""

import json

import pytest

from carrel.catalog import search, titles
from carrel.plans import catalog_loads
from carrel.sources.schemas import COLUMNS
from carrel.sources.store import TableStore
from tests.helpers import add_parquet_file, make_df, rows, write_tables

BOOKS = [
    (1, "Zebra Data", "Ng"),
    (2, "applied data", None),
    (3, "APPLIED DATA", "Roy"),
    (4, "C++: A Tour", "Datta"),
    (5, "Émile", "Roy"),
    (6, "a\\b", "Ng"),
]
VALID_PAYLOAD = {"title": " Tides ", "author": "Ng", "image_url": "u"}


@pytest.fixture
def books(spark):
    return make_df(spark, "books", BOOKS)


@pytest.mark.parametrize(
    ("term", "found"),
    [
        (" ", [6, 2, 3, 4, 1, 5]),
        ("\tDAT\t", [2, 3, 4, 1]),
        ("d_ta", [2, 3, 1]),
        ("c%tour", [4]),
        ("\\", [6]),
        ("Émile", []),
    ],
)
def test_search_finds_books_in_title_order(books, term, found):
    assert rows(search.search_books(books, term), "position", "book_id") == list(
        enumerate(found, 1)
    )


def test_resolve_titles_uses_first_matching_tier(spark, books):
    cases = {
        (" 007 ", "Zebra Data"): ("007", titles.GIVEN_ID),
        (" ", "Applied Data"): ("2", titles.EXACT),
        (None, "data"): ("2", titles.PARTIAL),
        (None, "d-a-t-a"): ("1", titles.NORMALIZED),
        (None, "c a tour"): ("4", titles.NORMALIZED),
        (None, "émile"): ("5", titles.NORMALIZED),
        (None, "!!!"): (None, None),
        (None, ""): (None, None),
    }
    requests = make_df(
        spark,
        "id int, book_id string, title string",
        [(key, *inputs) for key, inputs in enumerate(cases)],
    )
    assert rows(
        titles.resolve_titles(requests, books).orderBy("id"), "book_id", "match_tier"
    ) == list(cases.values())


def test_unknown_books_get_a_placeholder_title(spark, books):
    ids = make_df(spark, "book_id string", [("004",), ("99",), ("abc",)])
    with_titles = titles.attach_titles(ids, books).orderBy("book_id")
    assert rows(with_titles, "title") == [("C++: A Tour",), ("Book 99",), ("Book abc",)]


def test_bulk_load_skips_incomplete_books_and_rejects_payload_on_type_error(
    spark, tmp_path
):
    payloads = [
        (1, "bulk", json.dumps([VALID_PAYLOAD | {"author": " "}, VALID_PAYLOAD])),
        (
            2,
            "bulk",
            json.dumps([VALID_PAYLOAD, VALID_PAYLOAD | {"publication_year": 2015}]),
        ),
    ]
    load_results = catalog_loads.bulk_load_books(
        spark,
        write_tables(tmp_path / "in", book_payloads=payloads),
        str(tmp_path / "out"),
    )
    store = TableStore(spark, str(tmp_path / "out"))
    assert sorted(rows(load_results)) == [(1, None, 2, 1), (2, "bad type", 2, 0)]
    assert rows(store.read("bulk_books")) == [(1, 2, "Tides", None, "Ng", "u")]
    assert sorted(
        rows(store.read("refused_bulk_books"), "payload_id", "position", "error")
    ) == [
        (1, 1, "title, author, and image_url are required"),
        (2, None, "bad type"),
    ]


def test_deleted_book_id_is_not_reused(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(
        tmp_path / "in",
        books=[(5, "Old", None, "Law", 1999)],
        book_payloads=[(1, "strict", json.dumps(VALID_PAYLOAD))],
    )
    assert rows(
        catalog_loads.load_catalog(spark, input_dir, output_dir), "book_id"
    ) == [(6,)]

    store = TableStore(spark, output_dir)
    store.commit(replace={"books": store.read("books").filter("book_id != 6")})
    add_parquet_file(input_dir, "book_payloads", [(2, "lenient", '{"title": "New"}')])
    catalog_loads.load_catalog(spark, input_dir, output_dir)
    catalog = rows(
        TableStore(spark, output_dir).read("books"),
        "book_id",
        "title",
        "publication_year",
        "category",
    )
    assert sorted(catalog) == [(5, "Old", "1999", "Law"), (7, "New", None, None)]


def test_migration_merges_schemas_and_is_idempotent(spark, tmp_path):
    for column, book in {"shelf": (1, "Old", ""), "author": (2, "New", "Ng")}.items():
        source_df = make_df(
            spark, f"book_id bigint, title string, {column} string", [book]
        )
        source_df.write.parquet(f"{tmp_path}/catalog.parquet/with-{column}")
    for _ in range(2):
        catalog = catalog_loads.migrate_catalog(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert catalog.columns == [*COLUMNS["catalog"], "shelf"]
        assert sorted(rows(catalog)) == [
            (1, "Old", None, None, None, ""),
            (2, "New", None, "Ng", None, None),
        ]
        assert TableStore(spark, str(tmp_path / "out")).version == 1


def test_migration_creates_empty_catalog_or_adds_missing_columns(spark, tmp_path):
    created = catalog_loads.migrate_catalog(spark, str(tmp_path))
    assert created.dtypes == list(COLUMNS["catalog"].items()) and rows(created) == []

    TableStore(spark, str(tmp_path)).commit(
        replace={"books": make_df(spark, "book_id bigint, title string", [(1, "Old")])}
    )
    assert rows(catalog_loads.migrate_catalog(spark, str(tmp_path), str(tmp_path))) == [
        (1, "Old", None, None, None)
    ]
