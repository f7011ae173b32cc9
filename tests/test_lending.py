"""Tests for the demo library, whose reports can be verified by hand, and for the table load and dump jobs."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from carrel.lending import changes, charges, demo, reports
from carrel.lending.integrity import apply_defaults, broken_rules, check_foreign_keys
from carrel.plans import lending_charges, lending_loads, table_files
from carrel.sources.schemas import LENDING_TABLES
from carrel.sources.store import TableStore
from carrel.sources.tables import scan_tables
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    TODAY,
    assert_matches_sql_spec,
    to_multiset,
    make_df,
    collect_dicts,
    rows,
    write_tables,
)

CATEGORIES = ("CS", "Math", "Physics", "Biology")


@pytest.fixture(scope="module")
def demo_dir(spark, tmp_path_factory):
    books = make_df(
        spark,
        "books",
        [
            (10 * n, f"Title {n + 1}", f"Author {n}", CATEGORIES[n % 4])
            for n in range(12)
        ],
    )
    tables = {
        name: collect_dicts(table)
        for name, table in demo.generate_demo_library(books, TODAY).items()
    }
    return write_tables(tmp_path_factory.mktemp("demo"), **tables)


@pytest.fixture
def library(spark, demo_dir):
    return scan_tables(spark, demo_dir)


def assert_no_rule_violations(tables):
    assert rows(check_foreign_keys(tables)) == []
    unique_key_dfs = [table.select(table.columns[0]) for table in tables.values()]
    unique_key_dfs += [
        tables[name].select("email") for name in ("students", "librarians")
    ]
    unique_key_dfs += [tables["loans"].filter("returned_on IS NULL").select("book_id")]
    assert all(
        set(to_multiset(rows(key_df)).values()) == {1} for key_df in unique_key_dfs
    )
    assert all(
        table.filter(f"size({broken_rules(name)}) > 0").isEmpty()
        for name, table in tables.items()
    )


def test_demo_reports(library):
    desk_reports = reports.build_desk_reports(library)
    assert rows(
        desk_reports["active_loans"], "loan_id", "student", "book", "due_on"
    ) == [
        (n, f"Student {n % 10}", f"Title {n}", TODAY - timedelta(17 - n))
        for n in (1, 3, 5, 7, 9, 11)
    ]
    assert rows(desk_reports["books_per_category"]) == [
        (category, 3) for category in sorted(CATEGORIES)
    ]
    assert rows(desk_reports["frequent_borrowers"]) == [
        (1, "Student 1", 2),
        (2, "Student 2", 2),
    ]
    assert [
        key for (key,) in rows(desk_reports["librarian_productivity"], "librarian_id")
    ] == [1, 2, 10, 3, 4, 5, 6, 7, 8, 9]
    unpaid_totals = dict(
        rows(desk_reports["unpaid_fines_per_student"], "student_id", "total_unpaid")
    )
    assert 10 <= unpaid_totals[1] < 20 and 6 <= unpaid_totals[2] < 12
    assert all(
        5 <= unpaid_totals[n] < 10 and 3 <= unpaid_totals[n + 1] < 6
        for n in (3, 5, 7, 9)
    )


def test_lending_script_builds_reports_before_changing_three_rows(
    spark, demo_dir, library, tmp_path
):
    stages = lending_charges.run_lending_script(spark, demo_dir, str(tmp_path))
    assert set(
        rows(stages, "stage", "fine_id", "loan_id", "status", "returned_on")
    ) == {
        ("BEFORE UPDATE", 1, None, "unpaid", None),
        ("UPDATED", 1, None, "paid", None),
        ("BEFORE RETURN", None, 1, None, None),
        ("UPDATED LOAN", None, 1, None, TODAY),
        ("INSERTED FINE", 13, 12, "unpaid", None),
    }
    store = TableStore(spark, str(tmp_path))
    for name, report in reports.build_desk_reports(library).items():
        assert to_multiset(rows(store.read(name))) == to_multiset(rows(report))
    assert rows(store.read("loans").exceptAll(library["loans"]), "loan_id") == [(1,)]
    assert sorted(rows(store.read("fines").exceptAll(library["fines"]), "fine_id")) == [
        (1,),
        (13,),
    ]


def test_changes_without_ids_affect_one_row(library):
    assert rows(changes.pay_fines(library["fines"]).changed, "fine_id") == [(1,)]
    assert rows(changes.return_loans(library["loans"], TODAY).changed, "loan_id") == [
        (1,)
    ]
    fee = charges.charge_late_fee(
        library["fines"], library["loans"], TODAY, amount=Decimal("1.25")
    ).changed
    assert rows(fee, "fine_id", "loan_id", "amount") == [(13, 12, Decimal("1.25"))]


def test_student_delete_cascades_to_loans_and_fines(spark, library):
    _, removed = changes.cascade_delete(
        library, {"students": make_df(spark, "student_id bigint", [(1,)])}
    )
    assert sorted(rows(removed, "table_name", "row_id")) == [
        ("fines", 1),
        ("fines", 6),
        ("loans", 1),
        ("loans", 11),
        ("students", 1),
    ]


def test_assess_fines_charges_once_per_run_id(spark, demo_dir, tmp_path):
    fines_per_run = [
        lending_charges.assess_fines(spark, demo_dir, str(tmp_path), run=run_id)
        for run_id in ("morning", "evening", "morning")
    ]
    assert [min(rows(fines, "fine_id")) for fines in fines_per_run] == [
        (13,),
        (25,),
        (13,),
    ]
    assert TableStore(spark, str(tmp_path)).read("fines").count() == 36


def test_top_up_fines_assigns_loans_round_robin(library):
    fines = library["fines"].filter("fine_id <= 7")
    loans = library["loans"].filter("loan_id IN (3, 9)")
    added = charges.top_up_fines(fines, loans, TODAY).changed
    assert sorted(rows(added, "fine_id", "loan_id", "reason")) == [
        (8, 3, "Seed fine 1"),
        (9, 9, "Seed fine 2"),
        (10, 3, "Seed fine 3"),
    ]
    with pytest.raises(ValueError, match="no loans"):
        charges.top_up_fines(fines, loans.limit(0), TODAY)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    fines = apply_defaults(
        make_df(spark, "fine_id bigint, status string", [(1, None)]), "fines", TODAY
    )
    assert collect_dicts(fines) == [{"fine_id": 1, "status": None, "issued_on": TODAY}]


def test_small_demo_library_is_padded_and_satisfies_all_constraints(spark, tmp_path):
    people = {
        "students": [(5, "A", None, "a")],
        "librarians": [(5, "B", "b", "morning")],
    }
    input_dir = write_tables(
        tmp_path / "in",
        books=[(4, "No author"), (2, "Too old", "X", None, 1066)],
        **people,
    )
    result = lending_loads.seed_demo_library(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql_spec(
        "seed_demo_library", input_dir, result.columns, rows(result)
    )
    tables = TableStore(spark, str(tmp_path / "out")).read_all(*LENDING_TABLES)
    assert tables["fines"].count() == 10
    assert_no_rule_violations(tables)


def test_load_overwrites_tables_with_exactly_the_accepted_lines(
    spark, awkward_dir, tmp_path
):
    table_files.reload_tables(spark, awkward_dir, str(tmp_path))
    load_results = rows(
        lending_loads.load_lending_tables(spark, awkward_dir, str(tmp_path))
    )
    store = TableStore(spark, str(tmp_path))
    tables = store.read_all(*LENDING_TABLES)
    assert_no_rule_violations(tables)
    written = [(name, row[0]) for name, table in tables.items() for row in rows(table)]
    assert to_multiset(written) == to_multiset(
        (name, key) for _, name, status, key in load_results if status == "loaded"
    )
    rejected = rows(store.read("refused_import_lines"), "line_id", "verdict")
    assert to_multiset(rejected) == to_multiset(
        (line_id, status)
        for line_id, _, status, _ in load_results
        if status != "loaded"
    )


def test_dump_round_trips_values_and_preserves_key_order_across_files(
    scattered_spark, awkward_dir, tmp_path
):
    table_files.dump_lending_tables(scattered_spark, awkward_dir, str(tmp_path))
    dump = TableStore(scattered_spark, str(tmp_path))
    tables = generate_edge_case_tables()
    for name in LENDING_TABLES:
        assert to_multiset(rows(dump.read(f"{name}_json"))) == to_multiset(tables[name])
        files = sorted(Path(*dump.folders(f"{name}_json")).glob("*.json"))
        keys = [
            next(iter(json.loads(line).values()))
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert len(files) > 1 and keys == sorted(row[0] for row in tables[name])
