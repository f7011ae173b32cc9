"""Tests that the batch desk jobs write the same tables as processing the requests sequentially."""

import random
from decimal import Decimal
from functools import partial

import pytest

from carrel.lending.closing import DELETE_REQUEST_KINDS
from carrel.lending.integrity import check_foreign_keys
from carrel.plans import lending_desk, lending_reports, table_files
from carrel.sources.schemas import COLUMNS, LENDING_TABLES, key_of
from carrel.sources.tables import open_store, scan_tables
from tests.awkward import generate_edge_case_tables
from tests.helpers import TODAY, to_multiset, rows, read_stored_tables, write_tables


class SequentialDesk:
    """In-memory reference implementation that processes desk requests one at a time."""

    def __init__(self, tables):
        self.tables = {
            name: {row[0]: dict(zip(COLUMNS[name], row)) for row in tables[name]}
            for name in tables
        }
        self.stored_loans, self.stored_fines = dict(self.tables["loans"]), dict(
            self.tables["fines"]
        )
        self.last_ids = {
            table: max(self.tables[table], default=0) for table in ("loans", "fines")
        }

    def handle(self, *kinds):
        handlers = {
            "checkout": self.checkout,
            "return": self.give_back,
            "pay": self.pay,
            "late_fee": self.late_fee,
        }
        handlers |= {
            kind: partial(self.delete, table)
            for table, kind in DELETE_REQUEST_KINDS.items()
        }
        queue = [
            request
            for _, request in sorted(self.tables["desk_requests"].items())
            if request["kind"] in kinds
        ]
        return [
            (request["seq"], request["kind"], *handlers[request["kind"]](**request))
            for request in queue
        ]

    def contents(self, table):
        return to_multiset(row.values() for row in self.tables[table].values())

    def insert(self, table, *values):
        key = self.last_ids[table] = self.last_ids[table] + 1
        self.tables[table][key] = dict(zip(COLUMNS[table], (key, *values)))
        return "applied", key

    def checkout(
        self, student_id, book_id, librarian_id, borrowed_on, due_on, returned_on, **_
    ):
        if None in (student_id, book_id, due_on) or due_on < (borrowed_on or TODAY):
            return "invalid", None
        foreign_keys = {
            "students": student_id,
            "books": book_id,
            "librarians": librarian_id,
        }
        if any(
            key is not None and key not in self.tables[table]
            for table, key in foreign_keys.items()
        ):
            return "missing_parent", None
        if any(
            loan["book_id"] == book_id and not loan["returned_on"]
            for loan in self.tables["loans"].values()
        ):
            return "book_on_loan", None
        return self.insert(
            "loans",
            student_id,
            book_id,
            librarian_id,
            borrowed_on or TODAY,
            due_on,
            returned_on,
        )

    def pay(self, fine_id, **_):
        return self.settle(self.stored_fines.get(fine_id), "status", "unpaid", "paid")

    def give_back(self, loan_id, **_):
        return self.settle(self.stored_loans.get(loan_id), "returned_on", None, TODAY)

    def late_fee(self, loan_id, **_):
        loan = self.stored_loans.get(loan_id)
        if loan and loan["returned_on"] and loan["returned_on"] > loan["due_on"]:
            return self.insert(
                "fines", loan_id, Decimal("7.50"), TODAY, "Manual late fee", "unpaid"
            )
        return "unchanged" if loan else "not_found", None

    def delete(self, table, **request):
        key_column = key_of(table)
        key = request[key_column]
        if key not in (self.stored_loans if table == "loans" else self.tables[table]):
            return "not_found", None
        for loan in list(self.tables["loans"].values()):
            if table == "librarians":
                self.settle(loan, "checked_out_by", key, None)
            elif loan[key_column] == key:
                self.remove_loan(loan["loan_id"])
        self.tables[table].pop(key, None)
        return "applied", None

    def remove_loan(self, loan_id):
        for table in (
            self.tables["loans"],
            self.stored_loans,
            self.tables["fines"],
            self.stored_fines,
        ):
            for key in [key for key, row in table.items() if row["loan_id"] == loan_id]:
                del table[key]

    @staticmethod
    def settle(row, column, expected_value, new_value):
        if row and row[column] == expected_value:
            row[column] = new_value
            return "applied", None
        return "unchanged" if row else "not_found", None


@pytest.mark.parametrize("seed", [2, 3])
def test_apply_desk_requests_matches_sequential_processing(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    reference = SequentialDesk(tables)
    outcomes = reference.handle("checkout", "return", "pay", "late_fee")

    result = lending_desk.apply_desk_requests(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    written = read_stored_tables(spark, tmp_path / "out")
    assert sorted(rows(result)) == outcomes
    assert (written["loans"], written["fines"]) == (
        reference.contents("loans"),
        reference.contents("fines"),
    )
    rejected = [(row[0], row[-1]) for row in written[lending_desk.REJECTED_REQUESTS]]
    assert sorted(rejected) == [
        (seq, outcome) for seq, _, outcome, _ in outcomes if outcome != "applied"
    ]


@pytest.mark.parametrize("keep_loans", [150, 10])
def test_close_lending_day_applies_deletes_in_request_order(
    spark, tmp_path, keep_loans
):
    tables = generate_edge_case_tables(4)
    rng = random.Random(4)
    tables["loans"] = tables["loans"][:keep_loans]
    extra_deletes = (
        ["delete_student"] * 14
        + ["delete_loan"] * 20
        + ["delete_book"] * 3
        + ["delete_librarian"] * 2
    )
    kind_overrides = dict(
        zip(rng.sample(range(700), len(extra_deletes)), extra_deletes)
    )
    tables["desk_requests"] = [
        (seq, kind_overrides.get(seq, kind), *rest)
        for seq, kind, *rest in tables["desk_requests"]
    ]
    reference = SequentialDesk(tables)
    outcomes = reference.handle(
        "checkout", "return", "pay", "late_fee", *DELETE_REQUEST_KINDS.values()
    )

    result = lending_desk.close_lending_day(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    written = read_stored_tables(spark, tmp_path / "out")
    assert (
        sorted(
            (seq, kind, *rest)
            for seq, kind, _, *rest in written[lending_desk.OUTCOMES].elements()
        )
        == outcomes
    )
    assert all(written[table] == reference.contents(table) for table in LENDING_TABLES)
    report_rows = rows(
        result.filter("report = 'librarian_productivity'"),
        "position",
        "row_id",
        "label",
        "shift",
        "quantity",
    )
    by_loan_count = sorted(
        written["librarian_productivity"], key=lambda row: (-row[3], row[1], row[0])
    )
    assert sorted(report_rows) == [
        (position, *row) for position, row in enumerate(by_loan_count, 1)
    ]


def test_single_kind_jobs_apply_incrementally_to_one_store(
    spark, awkward_dir, tmp_path
):
    reference = SequentialDesk(generate_edge_case_tables())
    jobs_by_kind = {
        "return": lending_desk.return_loans,
        "pay": lending_desk.pay_fines,
        "late_fee": lending_desk.charge_late_fees,
        "checkout": lending_desk.admit_checkouts,
    }
    for kind, job in jobs_by_kind.items():
        reference.handle(kind)
        job(spark, awkward_dir, str(tmp_path))
    written = read_stored_tables(spark, tmp_path)
    assert (written["loans"], written["fines"]) == (
        reference.contents("loans"),
        reference.contents("fines"),
    )


def test_reports_can_read_updated_tables(spark, awkward_dir, tmp_path):
    table_files.reload_tables(spark, awkward_dir, str(tmp_path))
    returned = set(
        rows(lending_desk.return_loans(spark, awkward_dir, str(tmp_path)), "loan_id")
    )
    active_before = set(
        rows(lending_reports.active_loans(spark, awkward_dir), "loan_id")
    )
    assert (
        set(rows(lending_reports.active_loans(spark, str(tmp_path)), "loan_id"))
        == active_before - returned
        != active_before
    )


def test_deletes_remove_only_reported_rows_and_create_no_orphans(
    spark, awkward_dir, tmp_path
):
    removed = set(
        rows(
            lending_desk.cascade_delete(spark, awkward_dir, str(tmp_path)),
            "table_name",
            "row_id",
        )
    )
    tables = generate_edge_case_tables()
    for name, contents in read_stored_tables(spark, tmp_path).items():
        assert (
            contents
            == to_multiset(row for row in tables[name] if (name, row[0]) not in removed)
            != to_multiset(tables[name])
        )

    assert (True,) in rows(
        lending_desk.delete_librarians(spark, awkward_dir, str(tmp_path)), "cleared"
    )
    updated_tables = open_store(
        spark, awkward_dir, str(tmp_path), *LENDING_TABLES
    ).read_all(*LENDING_TABLES)
    assert set(rows(check_foreign_keys(updated_tables))) <= set(
        rows(check_foreign_keys(scan_tables(spark, awkward_dir)))
    )
