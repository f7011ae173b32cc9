"""Merge duplicate student accounts, and merge a branch's tables into the main library's."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from carrel.functions.text import ascii_lower
from carrel.lending.imports import LOADED, validate_full_load
from carrel.lending.rules import IS_OPEN
from carrel.operators.joins import flag_matches, lookup, union_all
from carrel.operators.tables import Change
from carrel.operators.verdicts import accept_remaining, reject_where
from carrel.scratch import write_scratch
from carrel.sources.schemas import COLUMNS, LENDING_TABLES, key_of

ADDED = "added"
KNOWN_ID = "known_id"
KNOWN_EMAIL = "known_email"
IS_MERGED = f"outcome IN ('{ADDED}', '{KNOWN_ID}', '{KNOWN_EMAIL}')"

# Tables whose rows are also matched by email, mapped to the foreign key in loans that references them.
_PERSON_FOREIGN_KEYS = {"students": "student_id", "librarians": "checked_out_by"}


def find_canonical_accounts(students: DataFrame) -> DataFrame:
    """Return ``student_id``, ``email`` and ``kept_id``, the lowest id with the same email ignoring ASCII case."""
    accounts = students.select(
        "student_id", "email", ascii_lower("email").alias("mailbox")
    )
    canonical_ids = accounts.groupBy("mailbox").agg(expr("min(student_id) AS kept_id"))
    return lookup(accounts, canonical_ids, "mailbox").select(
        "student_id", "email", "kept_id"
    )


def merge_accounts(
    students: DataFrame, loans: DataFrame, accounts: DataFrame
) -> dict[str, Change]:
    """Drop duplicate ``accounts`` from students and reassign their loans to the canonical accounts."""
    id_mapping = accounts.filter("student_id != kept_id").select(
        "student_id", "kept_id"
    )
    return {
        "students": Change(
            students.join(id_mapping, "student_id", "left_anti"), id_mapping
        ),
        "loans": Change(
            _remap_ids(loans, "student_id", id_mapping),
            loans.join(id_mapping, "student_id", "left_semi"),
        ),
    }


def merge_branch(
    export: DataFrame, target_tables: Mapping[str, DataFrame], today: date
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the rows of a branch export to insert into each target table, and the ``outcome`` of each line.

    The export is first validated as a standalone full load. Each valid line then matches an existing row
    (``known_id`` or ``known_email``), is a loan of a book already checked out in the target (``book_on_loan``), is a
    fine whose loan was rejected (``missing_parent``), or is ``added`` under its own id. ``row_id`` identifies the
    inserted or matched row. Loans that reference people matched by email are remapped to the existing ids.
    Rejected lines retain their ``record``.
    """
    branch_tables, verdicts = validate_full_load(export, today)

    def match_existing_rows(table: str) -> DataFrame:
        key = key_of(table)
        df = reject_where(
            flag_matches(
                branch_tables[table], target_tables[table].select(key), key, "known"
            ),
            "known",
            KNOWN_ID,
        )
        df = df.selectExpr(
            "*", f"'{table}' AS table_name", f"{key} AS row_id", f"{key} AS merged_id"
        )
        if table in _PERSON_FOREIGN_KEYS:
            ids_by_email = (
                target_tables[table].groupBy("email").agg(F.min(key).alias("owner"))
            )
            df = reject_where(
                lookup(df, ids_by_email, "email"), "owner IS NOT NULL", KNOWN_EMAIL
            )
            df = df.withColumn(
                "merged_id", expr(f"IF(verdict = '{KNOWN_EMAIL}', owner, merged_id)")
            )
        return df

    def finalize_verdicts(df: DataFrame) -> DataFrame:
        return write_scratch(accept_remaining(df, ADDED))

    def reject_matching_keys(df: DataFrame, keys: DataFrame, verdict: str) -> DataFrame:
        return reject_where(
            flag_matches(df, keys.distinct(), keys.columns[0], "among"),
            "among",
            verdict,
        )

    classified = {
        table: finalize_verdicts(match_existing_rows(table))
        for table in ("students", "books", "librarians")
    }
    loans = reject_matching_keys(
        match_existing_rows("loans"),
        target_tables["loans"].filter(IS_OPEN).select("book_id"),
        "book_on_loan",
    )
    for table, column in _PERSON_FOREIGN_KEYS.items():
        loans = _remap_ids(
            loans,
            column,
            classified[table]
            .filter("row_id != merged_id")
            .select("row_id", "merged_id"),
        )
    classified["loans"] = finalize_verdicts(loans)
    rejected_loans = (
        classified["loans"].filter("verdict = 'book_on_loan'").select("loan_id")
    )
    classified["fines"] = finalize_verdicts(
        reject_matching_keys(
            match_existing_rows("fines"), rejected_loans, "missing_parent"
        )
    )

    is_new_loan = f"table_name = 'loans' AND verdict = '{ADDED}'"
    merge_results = union_all(classified.values()).selectExpr(
        "table_name",
        "row_id",
        "merged_id",
        "verdict AS outcome",
        *(
            f"IF({is_new_loan}, {column}, NULL) AS {column}"
            for column in _PERSON_FOREIGN_KEYS.values()
        ),
    )
    valid_lines = verdicts.filter(f"verdict = '{LOADED}'").join(
        merge_results, ["table_name", "row_id"]
    )
    all_lines = union_all(
        [
            valid_lines,
            verdicts.filter(f"verdict != '{LOADED}'").selectExpr(
                "*", "verdict AS outcome"
            ),
        ]
    )
    outcomes = (
        all_lines.drop("record")
        .join(export.select("line_id", "record").distinct(), "line_id")
        .selectExpr(
            "line_id",
            "table_name",
            "outcome",
            f"IF({IS_MERGED}, merged_id, NULL) AS row_id",
            *_PERSON_FOREIGN_KEYS.values(),
            f"IF({IS_MERGED}, NULL, record) AS record",
        )
    )
    inserts = {
        table: classified[table].filter(f"verdict = '{ADDED}'").select(*COLUMNS[table])
        for table in LENDING_TABLES
    }
    return inserts, outcomes


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using the (old id, new id) pairs in ``id_mapping``, leaving unmapped values unchanged."""
    joined = df.join(id_mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
