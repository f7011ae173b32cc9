"""Jobs that validate a branch export and load the lending tables from an export or from generated data.

Line ids are unique only within an export, so merge jobs identify each export by its name, ``export``,
which defaults to a hash of its lines. This makes retries idempotent while still merging other exports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from carrel.lending import demo, imports, integrity, merges, reports, rules
from carrel.lending.charges import LATENESS_REASONS
from carrel.operators.joins import flag_matches
from carrel.operators.ordering import with_row_numbers
from carrel.operators.tables import Change
from carrel.plans.dates import TODAY
from carrel.scratch import materialize, write_scratch
from carrel.sources.changes import commit_changes
from carrel.sources.schemas import COLUMNS, LENDING_TABLES
from carrel.sources.store import TableStore
from carrel.sources.tables import last_given_id, open_store, scan_table, scan_tables

_IS_REJECTED = f"verdict != '{imports.LOADED}'"


def _read_import_lines(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return imports.read_import_rows(scan_table(spark, data_dir, "import_rows"), today)


def read_import_rows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Parse every export line into typed columns, with defaults applied."""
    return _read_import_lines(spark, data_dir, today).drop("defaulted", "record")


def applied_defaults(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List the default values that a load would apply to fields missing from the export."""
    default_columns = [
        column
        for columns in rules.get_column_defaults(today).values()
        for column in columns
    ]
    when_clauses = " ".join(
        f"WHEN '{column}' THEN string({column})" for column in default_columns
    )
    return (
        _read_import_lines(spark, data_dir, today)
        .withColumn("column_name", explode("defaulted"))
        .selectExpr(
            "line_id",
            "table_name",
            "column_name",
            f"CASE column_name {when_clauses} END AS value",
        )
    )


def check_row_rules(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List the required-field and value constraint violations in the export's parseable lines."""
    return integrity.check_row_rules(
        _read_import_lines(spark, data_dir, today).filter("readable")
    )


def check_unique(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """List the export lines whose id or email duplicates that of a stored row or an earlier line."""
    lines = _read_import_lines(spark, data_dir, today).filter("readable")
    return integrity.find_unique_violations(lines, scan_tables(spark, data_dir))


def load_lending_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Overwrite the five lending tables with valid export lines, quarantine the rest, and return each line's status."""
    tables, validation_results = imports.validate_full_load(
        scan_table(spark, data_dir, "import_rows"), today
    )
    rejected = validation_results.filter(_IS_REJECTED).drop("row_id")
    TableStore(spark, output_dir).commit(
        replace={**tables, "refused_import_lines": rejected}
    )
    return validation_results.drop("record")


def upsert_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    export: str | None = None,
) -> DataFrame:
    """Upsert the export's student lines into the roster, and return every student with this run's change type.

    Lines of this ``export`` that an earlier run processed are skipped. Revalidating them could give
    a different result, since the upsert makes the old emails of updated students available again.
    """
    store = open_store(spark, data_dir, output_dir, "students")
    export_name, pending = _read_unprocessed_lines(
        store, data_dir, export, "merged_roster_lines", "refused_roster_lines"
    )
    students = store.read("students")
    lines = materialize(imports.validate_roster(pending, students, today)).withColumn(
        "export", lit(export_name)
    )
    accepted = lines.filter(f"NOT ({_IS_REJECTED})")
    merged = imports.merge_students(students, accepted)
    commit_changes(
        store,
        {"students": Change(merged.drop("change"), accepted)},
        append={
            "merged_roster_lines": accepted.select("line_id", "export", "student_id"),
            "refused_roster_lines": lines.filter(_IS_REJECTED).select(
                "line_id", "export", "verdict", "record"
            ),
        },
    )
    return merged


def adopt_branch_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    export: str | None = None,
) -> DataFrame:
    """Append the export's valid books with new ids, quarantine invalid book lines, and return the id mapping."""
    store = open_store(spark, data_dir, output_dir, "books")
    export_name, pending = _read_unprocessed_lines(
        store, data_dir, export, "adopted_books", "refused_book_lines"
    )
    lines = imports.validate_import_rows(
        pending.filter("table_name = 'books'"), today
    ).withColumn("export", lit(export_name))
    valid = lines.filter("verdict IS NULL").select(
        "line_id", "export", *COLUMNS["books"]
    )
    first_id = last_given_id(store, "books") + 1
    new_books = with_row_numbers(
        valid.withColumnRenamed("book_id", "branch_book_id"),
        ["line_id"],
        "book_id",
        first_id,
    )
    store.commit(
        append={
            "books": new_books.select(*COLUMNS["books"]),
            "adopted_books": new_books.select(
                "line_id", "export", "branch_book_id", "book_id", "title"
            ),
            "refused_book_lines": lines.filter("verdict IS NOT NULL").select(
                "line_id", "export", "verdict", "record"
            ),
        }
    )
    return (
        store.read("adopted_books").filter(col("export") == export_name).drop("export")
    )


def merge_branch_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    export: str | None = None,
) -> DataFrame:
    """Append a branch export's new, valid rows to the five lending tables, and return each line's outcome."""
    store = open_store(spark, data_dir, output_dir, *LENDING_TABLES)
    lines = scan_table(spark, data_dir, "import_rows")
    export_name = export or _fingerprint_export(lines)
    idempotency_key = f"merge_branch_library {export_name}"
    if idempotency_key not in store.marks:
        new_rows, outcomes = merges.merge_branch(
            lines, store.read_all(*LENDING_TABLES), today
        )
        outcomes = write_scratch(outcomes).withColumn("export", lit(export_name))
        rejected = outcomes.filter(f"NOT {merges.IS_MERGED}").select(
            "line_id", "export", "table_name", "outcome", "record"
        )
        store.commit(
            append={
                **new_rows,
                "branch_outcomes": outcomes.drop("record"),
                "refused_branch_lines": rejected,
            },
            marks={idempotency_key: store.version + 1},
        )
    return store.read_written("branch_outcomes", store.marks[idempotency_key]).drop(
        "export"
    )


def merge_student_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate accounts by case-insensitive email, reassign loans to the oldest, and summarize every account."""
    store = open_store(spark, data_dir, output_dir, "students", "loans", "fines")
    students = store.read("students")
    loans = store.read("loans")
    accounts = write_scratch(merges.find_canonical_accounts(students))
    commit_changes(store, merges.merge_accounts(students, loans, accounts))

    summary = flag_matches(
        accounts, store.read("students").select("student_id"), "student_id", "kept"
    )
    for count_column, snapshot in {
        "loans_before": loans,
        "loans_after": store.read("loans"),
    }.items():
        counts = snapshot.groupBy("student_id").agg(count("*").alias(count_column))
        summary = summary.join(counts, "student_id", "left").fillna({count_column: 0})
    return reports.with_total_unpaid(summary, store.read("loans"), store.read("fines"))


def _read_unprocessed_lines(
    store: TableStore, data_dir: str, export: str | None, *audit_tables: str
) -> tuple[str, DataFrame]:
    """Return the export name and the lines not yet recorded under that name in any of the audit tables."""
    lines = scan_table(store.spark, data_dir, "import_rows")
    export_name = export or _fingerprint_export(lines)
    for audit_table in filter(store.holds, audit_tables):
        lines = lines.join(
            store.read(audit_table).filter(col("export") == export_name),
            "line_id",
            "left_anti",
        )
    return export_name, lines


def _fingerprint_export(lines: DataFrame) -> str:
    """Return a content hash of the export that ignores line order and duplicate deliveries."""
    (digest,) = lines.selectExpr(
        "hex(coalesce(bit_xor(DISTINCT xxhash64(line_id, table_name, record)), 0))"
    ).first()
    return digest


def seed_demo_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Overwrite the five lending tables with a demo library sized to match the input, and return its loans."""
    source_tables = scan_tables(spark, data_dir, "students", "books", "librarians")
    store = TableStore(spark, output_dir)
    store.commit(
        replace=demo.generate_demo_library(
            source_tables["books"],
            today,
            source_tables["students"].count(),
            source_tables["librarians"].count(),
        )
    )

    students = store.read("students").withColumnRenamed("name", "student")
    librarians = store.read("librarians").selectExpr(
        "librarian_id AS checked_out_by", "name AS librarian", "shift"
    )
    fines = store.read("fines").filter(col("reason").isin(*LATENESS_REASONS))
    output_columns = (
        "loan_id",
        "title",
        "student",
        "major",
        "year_of_study",
        "librarian",
        "shift",
    )
    return (
        store.read("loans")
        .join(librarians, "checked_out_by", "left")
        .join(students, "student_id")
        .join(store.read("books"), "book_id")
        .join(fines, "loan_id")
        .selectExpr(
            *output_columns,
            "borrowed_on",
            "due_on",
            "returned_on",
            "reason AS fine_reason",
            "amount AS fine_amount",
        )
    )
