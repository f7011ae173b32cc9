"""Parsing and validation of raw exports, where each line has a ``line_id``, ``table_name`` and JSON ``record``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    is_variant_null,
    isnull,
    map_entries,
    try_element_at,
    when,
)

from carrel.functions import json_values
from carrel.lending import rules
from carrel.lending.integrity import broken_rules, build_per_table_expr
from carrel.operators.documents import with_parsed_json
from carrel.operators.joins import lookup, union_all
from carrel.operators.tables import deduplicate_feed
from carrel.operators.verdicts import (
    IS_PENDING,
    accept_remaining,
    reject_where,
    reject_key_conflicts,
    reject_orphans,
)
from carrel.scratch import materialize
from carrel.sources.schemas import COLUMNS, LENDING_TABLES, key_of

LOADED = "loaded"

# Combined schema of all five tables, id columns first. A shared column name has the same type in every table.
_ALL_COLUMN_TYPES = {
    column: data_type
    for table in LENDING_TABLES
    for column, data_type in COLUMNS[table].items()
}
LINE_COLUMNS = dict(
    sorted(_ALL_COLUMN_TYPES.items(), key=lambda item: not item[0].endswith("_id"))
)


def read_import_rows(export: DataFrame, today: date) -> DataFrame:
    """Parse each export line into one typed row in the combined schema of all five tables.

    A line is ``readable`` if its table is known, its record is a JSON object and each of that table's
    fields is null or matches the column type. Unreadable lines get null values. Omitted fields take
    their defaults, where defined, and are then listed in ``defaulted``. The raw ``record`` is kept.
    """

    def has_type_mismatch(field: Column) -> Column:
        value = field["value"]
        column_type = try_element_at(
            expr(build_per_table_expr(_column_type_map_sql)), field["key"]
        )
        mismatch = when(is_variant_null(value), False)
        for data_type in dict.fromkeys(LINE_COLUMNS.values()):
            mismatch = mismatch.when(
                column_type == data_type, isnull(json_values.as_type(value, data_type))
            )
        return mismatch.otherwise(False)

    is_object_of_known_table = expr(
        f"table_name IN {LENDING_TABLES} AND members IS NOT NULL"
    )
    lines = (
        with_parsed_json(
            deduplicate_feed(export, "line_id", "table_name", "record"),
            "line_id",
            "record",
        ).withColumn(
            "members",
            json_values.try_cast_variant(col("document"), "map<string, variant>"),
        )
        # The explode stops Catalyst from inlining these checks into a downstream filter on ``readable``.
        .withColumn(
            "readable",
            explode(
                array(
                    is_object_of_known_table
                    & ~exists(map_entries("members"), has_type_mismatch)
                )
            ),
        )
    )
    defaults = {
        column: default
        for columns in rules.get_column_defaults(today).values()
        for column, default in columns.items()
    }
    defaulted_sql = ", ".join(
        f"IF({_has_column_sql(column)} AND members['{column}'] IS NULL, '{column}', NULL)"
        for column in defaults
    )
    return lines.selectExpr(
        "line_id",
        "table_name",
        "readable",
        *(_typed_field_sql(column, defaults.get(column)) for column in LINE_COLUMNS),
        f"array_compact(array({defaulted_sql})) AS defaulted",
        "record",
    )


def _column_type_map_sql(table: str) -> str:
    return (
        "map("
        + ", ".join(
            f"'{column}', '{data_type}'" for column, data_type in COLUMNS[table].items()
        )
        + ")"
    )


def _has_column_sql(column: str) -> str:
    """Build a SQL predicate that checks whether a line is readable and its table has ``column``."""
    table_names = ", ".join(
        f"'{table}'" for table in LENDING_TABLES if column in COLUMNS[table]
    )
    return f"readable AND table_name IN ({table_names})"


def _typed_field_sql(column: str, default: object) -> str:
    """Build the SQL cast for a field. An omitted field (SQL null) takes the default; an explicit JSON null stays null."""
    field_sql = f"members['{column}']"
    if default is not None:
        field_sql = f"coalesce({field_sql}, CAST('{default}' AS VARIANT))"
    return f"IF({_has_column_sql(column)}, TRY_CAST({field_sql} AS {LINE_COLUMNS[column]}), NULL) AS {column}"


def validate_import_rows(export: DataFrame, today: date) -> DataFrame:
    """Return the parsed lines with their ``row_id``, rejecting invalid ones as ``unreadable`` or ``row_rule``."""
    lines = read_import_rows(export, today).withColumn(
        "row_id", expr(build_per_table_expr(key_of))
    )
    lines = reject_where(lines, "NOT readable", "unreadable")
    return materialize(
        reject_where(
            lines, f"size({build_per_table_expr(broken_rules)}) > 0", "row_rule"
        ).drop("readable", "defaulted")
    )


def validate_full_load(
    export: DataFrame, today: date
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Validate an export against all schema constraints for a full load into five empty tables.

    Returns the five tables, and each line's ``verdict`` with its ``row_id`` if loaded or its ``record``
    if rejected. Parent tables are validated first, so a child may precede its parent in the export.
    """
    lines = validate_import_rows(export, today)

    def select_lines(condition: str, *tables: str) -> DataFrame:
        columns = dict.fromkeys(column for table in tables for column in COLUMNS[table])
        return lines.filter(condition).select(
            "line_id", "table_name", "record", "verdict", "row_id", *columns
        )

    def validate_foreign_keys(table: str, parents: DataFrame) -> DataFrame:
        children = select_lines(f"table_name = '{table}'", table)
        for column, parent in rules.FOREIGN_KEYS[table]:
            children = reject_orphans(
                children,
                column,
                _filter_loaded_rows(parents, parent).select("row_id"),
                "missing_parent",
            )
        return materialize(children)

    def reject_duplicate_ids(df: DataFrame) -> DataFrame:
        return reject_key_conflicts(
            df, ["table_name", "row_id"], "line_id", "duplicate_id"
        )

    def finalize_verdicts(df: DataFrame) -> DataFrame:
        return materialize(
            accept_remaining(
                df.withColumn("record", expr(f"IF({IS_PENDING}, NULL, record)")), LOADED
            )
        )

    parent_rows = reject_duplicate_ids(
        select_lines(
            "table_name NOT IN ('loans', 'fines')", "students", "books", "librarians"
        )
    )
    parent_rows = finalize_verdicts(
        reject_key_conflicts(
            parent_rows, ["table_name", "email"], "line_id", "duplicate_email"
        )
    )
    loans = reject_duplicate_ids(validate_foreign_keys("loans", parent_rows))
    loans = finalize_verdicts(
        reject_key_conflicts(
            loans, ["book_id"], "line_id", "book_on_loan", claims=rules.IS_OPEN
        )
    )
    fines = finalize_verdicts(
        reject_duplicate_ids(validate_foreign_keys("fines", loans))
    )

    child_rows = {"loans": loans, "fines": fines}
    tables = {
        name: _filter_loaded_rows(child_rows.get(name, parent_rows), name).select(
            *COLUMNS[name]
        )
        for name in LENDING_TABLES
    }
    result_exprs = (
        "line_id",
        "table_name",
        "verdict",
        f"IF(verdict = '{LOADED}', row_id, NULL) AS row_id",
        "record",
    )
    return tables, union_all(
        df.selectExpr(*result_exprs) for df in (parent_rows, loans, fines)
    )


def _filter_loaded_rows(validated: DataFrame, table: str) -> DataFrame:
    return validated.filter(f"table_name = '{table}' AND verdict = '{LOADED}'")


def validate_roster(export: DataFrame, students: DataFrame, today: date) -> DataFrame:
    """Validate an export's student lines before merging them into ``students``.

    The last valid line for each student is kept and earlier ones are marked ``superseded``. It is rejected as
    ``email_taken`` if another existing student has its email, or ``duplicate_email`` if an earlier remaining line does.
    """
    lines = validate_import_rows(export.filter("table_name = 'students'"), today)
    lines = lines.select("line_id", "record", "verdict", *COLUMNS["students"])
    lines = reject_key_conflicts(lines, ["student_id"], "~line_id", "superseded")

    email_owners = students.groupBy("email").agg(
        expr("min(student_id) AS _lowest"), expr("max(student_id) AS _highest")
    )
    has_other_owner = "_lowest != student_id OR _highest != student_id"
    lines = reject_where(
        lookup(lines, email_owners, "email"), has_other_owner, "email_taken"
    ).drop("_lowest", "_highest")
    return accept_remaining(
        reject_key_conflicts(
            materialize(lines), ["email"], "line_id", "duplicate_email"
        ),
        LOADED,
    )


def merge_students(students: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``students`` and return all rows, with the change type in ``change``."""
    attributes_sql = f"struct({', '.join(column for column in COLUMNS['students'] if column != 'student_id')})"
    change_type_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END"
    return (
        students.selectExpr("student_id", f"{attributes_sql} AS old")
        .join(
            incoming.selectExpr("student_id", f"{attributes_sql} AS new"),
            "student_id",
            "full",
        )
        .selectExpr(
            "student_id", "coalesce(new, old) AS merged", f"{change_type_sql} AS change"
        )
        .select("student_id", "merged.*", "change")
    )
