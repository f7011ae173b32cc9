"""Schema constraint checks for the lending tables, over full tables and incoming batches.

``lines`` arguments hold incoming rows for any of the five tables in the combined schema returned by
``imports.read_import_rows``: ``line_id``, ``table_name`` and the columns of all tables.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from carrel.lending import rules
from carrel.operators.joins import lookup, union_all
from carrel.scratch import materialize
from carrel.sources.schemas import LENDING_TABLES, key_of


def build_per_table_expr(
    build_expr: Callable[[str], str], tables: Sequence[str] = LENDING_TABLES
) -> str:
    """Build a SQL CASE expression that picks each line's expression by ``table_name``; null for other tables."""
    return f"CASE table_name {' '.join(f'WHEN {name!r} THEN {build_expr(name)}' for name in tables)} END"


def apply_defaults(df: DataFrame, table: str, today: date) -> DataFrame:
    """Add the table's default values for columns missing from ``df``. Nulls in existing columns stay null."""
    existing_columns = df.columns
    missing_defaults = {
        name: lit(value)
        for name, value in rules.get_column_defaults(today).get(table, {}).items()
        if name not in existing_columns
    }
    return df.withColumns(missing_defaults) if missing_defaults else df


def broken_rules(table: str) -> str:
    """Build a SQL array expression naming the NOT NULL and CHECK constraints that a row of ``table`` violates."""
    not_null_exprs = [
        f"IF({column} IS NULL, '{column}_required', NULL)"
        for column in rules.REQUIRED_COLUMNS[table]
    ]
    check_exprs = [
        f"IF(NOT ({check}), '{column}_invalid', NULL)"
        for column, check in rules.CHECK_CONSTRAINTS[table].items()
    ]
    return f"array_compact(array({', '.join(not_null_exprs + check_exprs)}))"


def check_row_rules(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated NOT NULL or CHECK constraint."""
    return lines.selectExpr(
        "line_id",
        f"explode({build_per_table_expr(broken_rules)}) AS rule",
        "table_name",
    )


def check_unique(
    incoming: DataFrame, existing: DataFrame, columns: Sequence[str], order: str
) -> DataFrame:
    """Return the incoming rows that violate a unique constraint on ``columns``. Nulls never conflict.

    ``clash`` is ``stored`` if ``existing`` has the key and ``batch`` if only an earlier incoming row has it.
    ``first_<order>`` is the lowest ``order`` value among the incoming rows with that key.
    """
    first_order_column = f"first_{order}"
    duplicate_keys = (
        union_all([incoming.select(*columns, order), existing.select(*columns)])
        .groupBy(*columns)
        .agg(
            F.min(order).alias(first_order_column),
            expr(f"any({order} IS NULL) AS _stored"),
            expr("count(*) AS _holders"),
        )
        .filter(f"{first_order_column} IS NOT NULL AND _holders > 1")
    )
    return (
        lookup(incoming, duplicate_keys, list(columns), "inner")
        .filter(f"_stored OR {order} > {first_order_column}")
        .selectExpr(
            *incoming.columns,
            "IF(_stored, 'stored', 'batch') AS clash",
            first_order_column,
        )
    )


def find_unique_violations(
    lines: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per line and id or email that duplicates a stored row or an earlier line of the same table."""
    lines = materialize(
        lines.select("line_id", "table_name", "email", *map(key_of, LENDING_TABLES))
    )

    def find_duplicates(
        get_column: Callable[[str], str], table_names: Sequence[str]
    ) -> DataFrame:
        incoming = lines.selectExpr(
            "line_id",
            "table_name",
            f"{build_per_table_expr(lambda name: repr(get_column(name)), table_names)} AS column_name",
            f"{build_per_table_expr(get_column, table_names)} AS value",
        )
        existing = union_all(
            tables[name].selectExpr(
                f"'{name}' AS table_name", f"{get_column(name)} AS value"
            )
            for name in table_names
        )
        return check_unique(
            incoming, existing, ["table_name", "value"], "line_id"
        ).drop("value")

    duplicate_ids = find_duplicates(key_of, LENDING_TABLES)
    duplicate_emails = find_duplicates(
        lambda _: "email", rules.TABLES_WITH_UNIQUE_EMAIL
    )
    return duplicate_ids.unionByName(duplicate_emails).select(
        "line_id", "column_name", "table_name", "clash", "first_line_id"
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per non-null foreign key in loans or fines that has no matching parent row."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        references = tables[child].selectExpr(
            f"{key_of(child)} AS row_id", f"{column} AS missing_id"
        )
        return (
            references.filter("missing_id IS NOT NULL")
            .join(
                tables[parent].selectExpr(f"{key_of(parent)} AS missing_id"),
                "missing_id",
                "left_anti",
            )
            .selectExpr(
                f"'{child}' AS table_name",
                "row_id",
                f"'{column}' AS column_name",
                "missing_id",
            )
        )

    return union_all(
        find_orphans(child, *foreign_key)
        for child, foreign_keys in rules.FOREIGN_KEYS.items()
        for foreign_key in foreign_keys
    )
