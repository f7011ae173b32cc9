"""Table helpers for surrogate key assignment, schema evolution and feed deduplication."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carrel.operators.joins import union_all
from carrel.operators.ordering import SortOrder, with_row_numbers


class Change(NamedTuple):
    """The updated table and the rows affected by the change."""

    table: DataFrame
    changed: DataFrame


def deduplicate_feed(feed_df: DataFrame, key_col: str, *columns: str) -> DataFrame:
    """Deduplicate an at-least-once feed, returning ``key_col`` and ``columns`` with one row per key.

    Redelivered rows are exact duplicates, so only the selected columns need to be shuffled.
    """
    return feed_df.select(key_col, *columns).distinct()


def get_max_id(df: DataFrame, key_col: str) -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return df.agg(F.max(key_col)).first()[0] or 0


def append_with_ids(
    target_df: DataFrame,
    new_df: DataFrame,
    key_col: str,
    order: SortOrder,
    high_water: int | None = None,
) -> Change:
    """Append rows with consecutive surrogate keys, assigned in ``order`` starting at the maximum key plus 1.

    ``high_water`` is the highest key ever assigned. Passing it avoids a table scan and prevents
    the keys of deleted rows from being reused. Columns of ``new_df`` that are not in ``target_df``
    appear only in ``changed``.
    """
    last_id = get_max_id(target_df, key_col) if high_water is None else high_water
    inserted_df = with_row_numbers(new_df, order, key_col, start=last_id + 1)
    return Change(
        union_all([target_df, inserted_df]).select(*target_df.columns), inserted_df
    )


def evolve_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_types``, adding missing ones as typed nulls, followed by any extra columns."""
    existing_cols = df.columns
    schema_cols = [
        name if name in existing_cols else lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return df.select(
        *schema_cols, *(name for name in existing_cols if name not in column_types)
    )
