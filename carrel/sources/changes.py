"""Commit inserts, updates and deletes without rewriting a table's unchanged rows."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from carrel.concurrency import run_concurrently
from carrel.operators.tables import Change
from carrel.scratch import temporary_tables, write_scratch
from carrel.sources.schemas import key_of
from carrel.sources.store import TableStore, Upsert


def commit_changes(
    store: TableStore,
    changes: Mapping[str, Change],
    *,
    replace: Mapping[str, DataFrame] | None = None,
    append: Mapping[str, DataFrame] | None = None,
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Like ``TableStore.commit``, but also apply ``changes``, whose ``changed`` rows must include every affected key.

    Tables that are not yet in the store are written in full. Existing tables are upserted: only the changed rows
    and the keys of deleted rows are written.
    """
    existing_names = [name for name in changes if store.holds(name)]
    new_tables = {
        name: change.table
        for name, change in changes.items()
        if name not in existing_names
    }
    with temporary_tables(store.spark):
        upserts = run_concurrently(
            store.spark,
            *(partial(_as_upsert, name, changes[name]) for name in existing_names),
        )
        store.commit(
            replace={**new_tables, **(replace or {})},
            upsert=dict(zip(existing_names, upserts)),
            append=append,
            marks=marks,
        )


def _as_upsert(name: str, change: Change) -> Upsert:
    key = key_of(name)
    changed_keys = write_scratch(change.changed.select(key).dropna())
    return Upsert(
        write_scratch(change.table.join(changed_keys, key, "left_semi")),
        [key],
        removed=changed_keys,
    )
