"""A versioned table store with atomic multi-table commits.

Data files are immutable and live in ``<root>/<table>/<part>`` directories. Each commit publishes a
small manifest, ``<root>/_commits/<version>.json``, listing the parts of every table. A run that fails
before publishing leaves the tables unchanged, and a query plan that reads one version stays valid
while the next is written. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, rank, struct
from pyspark.sql.types import StructType

from carrel.concurrency import run_concurrently
from carrel.files import HadoopDirectory
from carrel.operators.joins import filter_by_keys
from carrel.scratch import new_scratch_path

# Tiered compaction merges this many parts of one generation into a single part of the next, so both
# the part count and write amplification grow only logarithmically with the number of commits.
MERGE_PARTS = 6

# Parquet skips pages using min/max statistics, so a key lookup reads roughly this many rows per part.
PAGE_ROWS = 2000

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}
_REMOVED = "_removed"


class Upsert(NamedTuple):
    """An upsert: ``rows`` replace all stored rows with the same ``key``, and ``removed`` lists keys to delete."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None


class _TableChange(NamedTuple):
    kept_parts: list[str]
    new_parts: list[DataFrame]
    key: Sequence[str] = ()
    generations: Sequence[int] = ()


class TableStore:
    """The latest committed version of the tables under ``root``, or a new store in scratch space.

    ``initial`` provides the initial contents of tables. Each is read in place until the first
    commit that modifies it, which copies it into the store. New and replaced tables are written
    in ``file_format``: ``parquet``, or ``json`` for JSON Lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        initial: Mapping[str, DataFrame] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._file_format = file_format
        self.root = root or new_scratch_path(spark)
        self.initial = dict(initial or {})
        self._commits = HadoopDirectory(spark, f"{self.root}/_commits")
        self.version = self._latest_version()
        manifest = self._state_at(self.version) if self.version else {}
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def table_names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._tables)

    def holds(self, name: str) -> bool:
        """Return whether the named table has been committed."""
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the part directories of a committed table, oldest first."""
        return [f"{self.root}/{name}/{part}" for part in self._tables[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table at the current version. Later commits do not affect the result."""
        if self.holds(name):
            return self.read_matching(name, None)
        if name in self.initial:
            return self.initial[name]
        raise KeyError(f"{self.root} holds no table {name!r}")

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read the given tables at the current version, keyed by name."""
        return {name: self.read(name) for name in names}

    def read_matching(self, name: str, keys_df: DataFrame | None) -> DataFrame:
        """Read a committed table's rows matching ``keys_df``. Upserted tables must be filtered on key columns."""
        paths = self.folders(name)
        key = self._tables[name]["key"]
        if keys_df is None and key and len(paths) > 1:
            # The base part holds most of the data, so it is only anti-joined against the keys of later parts.
            updates_df = self._newest_rows(name, paths[1:])
            updated_keys_df = self._load(name, paths[1:]).select(
                struct(*key).alias("_key")
            )
            base_df = self._load(name, paths[:1]).join(
                updated_keys_df, struct(*key) == col("_key"), "left_anti"
            )
            df = base_df.unionByName(updates_df)
        else:
            df = self._newest_rows(name, paths, keys_df)
        return (
            df.filter(isnull(_REMOVED)).drop(_REMOVED) if _REMOVED in df.columns else df
        )

    def read_written(self, name: str, version: int) -> DataFrame:
        """Read the rows appended by the given commit, regardless of later updates or deletes."""
        last_part = self._state_at(version)["tables"][name]["parts"][-1]
        return self._load(name, [f"{self.root}/{name}/{last_part}"]).drop(_REMOVED)

    def unseen(self, rows: DataFrame, key: str, *processed_tables: str) -> DataFrame:
        """Return the rows whose ``key`` is in none of ``processed_tables``, which track completed requests.

        Each table is filtered to the key range of ``rows``, so a micro-batch can skip old files.
        """
        existing_tables = [name for name in processed_tables if self.holds(name)]
        if existing_tables:
            min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
            for name in existing_tables:
                rows = rows.join(
                    self.read(name).filter(col(key).between(min_key, max_key)),
                    key,
                    "left_anti",
                )
        return rows

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the changes concurrently, then publish them atomically along with ``marks``.

        ``marks`` holds small metadata values that must stay consistent with the tables, such as
        the highest assigned ID or the name of a completed run.
        """
        changes = {name: _TableChange([], [df]) for name, df in (replace or {}).items()}
        changes |= {
            name: self._appending(name, df) for name, df in (append or {}).items()
        }
        changes |= {
            name: self._upserting(name, change)
            for name, change in (upsert or {}).items()
        }

        tables, write_tasks = dict(self._tables), []
        for name, change in changes.items():
            file_format = (
                self._tables[name]["format"] if change.kept_parts else self._file_format
            )
            parts = {
                f"{self.version + 1:010d}-{n}{uuid.uuid4().hex}": df
                for n, df in enumerate(change.new_parts)
            }
            for part, df in parts.items():
                writer = df.write.format(file_format).options(
                    **_FORMAT_OPTIONS[file_format]
                )
                writer.option("parquet.page.row.count.limit", PAGE_ROWS)
                write_tasks.append(partial(writer.save, f"{self.root}/{name}/{part}"))
            tables[name] = {
                "format": file_format,
                "schema": change.new_parts[0].schema.toNullable().jsonValue(),
                "parts": [*change.kept_parts, *parts],
                "key": list(change.key),
                "generations": list(change.generations),
            }
        run_concurrently(self.spark, *write_tasks)
        self._publish(tables, {**self.marks, **(marks or {})})

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        metadata = self._tables[name]
        reader = self.spark.read.format(metadata["format"]).options(
            **_FORMAT_OPTIONS[metadata["format"]]
        )
        return reader.schema(self._schema(name)).load(paths)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _newest_rows(
        self, name: str, paths: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the parts, keeping only each key's latest part for upserted tables. Part names sort by version."""
        metadata = self._tables[name]
        df = self._load(name, paths)
        columns = df.columns
        needs_merge = bool(metadata["key"]) and len(paths) > 1
        if needs_merge:
            df = df.withColumn(
                "_part", expr("split_part(_metadata.file_path, '/', -2)")
            )
        if keys_df is not None:
            df = filter_by_keys(df, keys_df)
        if needs_merge:
            latest_part_window = Window.partitionBy(*metadata["key"]).orderBy(
                desc("_part")
            )
            df = df.withColumn("_age", rank().over(latest_part_window)).filter(
                "_age = 1"
            )
        return df.select(*columns)

    def _state_at(self, version: int) -> dict[str, Any]:
        return json.loads(self._commits.read_text(_commit_file_name(version)))

    def _appending(self, name: str, rows: DataFrame) -> _TableChange:
        if self.holds(name):
            return self._stacking(name, _conform_to_schema(rows, self._schema(name)))
        if name in self.initial:
            return _TableChange(
                [],
                [
                    self.initial[name],
                    _conform_to_schema(rows, self.initial[name].schema),
                ],
            )
        return _TableChange([], [rows], generations=[0])

    def _upserting(self, name: str, change: Upsert) -> _TableChange:
        df, key = change.rows, list(change.key)
        if change.removed is not None:
            tombstones_df = change.removed.join(df, key, "left_anti").select(
                *key, lit(True).alias(_REMOVED)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        elif self.holds(name) and _REMOVED in self._schema(name).names:
            df = df.withColumn(_REMOVED, lit(None).cast("boolean"))
        if self.holds(name):
            return self._stacking(name, df.sortWithinPartitions(*key), key)
        if name in self.initial:
            df = df.unionByName(
                self.initial[name].join(df, key, "left_anti"), allowMissingColumns=True
            )
        return _TableChange([], [df.sortWithinPartitions(*key)], key, [0])

    def _stacking(
        self, name: str, rows: DataFrame, key: Sequence[str] = ()
    ) -> _TableChange:
        """Plan a new part, first compacting the latest parts if they fill a generation. Base parts have none."""
        metadata = self._tables[name]
        key = key or metadata["key"]
        generations = metadata.get("generations", [])
        older = generations[:-MERGE_PARTS]
        recent = generations[-MERGE_PARTS:]
        if len(recent) < MERGE_PARTS or recent[0] != recent[-1]:
            return _TableChange(metadata["parts"], [rows], key, [*generations, 0])
        generation = recent[0] + 1
        while older[1 - MERGE_PARTS :] == [generation] * (MERGE_PARTS - 1):
            older = older[: 1 - MERGE_PARTS]
            generation = generation + 1
        split_index = len(older) - len(generations)
        compacted_df = self._newest_rows(
            name, self.folders(name)[split_index:]
        ).orderBy(*key or rows.columns[:1])
        return _TableChange(
            metadata["parts"][:split_index],
            [compacted_df, rows],
            key,
            [*older, generation, 0],
        )

    def _publish(
        self, tables: dict[str, dict[str, Any]], marks: dict[str, Any]
    ) -> None:
        temp_name = f"draft-{uuid.uuid4().hex}"
        self._commits.create_text(
            temp_name, json.dumps({"tables": tables, "marks": marks})
        )
        self._commits.rename(temp_name, _commit_file_name(self.version + 1))
        self.version, self._tables, self.marks = self.version + 1, tables, marks

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._commits.exists(_commit_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self._commits.exists(_commit_file_name(mid))
                else (low, mid)
            )
        return low


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``. Missing columns become null; extra columns raise ``ValueError``."""
    extra_columns = set(rows.columns) - set(schema.names)
    if extra_columns:
        raise ValueError(f"The table has no columns {sorted(extra_columns)}")
    return rows.to(schema)
