"""Tests for the table store, table readers and scratch storage."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from carrel.jobs import JOBS
from carrel.lending.changes import pay_fines
from carrel.operators import joins
from carrel.operators.tables import Change
from carrel.scratch import new_scratch_path, temporary_tables, write_scratch
from carrel.sources import store as store_module
from carrel.sources.changes import commit_changes
from carrel.sources.exports import export_json
from carrel.sources.schemas import COLUMNS
from carrel.sources.store import TableStore, Upsert
from carrel.sources.tables import scan_table, scan_tables
from tests.helpers import (
    to_multiset,
    make_df,
    physical_plan,
    rows,
    get_selected_names,
    submit_all,
    read_stored_tables,
)


@pytest.fixture
def pairs(spark):
    return lambda *values: make_df(spark, "key int, value string", values)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_commits_persist_after_reopening_store(spark, store, pairs):
    for key in range(5):
        store.commit(
            append={"log": pairs((key, "x"))},
            replace={"last": pairs((key, "y"))},
            marks={f"run {key}": key},
        )
    reopened = TableStore(spark, store.root)
    assert reopened.version == 5 and len(reopened.marks) == 5
    assert read_stored_tables(spark, store.root) == {
        "log": to_multiset((key, "x") for key in range(5)),
        "last": to_multiset([(4, "y")]),
    }
    assert rows(reopened.read_written("log", 2)) == [(1, "x")]


def test_failed_commit_leaves_tables_unchanged(spark, store, pairs):
    store.commit(replace={"one": pairs((1, "old")), "two": pairs((2, "old"))})
    tables_before = read_stored_tables(spark, store.root)
    failing_df = pairs((2, "new")).selectExpr(
        "key", "string(raise_error('stopped')) AS value"
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(
            replace={"one": pairs((1, "new")), "two": failing_df}, marks={"done": True}
        )
    assert read_stored_tables(spark, store.root) == tables_before
    assert store.marks == TableStore(spark, store.root).marks == {}


def test_concurrent_writer_cannot_overwrite_commit(spark, store, pairs):
    concurrent_store = TableStore(spark, store.root)
    store.commit(replace={"table": pairs((1, "first"))})
    with pytest.raises(FileExistsError):
        concurrent_store.commit(replace={"table": pairs((1, "second"))})
    assert read_stored_tables(spark, store.root) == {
        "table": to_multiset([(1, "first")])
    }


def test_table_can_be_replaced_by_plan_that_reads_it(store, pairs):
    store.commit(replace={"table": pairs((1, "a"), (2, "b"))})
    original_df = store.read("table")
    store.commit(replace={"table": original_df.filter("key = 2")})
    assert rows(store.read("table")) == [(2, "b")] and original_df.count() == 2


def test_initial_rows_are_copied_only_on_first_append(spark, tmp_path, pairs):
    for key in (1, 2):
        store = TableStore(spark, str(tmp_path), {"table": pairs((0, "initial"))})
        store.commit(append={"table": pairs((key, "dropped")).drop("value")})
    assert sorted(rows(store.read("table"))) == [(0, "initial"), (1, None), (2, None)]


def test_appending_unknown_column_raises(store, pairs):
    store.commit(replace={"table": pairs().drop("value")})
    with pytest.raises(ValueError, match="value"):
        store.commit(append={"table": pairs((1, "would be lost"))})


def test_upserts_replace_all_rows_per_key_and_are_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_PARTS", 2)
    expected = {}
    for batch_id in range(6):
        rows_by_key = {
            key: [(key, f"{batch_id}.{n}") for n in range(1 + batch_id % 2)]
            for key in (batch_id % 4, 9 - batch_id)
        }
        upsert = Upsert(
            pairs(*sum(rows_by_key.values(), [])),
            ["key"],
            removed=pairs((11 - batch_id,), (batch_id % 4,)),
        )
        store.commit(upsert={"table": upsert}, append={"log": pairs((batch_id, "x"))})
        expected |= {11 - batch_id: []} | rows_by_key
        assert to_multiset(rows(store.read("table"))) == to_multiset(
            sum(expected.values(), [])
        )
        assert to_multiset(
            rows(store.read_matching("table", pairs((0,), (0,)).select("key")))
        ) == to_multiset(expected[0])
        assert len(store.folders("table")) == len(store.folders("log")) <= 3
        assert store.read("log").count() == batch_id + 1 and rows(
            store.read_written("log", batch_id + 1)
        ) == [(batch_id, "x")]


def test_deleted_rows_stay_deleted_after_later_commits(store, pairs):
    store.commit(replace={"table": pairs((1, "a"), (2, "b"), (None, "old"))})
    store.commit(upsert={"table": Upsert(pairs(), ["key"], removed=pairs((1,)))})
    store.commit(upsert={"table": Upsert(pairs((None, "new")), ["key"])})
    store.commit(append={"table": pairs((3, "c"))})
    assert to_multiset(rows(store.read("table"))) == to_multiset(
        [(2, "b"), (3, "c"), (None, "new")]
    )
    assert rows(store.read_written("table", 4)) == [(3, "c")]


def test_commit_changes_writes_only_changed_rows(spark, store):
    store.commit(
        replace={
            "fines": make_df(
                spark, "fines", [{"fine_id": n, "status": "unpaid"} for n in range(100)]
            )
        }
    )
    commit_changes(store, {"fines": pay_fines(store.read("fines"))})
    fines = store.read("fines")
    commit_changes(
        store,
        {"fines": Change(fines.filter("fine_id < 98"), fines.filter("fine_id >= 98"))},
    )

    assert [
        spark.read.parquet(folder).count() for folder in store.folders("fines")
    ] == [100, 1, 2]
    expected = [(0, "paid"), *((n, "unpaid") for n in range(1, 98))]
    assert sorted(rows(store.read("fines"), "fine_id", "status")) == expected
    assert "BroadcastHashJoin" in physical_plan(store.read("fines"))


@pytest.fixture(scope="module")
def both_ways(request, spark, awkward_dir, tmp_path_factory):
    """Run each job against an empty store and a store preloaded with its input, and return the tables from both."""
    root = tmp_path_factory.mktemp("changes")

    def run_job(name):
        JOBS[name](spark, awkward_dir, str(root / name / "new"))
        rewritten_tables = read_stored_tables(spark, root / name / "new")
        preloaded_store = TableStore(spark, str(root / name / "filled"))
        preloaded_store.commit(
            replace=scan_tables(
                spark, awkward_dir, *rewritten_tables.keys() & COLUMNS.keys()
            )
        )
        JOBS[name](spark, awkward_dir, preloaded_store.root)
        return rewritten_tables, read_stored_tables(spark, preloaded_store.root)

    return submit_all(run_job, get_selected_names(request))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "apply_desk_requests",
            "cascade_delete",
            "close_lending_day",
            "delete_librarians",
        ),
        *(
            "merge_student_accounts",
            "refresh_review_store",
            "run_lending_script",
            "upsert_students",
        ),
    ],
)
def test_incremental_write_matches_full_rewrite(name, both_ways):
    rewritten_tables, incremental_tables = both_ways[name].result()
    assert incremental_tables == rewritten_tables


@pytest.mark.parametrize("pushed_keys", [0, 1000])
def test_filter_by_keys_handles_special_characters(pairs, monkeypatch, pushed_keys):
    monkeypatch.setattr(joins, "PUSHED_KEYS", pushed_keys)
    texts = ["", "it's", "\\", "${x}", "é\n", None, "other"]
    keys_df = pairs(*enumerate(texts[:-1])).select("value")
    assert sorted(
        rows(joins.filter_by_keys(pairs(*enumerate(texts)), keys_df), "key")
    ) == [(0,), (1,), (2,), (3,), (4,)]


def test_temporary_tables_are_deleted_unless_retained(spark, pairs):
    with temporary_tables(spark) as retain:
        temp_df = write_scratch(pairs((1, "a")))
        retained_df = retain(temp_df)
    assert rows(retained_df) == [(1, "a")]
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )


def test_reading_unknown_table_raises(spark, store, empty_dir):
    with pytest.raises(KeyError):
        store.read("authors")
    with pytest.raises(AnalysisException):
        scan_table(spark, empty_dir, "authors")


def test_undeclared_table_schema_is_inferred_from_files(spark, tmp_path, pairs):
    pairs((1, "Ng")).write.parquet(str(tmp_path / "authors.parquet"))
    assert rows(scan_table(spark, str(tmp_path), "authors")) == [(1, "Ng")]


def test_export_writes_json_lines_with_nulls_and_overwrites_previous_export(
    spark, tmp_path, pairs
):
    export_json(spark, {"table": pairs((9, "earlier"))}, str(tmp_path))
    values = [(1, None), (2, ""), (3, ' "a"\\\r\n🌍 ')]
    export = export_json(spark, {"table": pairs(*values).orderBy("key")}, str(tmp_path))
    (folder,) = export.folders("table")
    lines = [
        line
        for file in sorted(Path(folder).glob("*.json"))
        for line in file.read_bytes().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        {"key": key, "value": value} for key, value in values
    ]
    assert to_multiset(rows(export.read("table"))) == to_multiset(values)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)
