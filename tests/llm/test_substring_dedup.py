"""Tests that substring deduplication matches a brute-force reference that indexes every sliding window."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from carrel.llm import substring_dedup
from carrel.llm.frames import broadcast_model
from carrel.llm.gram_order import build_ngram_order
from carrel.llm.substring_dedup import drop_repeated_passages, remove_repeated_passages
from tests.helpers import to_multiset, rows
from tests.llm.corpora import make_documents, random_passage


def brute_force_dedup(docs, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
        )
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_brute_force(spark, docs, window):
    actual = rows(
        remove_repeated_passages(make_documents(spark, docs), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert to_multiset(
        (*row[:3], (row[3] or "").encode().split()) for row in actual
    ) == to_multiset(brute_force_dedup(docs, window))


@pytest.mark.parametrize(
    ("window", "crowded_level"), [(50, 8), (50, 1), (7, 2), (1, 8)]
)
def test_matches_brute_force_on_documents_with_shared_passages(
    scattered_spark, monkeypatch, window, crowded_level
):
    monkeypatch.setattr(substring_dedup, "CROWDED_LEVEL", crowded_level)
    rng = random.Random(window)
    pool = [
        random_passage(length, seed)
        for seed, length in enumerate([3, 20, 49, 50, 51, 130])
    ] + ["la " * 70, "a b " * 40]
    passages_per_doc = [
        [rng.choice([*pool, random_passage(9, rng.random())]) for _ in range(4)]
        for _ in range(120)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(passages) for passages in passages_per_doc
    ]
    assert_matches_brute_force(
        scattered_spark, list(zip(rng.sample(range(-50, 10**12), 120), texts)), window
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    shared = random_passage(60, 1)
    long_text = random_passage(200_000, 2)
    docs = [
        (None, shared),
        (5, shared),
        (5, shared),
        (5, f"x {shared}"),
        (6, None),
        (7, ""),
        (8, " \n"),
        (9, long_text),
    ]
    docs += [
        (10, f"{shared} y"),
        (10, random_passage(70, 3)),
        (11, f"{long_text[-900:]} z"),
        (12, f"{random_passage(60, 4)} " * 3),
    ]
    assert_matches_brute_force(spark, docs, 50)


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    docs = make_documents(
        spark, ["a b c", "x\n\na  b c\ty\n z", "a b\nc", None, "q a b c "]
    )
    docs = docs.withColumns({"n_removed": lit("mine"), "spans": lit(1), "row": lit(2)})
    deduplicated = drop_repeated_passages(docs, 3)
    assert deduplicated.dtypes == docs.dtypes
    assert dict(rows(deduplicated, "doc_id", "text")) == {
        0: "a b c",
        1: "x\n\ny\n z",
        3: None,
        4: "q",
    }
    assert (2, 3, 1) in rows(
        remove_repeated_passages(docs, 3), "doc_id", "n_removed", "spans"
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_documents(spark, []))) == []


def test_shuffle_volume_is_bounded_and_boilerplate_does_not_skew_buckets(spark):
    shared_line = random_passage(12, "line")
    boilerplate = random_passage(80, "notice") + " a b" * 100
    texts = [
        f"{random_passage(200, seed)} {shared_line} {random_passage(200, -seed)} {boilerplate}"
        for seed in range(1, 301)
    ]
    ngram_order = broadcast_model(
        docs := make_documents(spark, texts),
        build_ngram_order(docs, 4, fold_case=False),
    )
    batch = pa.record_batch(
        {"doc_id": range(300), "text_hash": [0] * 300, "text": texts}
    )
    runs = pa.Table.from_batches(
        substring_dedup._pack_runs([batch], 50, ngram_order, b"", 8)
    ).drop_null()
    assert sum(runs["n_words"].to_pylist()) < 3.5 * 300 * 412
    assert max(Counter(runs["bucket"].to_pylist()).values()) < 10
