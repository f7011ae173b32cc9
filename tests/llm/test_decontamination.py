"""Tests that winnowing matches a brute-force n-gram search and uses no Python UDFs."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from carrel.llm.decontamination import drop_contaminated, mark_contamination, winnow
from tests.helpers import to_multiset, make_df, on_computing, physical_plan, rows
from tests.llm.corpora import make_documents, random_passage, random_words


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = split(text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + 10], set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        doc_words = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[doc_words[start : start + length]]
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def assert_matches_brute_force(spark, docs, items):
    marked_df = mark_contamination(
        make_documents(spark, docs), make_benchmark(spark, items)
    )
    assert to_multiset(
        rows(marked_df, "doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(brute_force_contamination(docs, items))


def test_detects_overlap_with_items_of_varying_length(scattered_spark, join_strategy):
    rng = random.Random(0)
    items = [random_words(length, length) for length in (*range(1, 13), 30, 31)] + [
        ["la"] * 14,
        ["a", "b"] * 9,
    ]

    def random_fragment():
        item = rng.choice(items)
        return rng.choice(
            [
                item,
                item * 3,
                item[rng.randint(0, 3) :][: rng.randint(8, 12)],
                random_words(9, rng.random()),
            ]
        )

    texts = [
        rng.choice([" ", ", ", "_\n"]).join(
            random_fragment() + random_fragment() + random_fragment()
        )
        for _ in range(200)
    ]
    docs = [
        (doc_id, rng.choice([text, text.upper()])) for doc_id, text in enumerate(texts)
    ]
    assert_matches_brute_force(
        scattered_spark,
        docs,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )


def test_edge_case_rows(spark):
    item = random_passage(15, 1)
    accented_item = random_passage(12, 2, "bb")
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, accented_item),
        (3, None),
        (4, "?!"),
        (None, random_passage(10, 3)),
    ]
    docs = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, accented_item.upper()),
        (4, accented_item),
        (4, accented_item),
    ]
    docs += [
        (4, "other"),
        (5, random_passage(10, 3)),
        (6, f"{random_passage(100_000, 4)} {item} {accented_item}"),
    ]
    assert_matches_brute_force(spark, docs, items)


def test_reports_spans_and_handles_column_name_conflicts(spark):
    item = random_passage(12, 1)
    docs_df = make_documents(spark, [f"x {item} y z {item}", "clean"]).withColumns(
        {"row": lit(1), "n_hit": lit("mine")}
    )
    benchmark_df = make_benchmark(spark, [(1, item)]).withColumn("doc_id", lit(0))
    expected_spans = [{"first": 2, "last": 13}, {"first": 16, "last": 27}]
    assert sorted(
        rows(
            mark_contamination(docs_df, benchmark_df), "doc_id", "row", "n_hit", "spans"
        )
    ) == [(0, 1, 24, expected_spans), (1, 1, 0, [])]
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id", "n_hit") == [
        (1, "mine")
    ]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_input(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_winnowing_keeps_about_a_third_of_hashes(spark):
    assert winnow(
        make_documents(spark, [random_passage(6000, 1)]), 10
    ).count() == pytest.approx(2000, rel=0.1)


def test_winnowing_hashes_words_once_and_does_not_copy_spans(spark):
    plan = physical_plan(
        winnow(make_documents(spark, ["a b"]), 10).where("fingerprint IS NOT NULL")
    )
    assert plan.count("xxhash64(") == plan.count("regexp_extract_all(") == 1
    assert "slice(" not in plan and "arrays_zip(" not in plan


def test_tokenization_distinguishes_delimiters_from_word_characters(spark):
    docs = [
        (code_point, f"a{chr(code_point)}b")
        for code_point in (*range(0x180), 0x2003, 0x1F600)
    ]
    assert_matches_brute_force(
        spark, [*docs, (None, None), (None, " a b "), (1, "..."), (1, "")], [(1, "a b")]
    )


def test_long_window_requires_full_match(spark):
    item = random_words(60, 1)
    docs_df = make_documents(
        spark,
        [
            " ".join(["x", *fragment, "y"])
            for fragment in (item[:49], item[7:57], item[10:], item)
        ],
    )
    marked_df = mark_contamination(
        docs_df, make_benchmark(spark, [(1, " ".join(item))]), window=50
    )
    assert sorted(rows(marked_df, "doc_id", "n_hit")) == [
        (0, 0),
        (1, 50),
        (2, 50),
        (3, 60),
    ]


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    on_computing(monkeypatch, captured_dfs.append)
    captured_dfs.append(
        mark_contamination(
            make_documents(spark, ["a b"]), make_benchmark(spark, [(1, "a")])
        )
    )
    assert len(captured_dfs) > 3 and not re.search(
        "Python|InPandas|InArrow", "".join(map(physical_plan, captured_dfs))
    )
