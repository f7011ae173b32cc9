"""Test the substring and similarity joins against brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql.functions import col

from carrel.operators import joins
from carrel.operators.similarity import choose_bands, find_similar_texts
from carrel.operators.substring import contains_pattern, substring_join
from tests.helpers import to_multiset, make_df, rows, trigram_similarity


def contains(text, pattern):
    return re.search(
        "".join({"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern),
        text,
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.BROADCAST_BYTES, 5000, -1],
    ids=["broadcast", "mixed", "shuffle"],
)
def test_substring_join_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    texts = ["", "a" * 300] + [
        "".join(rng.choices("aaab é🌍%_\\.\n", k=rng.randrange(40))) for _ in range(150)
    ]
    patterns = {"", "%", "_", "__%_", "_" * 301, "a" * 20, "zzz"}
    for source_text in texts * 3:
        start = rng.randrange(len(source_text) + 1)
        substring = source_text[start : start + rng.choice([1, 2, 3, 5, 9, 18, 30])]
        patterns.add(
            "".join(
                char if rng.random() > 0.1 else rng.choice("%_b") for char in substring
            )
        )

    matches_df = substring_join(
        make_df(spark, "pattern string", [(pattern,) for pattern in [*patterns, None]]),
        make_df(spark, "id int, text string", enumerate([*texts, None])),
    )
    expected = [
        (pattern, text_id)
        for pattern in patterns
        for text_id, text in enumerate(texts)
        if contains(text, pattern)
    ]
    assert to_multiset(rows(matches_df, "pattern", "id")) == to_multiset(expected)


def test_substring_join_matches_only_rows_with_same_join_key(spark):
    patterns_df = make_df(spark, "kind int, pattern string", [(1, "ab"), (2, "%")])
    texts_df = make_df(spark, "kind int, text string", [(1, "cab"), (2, "dab")])
    matches_df = substring_join(patterns_df, texts_df, on=["kind"])
    assert sorted(rows(matches_df, "kind", "pattern", "text")) == [
        (1, "ab", "cab"),
        (2, "%", "dab"),
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = make_df(
        spark,
        "text string, pattern string",
        [("a" * 5000, "a%" * 200 + "b"), ("a" * 5000 + "b", "a%" * 200 + "b")],
    )
    assert rows(df.select(contains_pattern(col("text"), col("pattern")))) == [
        (False,),
        (True,),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_find_similar_texts_has_no_false_positives_and_high_recall(
    spark, join_strategy, threshold
):
    rng = random.Random(3)
    texts = ["", "ab", "abc"] + [
        "".join(rng.choices("abcdefgh", k=rng.randrange(8, 40))) for _ in range(300)
    ]
    probes = {"ab", "abc"} | {
        "".join(char if rng.random() > 0.05 else "x" for char in text)
        for text in texts * 2
    }
    scored_pairs = [
        (probe, text, trigram_similarity(probe, text))
        for probe in probes
        for text in set(texts)
    ]
    expected = {pair for pair in scored_pairs if pair[2] >= threshold}

    actual = rows(
        find_similar_texts(
            make_df(spark, "probe string", [(probe,) for probe in probes]),
            make_df(spark, "text string", [(text,) for text in texts * 2]),
            threshold,
        )
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 200


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_choose_bands_rejects_out_of_range_thresholds(threshold):
    with pytest.raises(ValueError):
        choose_bands(threshold, 0.01)
