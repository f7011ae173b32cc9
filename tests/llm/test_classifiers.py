"""Tests for the language, toxicity and quality classifiers on held-out texts and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from carrel.llm.labelled import sample_features
from carrel.llm.language_id import (
    identify_languages,
    train_language_profiles,
    compute_text_profiles,
)
from carrel.llm.quality import score_quality, train_quality_model
from carrel.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    junk,
    labels,
    random_passage,
    prose,
    random_words,
)


def collect_by_doc_id(scored_df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in sorted(rows(scored_df, "doc_id", *columns))
    ]


def with_conflicting_column(docs_df):
    return docs_df.withColumn("score", lit("mine"))


def test_identifies_languages(spark):
    train_rows = [
        (i, random_passage(30, i, language), language)
        for i in range(10)
        for language in SYLLABLES
    ]
    profiles = train_language_profiles(
        make_documents(
            spark,
            [*train_rows, (None, None, "xx"), (1, "123", "yy"), (1, "ka lo", None)],
        )
    )
    assert profiles.languages == list(SYLLABLES)

    cases = [
        (random_passage(5, -i, language), language)
        for i in range(1, 20)
        for language in SYLLABLES
    ]
    cases += [
        (random_passage(9, 1, "cc").upper(), "cc"),
        (f"{random_passage(500, 1)} {random_passage(200_000, 2, 'bb')}", "bb"),
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3́ \U0001f600", "und")]
    predictions = collect_by_doc_id(
        identify_languages(
            with_conflicting_column(make_documents(spark, [text for text, _ in cases])),
            profiles,
        ),
        "lang_pred",
        "score",
    )
    assert [language for language, _ in predictions] == [
        language for _, language in cases
    ]
    assert all(
        score == 0 if language == "und" else 0 < score <= 1
        for language, score in predictions
    )


def test_profiles_depend_on_character_order_but_not_on_batch():
    forward, backward, _ = compute_text_profiles(
        [b"abcdef", b"fedcba", "жук".encode()], 2048
    )
    assert abs(forward @ backward) < 0.15 and np.array_equal(
        forward, next(compute_text_profiles([b"ABCDEF"], 2048))
    )


def test_language_id_handles_empty_input_and_enforces_max_languages(spark):
    empty_profiles = train_language_profiles(make_documents(spark, []))
    assert rows(
        identify_languages(make_documents(spark, ["a"]), empty_profiles), "lang_pred"
    ) == [("und",)]
    assert rows(identify_languages(make_documents(spark, []), empty_profiles)) == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_profiles(
            make_documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def remark(number):
    """Generate a synthetic comment. Every fourth is toxic: it has a made-up insult or a skip-gram of benign words."""
    rng = random.Random(number)
    words = random_words(30, number)
    words[rng.randrange(5)], words[rng.randrange(25, 30)] = "pond", "jump"
    if number % 8 == 0:
        words[10] = f"Grumblewort{rng.choice('aeiou')}{number}!"
    elif number % 4 == 0:
        words[10], words[12] = "jump", "pond"
    return " ".join(words)


def test_toxicity_is_learned_from_stems_and_skip_grams(spark):
    labels_df = labels(spark, [(number, int(number % 4 == 0)) for number in range(600)])
    model = train_toxicity(
        make_documents(spark, list(map(remark, range(600)))), labels_df
    )
    assert 0 < len(model.weights) < 200

    texts = [
        *map(remark, range(600, 700)),
        f"{random_passage(100_000, 1, 'bb')} {remark(800)}",
        None,
        "",
        "?",
    ]
    scores = collect_by_doc_id(
        score_toxicity(with_conflicting_column(make_documents(spark, texts)), model),
        "score",
    )
    assert [score >= 0.3 for score in scores] == [
        number % 4 == 0 for number in range(len(texts))
    ]
    assert all(0 <= score <= 1 for score in scores)


def test_toxicity_distinguishes_long_stem_from_benign_words_with_same_prefix(spark):
    def make_text(number):
        """Generate a text. Every fourth has a made-up insult; the rest have a benign word with the same 6-letter prefix."""
        return f"{random_passage(20, number)} {'snarlblat' if number % 4 == 0 else 'snarlberry'}{number}"

    labels_df = labels(spark, [(number, int(number % 4 == 0)) for number in range(200)])
    model = train_toxicity(
        make_documents(spark, list(map(make_text, range(200)))), labels_df
    )
    scores = collect_by_doc_id(
        score_toxicity(
            make_documents(spark, list(map(make_text, range(200, 260)))), model
        ),
        "score",
    )
    assert [score >= 0.3 for score in scores] == [
        number % 4 == 0 for number in range(60)
    ]


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    train_texts = [junk(4, i) if i % 3 == 0 else prose(4, i) for i in range(300)]
    model = train_quality_model(
        make_documents(spark, train_texts),
        labels(spark, [(i, int(i % 3 > 0)) for i in range(300)]),
    )
    assert model.coupling > 0

    good_text = prose(6, "good")
    bad_text = junk(6, "bad")
    texts = [
        f"{good_text}\n\n{bad_text}",
        None,
        " \n",
        prose(5000, 1),
        *(generate(3, -n) for n in range(1, 30) for generate in (junk, prose)),
    ]
    (mixed_score, line_scores), *other_results = collect_by_doc_id(
        score_quality(with_conflicting_column(make_documents(spark, texts)), model),
        "score",
        "line_scores",
    )
    assert (
        len(line_scores) == 12
        and min(line_scores[:5]) > 0.9
        and max(line_scores[7:]) < 0.1
    )
    assert mixed_score == pytest.approx(
        np.average(
            line_scores, weights=[len(line) for line in texts[0].split("\n") if line]
        )
    )
    assert other_results[:2] == [(0, []), (0, [])]
    assert [score >= 0.7 for score, _ in other_results[2:]] == [
        True,
        *[False, True] * 29,
    ]


def test_classifiers_without_labels(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(None, "Some text."), (None, "Some text.")])
    toxicity_model = train_toxicity(empty_df, labels(spark, []))
    quality_model = train_quality_model(docs_df, labels(spark, [(None, 0)]))
    assert rows(score_toxicity(docs_df, toxicity_model), "score") == [(0.5,), (0.5,)]
    assert all(
        score > 0.7 for (score,) in rows(score_quality(docs_df, quality_model), "score")
    )
    assert rows(
        score_quality(make_documents(spark, [None]), quality_model), "score"
    ) == [(0,)]
    assert (
        rows(score_toxicity(empty_df, toxicity_model))
        == rows(score_quality(empty_df, quality_model))
        == []
    )


def test_training_sample_is_bounded_and_balanced(spark):
    docs_df = make_documents(
        spark,
        [
            *(f"text {i:03}" for i in range(200)),
            (0, "text 000"),
            (200, None),
            (201, "x"),
        ],
    )
    labels_df = labels(
        spark, [*((i, int(i < 4)) for i in range(201)), (0, 0), (201, None)]
    )
    sample = sample_features(
        docs_df,
        labels_df,
        col("text"),
        length("text"),
        max_rows=40,
        max_size=2 * 8 * 10,
    )
    assert np.bincount(sample.labels).tolist() == [
        10,
        4,
    ] and sample.prior_correction == pytest.approx(np.log(11 / 197))
