"""Tests that token counts are exact, probabilities sum to one, and the HMM beats the unigram baseline on held-out text."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from carrel.llm.language_model import score_documents, train_language_model
from tests.helpers import rows
from tests.llm.corpora import SYLLABLES, make_documents, random_passage


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_corpus(docs_per_language, seed):
    return [
        random_passage(60, f"{seed}{i}", language)
        for i in range(docs_per_language)
        for language in SYLLABLES
    ]


@pytest.mark.parametrize("cached_tokens", [0, 40, 1 << 19])
def test_base_scores_are_exact_for_any_broadcast_vocabulary_size(spark, cached_tokens):
    train_texts = [*make_corpus(20, "train"), None, "", "KA É", "KA É"]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = train_language_model(
        make_documents(spark, train_texts), iterations=0, cached_tokens=cached_tokens
    )
    assert (
        model.train_tokens == counts.total()
        and len(model.vocabulary.tokens) <= cached_tokens + 1
    )

    docs = [
        (None, None),
        (1, "Ka é É"),
        (1, "Ka é É"),
        (2, random_passage(9, 5)),
        (3, train_texts[0]),
        (4, random_passage(40_000, 6)),
    ]
    actual = sorted(
        rows(
            score_documents(
                make_documents(spark, docs).withColumn("row", lit(0)), model
            )
        ),
        key=lambda row: row[1],
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, text), row in zip(docs, actual, strict=True):
        train_counts = [counts[token] for token in tokens(text)]
        assert row[:3] == (
            doc_id,
            len(train_counts),
            sum(map(bool, train_counts)),
        ) and math.isfinite(row[4])
        assert row[3] == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in train_counts),
            rel=1e-11,
        )


def test_hidden_states_learn_languages(spark):
    model = train_language_model(
        make_documents(spark, make_corpus(150, "train")), states=6
    )
    mixed_language_text = " ".join(
        random_passage(1, i, "aa bb cc".split()[i % 3]) for i in range(60)
    )
    scored_df = score_documents(
        make_documents(spark, [mixed_language_text, *make_corpus(10, "held out")]),
        model,
    )
    gains = [
        gain
        for _, gain in sorted(
            rows(
                scored_df.selectExpr(
                    "doc_id", "(score - base_score) / n_tokens AS gain"
                )
            )
        )
    ]
    assert gains[0] < 0 and min(gains[1:]) > 0.1


def test_text_probabilities_sum_to_one(spark):
    model = train_language_model(
        make_documents(spark, ["a", "a", "a a", "b", *[""] * 200]),
        states=2,
        iterations=2,
    )
    texts = longest_texts = [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    total_probability = sum(
        10**score
        for (score,) in rows(
            score_documents(make_documents(spark, texts), model), "score"
        )
    )
    assert 0.999 < total_probability <= 1 + 1e-9


def test_empty_input(spark):
    model = train_language_model(make_documents(spark, []), iterations=1)
    assert rows(score_documents(make_documents(spark, []), model)) == []
    assert rows(score_documents(make_documents(spark, ["a b"]), model)) == [
        pytest.approx((0, 3, 0, 0, 0), abs=1e-12)
    ]
