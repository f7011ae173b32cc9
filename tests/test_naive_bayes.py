"""Naive Bayes scores match the formula for any token lookup strategy, and frequent tokens do not cause skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from carrel import session
from carrel.models import naive_bayes
from carrel.scratch import write_scratch
from tests.helpers import make_df, rows, get_shuffle_row_counts


def test_task_size_is_bounded_for_token_in_every_document_and_label(
    scattered_spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5000)
    documents = scattered_spark.range(2000).selectExpr(
        "id", "array('the', string(id)) AS tokens", "id % 40 AS label"
    )
    scores = naive_bayes.compute_log_scores(
        documents, write_scratch(naive_bayes.fit(documents)), "id"
    )
    partition_sizes = [
        size for _, size in rows(scores.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 * 40 and max(partition_sizes) <= 1.5 * 5000
    assert max(get_shuffle_row_counts(scores)) <= 2 * 2000


@pytest.mark.parametrize("common_rows", [0, 20, 1000])
def test_scores_are_independent_of_common_token_threshold(
    spark, monkeypatch, common_rows
):
    monkeypatch.setattr(naive_bayes, "COMMON_ROWS", common_rows)
    rng = random.Random(12)
    texts = [
        " ".join(str(rng.randrange(5 + doc_id)) for _ in range(doc_id % 7))
        for doc_id in range(80)
    ] + [None]
    documents = make_df(spark, "id int, text string", enumerate(texts)).selectExpr(
        "id", "split(text, ' ') AS tokens", "id % 4 AS label"
    )
    model = write_scratch(naive_bayes.fit(documents.filter("id < 50")))

    expected = Counter()
    for token, label, token_weight, prior, token_penalty in rows(model):
        for doc_id, tokens in enumerate(set(text.split(" ")) for text in texts[:-1]):
            if token in tokens:
                expected.setdefault(
                    (doc_id, label), prior - len(tokens) * token_penalty
                )
                expected[doc_id, label] += token_weight
    actual = rows(naive_bayes.compute_log_scores(documents, model, "id"))
    assert sorted(actual) == sorted((*pair, score) for pair, score in expected.items())
