"""Star rating prediction from review text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from carrel.functions.text import tokenize
from carrel.models import naive_bayes
from carrel.models.rating_bias import NEUTRAL_RATING
from carrel.operators.joins import repartition_if_few_files
from carrel.sources.store import TableStore


def train(reviews: DataFrame, store: TableStore) -> None:
    """Fit a naive Bayes model that predicts star ratings from review tokens, and save it to the store."""
    reviews = repartition_if_few_files(reviews, "review_id")
    documents = reviews.select(
        tokenize("text").alias("tokens"), expr("greatest(1, least(5, rating)) AS label")
    )
    mean_rating = documents.agg(avg("label")).first()[0]
    store.commit(
        replace={"rating_words": naive_bayes.fit(documents)},
        marks={"mean_text_rating": mean_rating or NEUTRAL_RATING},
    )


def score(reviews: DataFrame, store: TableStore) -> DataFrame:
    """Add ``implied_rating``: the expected rating given the text, or the training mean if no token is in the vocabulary."""
    documents = repartition_if_few_files(reviews, "review_id").select(
        "review_id", tokenize("text").alias("tokens")
    )
    odds_expr = f"exp((each.score - scores[0].score) / {naive_bayes.LOG_SCALE})"
    expected_ratings = (
        naive_bayes.compute_log_scores(
            documents, store.read("rating_words"), "review_id"
        )
        .groupBy("review_id")
        .agg(expr("sort_array(collect_list(struct(score, label)), false) AS scores"))
        .selectExpr(
            "review_id",
            f"aggregate(scores, 0D, (total, each) -> total + each.label * {odds_expr})"
            f" / aggregate(scores, 0D, (total, each) -> total + {odds_expr}) AS stars",
        )
    )
    implied_rating = F.round(coalesce("stars", lit(store.marks["mean_text_rating"])), 6)
    return reviews.join(expected_ratings, "review_id", "left").select(
        *reviews.columns, implied_rating.alias("implied_rating")
    )
