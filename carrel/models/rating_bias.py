"""Model ratings as the global mean plus a book effect and a reviewer effect."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from carrel.concurrency import run_concurrently
from carrel.operators.linear import solve
from carrel.scratch import materialize, write_scratch_with_metrics
from carrel.sources.store import TableStore

# Default prediction when there is no training data.
NEUTRAL_RATING = 3.0


class RatingEffects(NamedTuple):
    """The ``mean`` rating, and tables of ``book_effect`` (with ``review_count``) and ``reviewer_effect``."""

    mean: float
    books: DataFrame
    reviewers: DataFrame


def fit_effects(
    reviews: DataFrame, penalty: float = 5.0, precision: float = 2e-4, steps: int = 5
) -> RatingEffects:
    """Fit book and reviewer effects by least squares with L2 regularization of strength ``penalty``.

    A reviewer's optimal effect is determined by the effects of their books, so it is eliminated by substitution,
    leaving one linear equation per book. The unknown is the book's effect times its ``mass``, the
    review count plus the penalty. The tolerances keep every effect accurate to within ``precision`` stars.
    """
    (books, mean), (reviewers, _) = run_concurrently(
        reviews.sparkSession,
        lambda: _aggregate_ratings(reviews, "book_id", "book", penalty),
        lambda: _aggregate_ratings(reviews, "reviewer", "reviewer", penalty),
    )
    edges = materialize(
        reviews.join(reviewers, "reviewer")
        .join(books, "book_id")
        .select(
            "book_node",
            "reviewer_node",
            "book_mass",
            "reviewer_mass",
            "reviewer_excess",
            "rating",
        )
    )

    equations = edges.groupBy(expr("book_node AS node")).agg(
        F.sum(expr("rating - reviewer_excess / reviewer_mass") - mean).alias(
            "constant"
        ),
        (expr("1 + sum(1 / reviewer_mass)") * (precision * penalty)).alias("tolerance"),
    )
    edges_to_reviewers = edges.selectExpr(
        "book_node AS source", "reviewer_node AS target", "1 / book_mass AS weight"
    )
    edges_to_books = edges.selectExpr(
        "reviewer_node AS source", "book_node AS target", "1 / reviewer_mass AS weight"
    )
    solution = solve(
        equations, [edges_to_reviewers, edges_to_books], steps
    ).withColumnRenamed("node", "book_node")

    book_effects = books.join(solution, "book_node").selectExpr(
        "book_id", "review_count", "value / book_mass AS book_effect"
    )
    book_effect_sum = expr("sum(value / book_mass) AS by_books")
    book_effects_by_reviewer = (
        edges.join(solution, "book_node").groupBy("reviewer_node").agg(book_effect_sum)
    )
    reviewer_effects = reviewers.join(
        book_effects_by_reviewer, "reviewer_node"
    ).selectExpr(
        "reviewer", "(reviewer_excess - by_books) / reviewer_mass AS reviewer_effect"
    )
    return RatingEffects(mean, book_effects, reviewer_effects)


def _aggregate_ratings(
    reviews: DataFrame, key: str, prefix: str, penalty: float
) -> tuple[DataFrame, float]:
    """Return each book's or reviewer's ``mass`` and ``excess`` (summed deviation from the mean rating), and that mean.

    An integer surrogate key, ``node``, stands in for the string key, which makes every later pass cheaper.
    """
    aggregated_df = reviews.groupBy(key).agg(
        expr("count(*) AS review_count"), expr("sum(rating) AS stars")
    )
    totals, metrics = write_scratch_with_metrics(
        aggregated_df.withColumn(f"{prefix}_node", monotonically_increasing_id()),
        mean=expr(f"coalesce(sum(stars) / sum(review_count), {NEUTRAL_RATING})"),
    )
    count = col("review_count")
    mean = metrics["mean"]
    derived_columns = {
        f"{prefix}_mass": count + float(penalty),
        f"{prefix}_excess": col("stars") - count * mean,
    }
    return totals.withColumns(derived_columns), mean


def bias_adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Return each book's rating, corrected for reviewer bias and shrunk toward the mean when it has few reviews."""
    effects = fit_effects(reviews)
    return effects.books.select(
        "book_id",
        "review_count",
        (col("book_effect") + effects.mean).alias("adjusted_rating"),
    )


def train(reviews: DataFrame, store: TableStore) -> None:
    """Fit the effects with a looser tolerance that is sufficient for prediction, and save them."""
    effects = fit_effects(reviews, precision=0.05, steps=3)
    store.commit(
        replace={"book_effects": effects.books, "reviewer_effects": effects.reviewers},
        marks={"mean_rating": effects.mean},
    )


def score(df: DataFrame, store: TableStore) -> DataFrame:
    """Add ``predicted_rating`` for each ``book_id`` and ``reviewer``. Unseen books and reviewers have zero effect."""
    predicted = (
        expr("coalesce(book_effect, 0) + coalesce(reviewer_effect, 0)")
        + store.marks["mean_rating"]
    )
    return (
        df.join(store.read("book_effects"), "book_id", "left")
        .join(store.read("reviewer_effects"), "reviewer", "left")
        .select(
            *df.columns,
            greatest(lit(1.0), least(lit(5.0), predicted)).alias("predicted_rating"),
        )
    )
