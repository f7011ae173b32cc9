"""Predict a book's category from its title and author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    concat,
    desc,
    expr,
    lit,
)

from carrel.functions.text import ascii_lower, strip_to_null, tokenize
from carrel.models import naive_bayes
from carrel.sources.store import TableStore


def _tokenize_book() -> Column:
    """Tokenize the title and append the author's full name as a single token."""
    author_token = concat(lit("by "), ascii_lower(strip_to_null("author")))
    return array_compact(array_append(tokenize("title"), author_token)).alias("tokens")


def train(books: DataFrame, store: TableStore) -> None:
    """Train on books that have a category, and save the model."""
    majority_row = (
        books.groupBy("category").count().orderBy(desc("count"), "category").first()
    )
    store.commit(
        replace={
            "category_words": naive_bayes.fit(
                books.select(_tokenize_book(), expr("category AS label"))
            )
        },
        marks={"commonest_category": majority_row.category if majority_row else None},
    )


def score(books: DataFrame, store: TableStore) -> DataFrame:
    """Add ``predicted_category``: the most likely category, or the majority class if no token is in the vocabulary."""
    predictions_df = (
        naive_bayes.compute_log_scores(
            books.select("book_id", _tokenize_book()),
            store.read("category_words"),
            "book_id",
        )
        .groupBy("book_id")
        .agg(expr("min(struct(-score, label)).label AS likeliest"))
    )
    predicted = coalesce("likeliest", lit(store.marks["commonest_category"]))
    return books.join(predictions_df, "book_id", "left").select(
        *books.columns, predicted.alias("predicted_category")
    )
