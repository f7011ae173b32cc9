"""Model training and scoring jobs. Those with a ``cutoff`` return the actual outcome alongside each prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from carrel.functions.text import is_blank
from carrel.models import (
    book_category,
    late_returns,
    loan_demand,
    rating_bias,
    recommendations,
    segments,
    text_rating,
    themes,
)
from carrel.plans.dates import TODAY, TRAINING_CUTOFF
from carrel.sources.store import TableStore
from carrel.sources.tables import scan_table, scan_tables

# Hold out one in every N labelled books from training, so that accuracy can be measured on every run.
HOLD_OUT_EVERY = 5


def _split_by_cutoff(
    rows: DataFrame, date_column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those before the cutoff date and those on or after it."""
    return rows.filter(f"{date_column} < DATE '{cutoff}'"), rows.filter(
        f"{date_column} >= DATE '{cutoff}'"
    )


def predict_late_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on loans due before the cutoff, and predict the late-return probability of loans borrowed since."""
    train_df, test_df = _split_by_cutoff(
        scan_table(spark, data_dir, "loans"), "borrowed_on", cutoff
    )
    students, books = scan_tables(spark, data_dir, "students", "books").values()
    store = TableStore(spark, output_dir)
    late_returns.train(
        train_df.filter(f"due_on < DATE '{cutoff}'"), students, books, store
    )
    return late_returns.score(test_df, students, books, store).selectExpr(
        "loan_id",
        "late_probability",
        f"IF(due_on < DATE '{today}', {late_returns.IS_LATE}, NULL) AS ran_late",
    )


def recommend_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Publish ten recommendations of unread books per student, based on loans before the cutoff."""
    train_df, _ = _split_by_cutoff(
        scan_table(spark, data_dir, "loans"), "borrowed_on", cutoff
    )
    recommendations_df = recommendations.recommend_books(
        train_df, **scan_tables(spark, data_dir, "students", "books")
    )
    store = TableStore(spark, output_dir)
    store.commit(replace={"recommendations": recommendations_df})
    return store.read("recommendations")


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating adjusted for reviewer bias, with shrinkage for books with few reviews."""
    return rating_bias.bias_adjusted_ratings(scan_table(spark, data_dir, "reviews"))


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit book and reviewer biases on reviews before the cutoff, and predict the ratings of later reviews."""
    train_df, test_df = _split_by_cutoff(
        scan_table(spark, data_dir, "reviews"), "created_at", cutoff
    )
    store = TableStore(spark, output_dir)
    rating_bias.train(train_df, store)
    return rating_bias.score(test_df, store).select(
        "review_id", "rating", "predicted_rating"
    )


def rating_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict ratings from review text from the cutoff onward, to detect ratings that contradict the text."""
    train_df, test_df = _split_by_cutoff(
        scan_table(spark, data_dir, "reviews").filter(~is_blank("text")),
        "created_at",
        cutoff,
    )
    store = TableStore(spark, output_dir)
    text_rating.train(train_df, store)
    return text_rating.score(test_df, store).select(
        "review_id", "rating", "implied_rating"
    )


def fill_book_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled books, and for a holdout set used to measure accuracy."""
    books = scan_table(spark, data_dir, "books").withColumn(
        "category", when(~is_blank("category"), col("category"))
    )
    train_filter = f"category IS NOT NULL AND book_id % {HOLD_OUT_EVERY} != 0"
    store = TableStore(spark, output_dir)
    book_category.train(books.filter(train_filter), store)
    scored = book_category.score(books.filter(f"NOT ({train_filter})"), store)
    return scored.select("book_id", "category", "predicted_category")


def borrower_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Group borrowers into five segments by loan volume, punctuality and recency."""
    return segments.borrower_segments(
        **scan_tables(spark, data_dir, "loans", "students"), today=today
    )


def forecast_loan_demand(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 184
) -> DataFrame:
    """Forecast daily checkouts per category for ``days`` days from the cutoff (six months by default)."""
    tables = scan_tables(spark, data_dir, "loans", "books")
    return loan_demand.backtest_forecast(
        **tables, first_day=cutoff, last_day=cutoff + timedelta(days - 1)
    )


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring positive and negative themes from each book's reviews."""
    return themes.review_themes(**scan_tables(spark, data_dir, "reviews", "books"))
