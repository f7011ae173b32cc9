"""Forecast daily checkouts per category as the category's level times a seasonality shared by all categories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from carrel.scratch import materialize

# Half-life of a day's weight in a category's level. The exponential decay lets the level track growth.
LEVEL_HALF_LIFE_DAYS = 120


def daily_checkouts(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Count ``checkouts`` per category and day, for books that are in ``books`` and have a category."""
    return (
        loans.join(books.filter("category IS NOT NULL"), "book_id")
        .groupBy("category", expr("borrowed_on AS day"))
        .agg(expr("count(*) AS checkouts"))
    )


def forecast_checkouts(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return a daily ``forecast`` from ``first_day`` through ``last_day`` for each category with earlier checkouts."""
    is_past = f"day < DATE '{first_day}'"
    history = history.filter(is_past)
    seasonality_df = materialize(_compute_seasonality(history, first_day, last_day))

    recency_weight = (
        f"pow(0.5, datediff(DATE '{first_day}', day) / {LEVEL_HALF_LIFE_DAYS})"
    )
    weighted_seasonality = (
        seasonality_df.filter(is_past)
        .selectExpr(f"sum({recency_weight} * shape)")
        .scalar()
    )
    return (
        history.groupBy("category")
        .agg(expr(f"sum({recency_weight} * checkouts) AS recent"))
        .select("category", try_divide("recent", weighted_seasonality).alias("level"))
        .selectExpr(
            "*", f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS day"
        )
        .join(seasonality_df, "day", "left")
        .selectExpr("category", "day", "coalesce(level * shape, 0) AS forecast")
    )


def _compute_seasonality(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """For each past and future day, multiply the mean checkouts for its day of week and for its week of year.

    Both means are smoothed with one average day, which is also the fallback for weeks missing from the history.
    """
    daily_totals = history.groupBy("day").agg(expr("sum(checkouts) AS checkouts"))
    calendar = history.selectExpr(
        "min(day) AS start",
        f"sum(checkouts) / datediff(DATE '{first_day}', min(day)) AS average",
    ).selectExpr("average", f"explode(sequence(start, DATE '{last_day}')) AS day")

    def smoothed_mean_sql(period: str) -> str:
        over_clause = f"OVER (PARTITION BY {period}(day))"
        return f"(coalesce(sum(seen) {over_clause}, 0) + average) / (count(seen) {over_clause} + 1)"

    return (
        calendar.join(daily_totals, "day", "left")
        .selectExpr(
            "day",
            "average",
            f"IF(day < DATE '{first_day}', coalesce(checkouts, 0), NULL) AS seen",
        )
        .selectExpr(
            "day",
            f"{smoothed_mean_sql('dayofweek')} * {smoothed_mean_sql('weekofyear')} AS shape",
        )
    )


def backtest_forecast(
    loans: DataFrame, books: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast from the loans before ``first_day``, and join the ``actual`` checkouts for comparison."""
    history = materialize(daily_checkouts(loans, books))
    return (
        forecast_checkouts(history, first_day, last_day)
        .join(history, ["category", "day"], "left")
        .selectExpr("category", "day", "coalesce(checkouts, 0) AS actual", "forecast")
    )
