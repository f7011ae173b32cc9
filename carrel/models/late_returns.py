"""Predict, at checkout, the probability that a loan will be returned late.

The borrower, the book and the loan duration are each target-encoded as a shift in the log-odds of lateness
from the base rate. So are the borrower's major and year and the book's category, which are all that is
known about a new student or book. A logistic regression combines the encoded features.
"""

from collections.abc import Mapping
from functools import partial
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, datediff, exp, expr, lit, lower

from carrel.concurrency import run_concurrently
from carrel.functions.text import strip
from carrel.scratch import write_scratch
from carrel.sources.store import TableStore

IS_LATE = "(returned_on IS NULL OR returned_on > due_on)"
FEATURE_COLUMNS = (
    "student_id",
    "book_id",
    "loan_days",
    "major",
    "year_of_study",
    "category",
)

# Each encoding is smoothed with this many pseudo-loans at the base rate, so values with few loans have little effect.
PRIOR_LOANS = 5


def _join_feature_columns(
    loans: DataFrame, students: DataFrame, books: DataFrame
) -> DataFrame:
    """Add the feature columns to ``loans``. A missing major, year or category is treated as a separate value."""
    return (
        loans.join(
            students.select("student_id", "major", "year_of_study"),
            "student_id",
            "left",
        )
        .join(books.select("book_id", "category"), "book_id", "left")
        .withColumns({name: lower(strip(name)) for name in ("major", "category")})
        .fillna({"major": "", "year_of_study": 0, "category": ""})
        .withColumn("loan_days", datediff("due_on", "borrowed_on"))
    )


def _log_odds_shift(late_count: str, loan_count: str, base_rate: float) -> Column:
    """Return the smoothed log-odds shift for ``late_count`` late loans out of ``loan_count``; 0 without history."""
    odds = f"({late_count} + {PRIOR_LOANS * base_rate:e}) / ({loan_count} - {late_count} + {PRIOR_LOANS * (1 - base_rate):e})"
    return expr(f"coalesce(ln({odds}) - {log(base_rate / (1 - base_rate)):e}, 0)")


def train(
    loans: DataFrame, students: DataFrame, books: DataFrame, store: TableStore
) -> None:
    """Train on loans whose outcome is known, and save the per-feature counts and the regression weights."""
    history = write_scratch(
        _join_feature_columns(loans, students, books).selectExpr(
            *FEATURE_COLUMNS, f"int({IS_LATE}) AS label"
        )
    )
    loan_count, late_count = history.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    base_rate = (late_count + 1) / (loan_count + 2)

    def count_outcomes(feature: str) -> DataFrame:
        counts = (
            expr(f"sum(label) AS {feature}_late"),
            expr(f"count(*) AS {feature}_loans"),
        )
        return write_scratch(history.groupBy(feature).agg(*counts))

    counts_by_feature = dict(
        zip(
            FEATURE_COLUMNS,
            run_concurrently(
                store.spark,
                *(partial(count_outcomes, feature) for feature in FEATURE_COLUMNS),
            ),
        )
    )
    intercept = log(base_rate / (1 - base_rate))
    weights = [0.0] * len(FEATURE_COLUMNS)
    if 0 < late_count < loan_count:
        regression = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = regression.fit(
            _build_training_examples(history, counts_by_feature, base_rate)
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()

    parameters = {
        "base_rate": base_rate,
        "intercept": intercept,
        "weights": dict(zip(FEATURE_COLUMNS, weights)),
    }
    store.commit(
        replace={
            f"lateness_by_{feature}": counts_df
            for feature, counts_df in counts_by_feature.items()
        },
        marks={"lateness_model": parameters},
    )


def _build_training_examples(
    history: DataFrame, counts_by_feature: Mapping[str, DataFrame], base_rate: float
) -> DataFrame:
    """Build each loan's features by leave-one-out encoding, since its own outcome is unknown at checkout."""
    for feature, counts_df in counts_by_feature.items():
        history = history.join(counts_df, feature)
    shifts = (
        _log_odds_shift(f"({name}_late - label)", f"({name}_loans - 1)", base_rate)
        for name in FEATURE_COLUMNS
    )
    examples_df = write_scratch(history.select("label", array(*shifts).alias("shifts")))
    return examples_df.withColumn("features", array_to_vector("shifts"))


def score(
    loans: DataFrame, students: DataFrame, books: DataFrame, store: TableStore
) -> DataFrame:
    """Add ``late_probability``. It does not depend on the loan's ``returned_on``."""
    model = store.marks["lateness_model"]
    features_df = _join_feature_columns(loans, students, books)
    log_odds = lit(model["intercept"])
    for feature, weight in model["weights"].items():
        features_df = features_df.join(
            store.read(f"lateness_by_{feature}"), feature, "left"
        )
        log_odds += (
            _log_odds_shift(f"{feature}_late", f"{feature}_loans", model["base_rate"])
            * weight
        )
    return features_df.select(
        *loans.columns, (1 / (1 + exp(-log_odds))).alias("late_probability")
    )
