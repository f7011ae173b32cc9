"""Borrower segmentation by borrowing behavior."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit

from carrel.lending.rules import late_condition
from carrel.scratch import write_scratch_with_metrics

BEHAVIOR_FEATURES = {
    "activity": "ln(loans_count)",
    "lateness": "late_loans / loans_count",
    "recency": "double(days_since)",
}

# A feature with a standard deviation below this is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def borrower_segments(
    loans: DataFrame, students: DataFrame, today: date, num_segments: int = 5
) -> DataFrame:
    """Assign a ``segment`` to every stored student with loans, using k-means on standardized behavior features."""
    borrowers, metrics = write_scratch_with_metrics(
        loans.groupBy("student_id")
        .agg(
            expr("count(*) AS loans_count"),
            expr(f"count_if({late_condition(today)}) AS late_loans"),
            expr(f"datediff(DATE '{today}', max(borrowed_on)) AS days_since"),
        )
        .join(students, "student_id", "left_semi"),
        count=count("*"),
        **{
            f"{name}_mean": expr(f"avg({feature_expr})")
            for name, feature_expr in BEHAVIOR_FEATURES.items()
        },
        **{
            f"{name}_spread": expr(f"stddev_pop({feature_expr})")
            for name, feature_expr in BEHAVIOR_FEATURES.items()
        },
    )
    if not metrics["count"]:
        return borrowers.withColumn("segment", lit(0))

    scaled_features = [
        (
            (expr(feature_expr) - metrics[f"{name}_mean"]) / metrics[f"{name}_spread"]
            if metrics[f"{name}_spread"] > _MIN_STDDEV
            else lit(0.0)
        )
        for name, feature_expr in BEHAVIOR_FEATURES.items()
    ]
    features_df = borrowers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=1, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
