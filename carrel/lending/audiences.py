"""Approximate distinct borrower counts, using sketches that can be persisted and merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, theta_sketch_agg

from carrel.functions.times import month_start
from carrel.lending.circulation import with_category
from carrel.operators.joins import fan_out
from carrel.operators.ordering import with_row_numbers

# Sketches with 2^14 entries have a standard error of 0.8%, so a 5% tolerance is six standard errors.
HLL_LG_CONFIG_K = 14


def build_monthly_borrower_sketches(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Return the loan count and a HyperLogLog ``sketch`` of student ids per category and month."""
    return (
        with_category(loans, books)
        .groupBy("category", month_start("borrowed_on").alias("month"))
        .agg(
            expr("count(*) AS loans_count"),
            hll_sketch_agg("student_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_borrowers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into loan counts and estimated borrowers per category by month, year and all time."""
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("category", "period")
        .agg(
            expr("sum(loans_count) AS loans_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS borrowers"),
        )
    )


def estimate_audience_overlap(loans: DataFrame, books: DataFrame) -> DataFrame:
    """For each pair of categories, estimate how many students borrow from either and from both.

    Loans are aggregated to one theta sketch per category, so only the sketches are self-joined.
    """
    sketches = (
        with_category(loans, books)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(theta_sketch_agg("student_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    numbered_sketches = with_row_numbers(sketches, ["category"], "place")
    sketches_a = numbered_sketches.selectExpr(
        "place AS place_a", "category AS category_a", "sketch AS sketch_a"
    )
    return (
        fan_out(numbered_sketches, "place", expr("place - 1"), "place_a")
        .join(sketches_a.hint("merge"), "place_a")
        .selectExpr(
            "category_a",
            "category AS category_b",
            "theta_sketch_estimate(theta_intersection(sketch_a, sketch)) AS shared",
            f"theta_sketch_estimate(theta_union(sketch_a, sketch, {HLL_LG_CONFIG_K})) AS in_either",
        )
        .selectExpr(
            "category_a",
            "category_b",
            "in_either",
            "least(shared, in_either) AS in_both",
        )
    )
