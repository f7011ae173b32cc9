"""Batch validation checks that behave as if each row had been submitted individually, in order.

Rows have a string ``verdict`` column that is null while they are pending. Each check sets it on
the rows it rejects and ignores rows already rejected by an earlier check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from carrel.operators.joins import flag_matches, lookup

IS_PENDING = "verdict IS NULL"


def reject_where(df: DataFrame, condition: str, verdict: str) -> DataFrame:
    """Set the verdict on pending rows that match the SQL ``condition``."""
    existing_verdict = ["verdict"] if "verdict" in df.columns else []
    return df.withColumn(
        "verdict", coalesce(*existing_verdict, when(expr(condition), verdict))
    )


def accept_remaining(df: DataFrame, verdict: str) -> DataFrame:
    """Set the verdict on all rows that are still pending."""
    return df.fillna({"verdict": verdict})


def reject_orphans(
    df: DataFrame, foreign_key: str, parent_keys_df: DataFrame, verdict: str
) -> DataFrame:
    """Reject rows whose non-null ``foreign_key`` is missing from ``parent_keys_df``, which must be distinct."""
    flagged_df = flag_matches(df, parent_keys_df, foreign_key, "_has_parent")
    return reject_where(
        flagged_df, f"{foreign_key} IS NOT NULL AND NOT _has_parent", verdict
    ).drop("_has_parent")


def reject_key_conflicts(
    df: DataFrame,
    key_cols: Sequence[str],
    order: str,
    verdict: str,
    claims: str = "true",
) -> DataFrame:
    """For each key, reject the rows that follow the first pending row satisfying ``claims``.

    ``order`` and ``claims`` are SQL expressions. Null keys never conflict. The first claim is found by
    aggregation, so heavily skewed keys are safe. ``df`` is scanned twice.
    """
    conflicts_df = (
        df.filter(IS_PENDING)
        .groupBy(*key_cols)
        .agg(
            expr(f"min(IF({claims}, {order}, NULL)) AS _first_claim"),
            expr(f"max({order}) AS _last"),
        )
        .filter("_last > _first_claim")
        .drop("_last")
    )
    return reject_where(
        lookup(df, conflicts_df, list(key_cols)), f"{order} > _first_claim", verdict
    ).select(*df.columns)
