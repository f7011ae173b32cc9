"""Tables maintained incrementally from the desk request stream and static lending tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carrel.functions.numbers import MAX_BIGINT
from carrel.lending import desk
from carrel.lending.reports import join_fines_to_loans
from carrel.lending.rules import IS_OPEN, IS_UNPAID
from carrel.operators.joins import filter_by_keys, union_all
from carrel.operators.verdicts import IS_PENDING
from carrel.plans.dates import TODAY
from carrel.scratch import materialize, write_scratch_with_metrics
from carrel.sources.schemas import key_of
from carrel.sources.store import TableStore, Upsert
from carrel.sources.tables import scan_tables, stream_table
from carrel.streaming.runner import run_available_now

_VERDICTS_SCHEMA = "book_id bigint, accepted bigint, refused bigint, holder_seq bigint, holder_student_id bigint"


def stream_checkout_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Maintain each book's accepted and refused checkout counts and its current holder.

    Requests are ordered by ``seq`` rather than arrival time, so a late request can replace a book's holder.
    Each micro-batch reads only the rows it references. A book's previously processed requests are
    re-evaluated only when its holder changes, and only those with a ``seq`` after the new holder's.
    """
    tables = scan_tables(spark, data_dir, "students", "books", "librarians", "loans")
    store = TableStore(spark, output_dir)
    table = "book_verdicts"
    processed_table = "valid_checkouts"

    def upsert_verdicts(batch_df: DataFrame, _: int) -> None:
        new_df = materialize(
            desk.filter_by_kind(
                store.unseen(batch_df, "seq", processed_table), "checkout"
            )
        )
        parent_tables = {
            name: filter_by_keys(tables[name], new_df.select(key_of(name)))
            for name in tables.keys() - {"loans"}
        }
        valid_df = desk.validate_checkouts(new_df, parent_tables, today).filter(
            IS_PENDING
        )
        open_loans_df = filter_by_keys(
            tables["loans"].filter(IS_OPEN), new_df.select("book_id")
        )
        checkouts_df = materialize(
            desk.reject_unavailable_checkouts(valid_df, open_loans_df)
        )
        if store.holds(table):
            verdicts_df = _compute_book_verdicts(
                checkouts_df,
                store.read_matching(table, checkouts_df.select("book_id")),
                store.read(processed_table),
            )
        else:
            verdicts_df = _compute_book_verdicts(
                checkouts_df,
                spark.createDataFrame([], _VERDICTS_SCHEMA),
                checkouts_df.limit(0),
            )
        store.commit(
            append={processed_table: checkouts_df.select("seq", "book_id")},
            upsert={table: Upsert(verdicts_df, ["book_id"])},
        )

    return run_available_now(
        stream_table(spark, data_dir, "desk_requests", files_per_batch),
        store,
        table,
        upsert_verdicts,
    )


def _compute_book_verdicts(
    checkouts_df: DataFrame, stored_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Update verdicts for books with new checkouts, accepting checkouts up to and including the first left open."""
    claims_df = checkouts_df.filter(f"{IS_PENDING} AND {IS_OPEN}").selectExpr(
        "book_id", "seq AS claim", "student_id AS claimant"
    )
    stored_claims_df = stored_df.selectExpr(
        "*", "holder_seq AS claim", "holder_student_id AS claimant"
    )
    books_df, metrics = write_scratch_with_metrics(
        union_all([checkouts_df.select("book_id"), claims_df, stored_claims_df])
        .groupBy("book_id")
        .agg(
            expr("coalesce(sum(accepted), 0) AS accepted_before"),
            expr("coalesce(sum(accepted + refused), 0) AS judged_before"),
            expr(f"coalesce(min(holder_seq), {MAX_BIGINT}) AS former_seq"),
            expr("min(claim) AS holder_seq"),
            expr("min_by(claimant, claim) AS holder_student_id"),
        ),
        first_change=expr(
            f"coalesce(min(IF(holder_seq < former_seq, holder_seq, NULL)), {MAX_BIGINT})"
        ),
    )
    retractions_df = (
        processed_df.filter(col("seq") > metrics["first_change"])
        .join(books_df, "book_id")
        .filter("seq > holder_seq AND seq <= former_seq")
        .selectExpr("seq", "book_id", "0 AS judged", "-1 AS accepted")
    )
    is_accepted = f"{IS_PENDING} AND seq <= coalesce(holder_seq, seq)"
    evaluated_df = checkouts_df.join(books_df, "book_id").selectExpr(
        "seq", "book_id", "1 AS judged", f"int({is_accepted}) AS accepted"
    )
    deltas_df = (
        evaluated_df.unionByName(retractions_df)
        .groupBy("book_id")
        .sum("judged", "accepted")
    )
    return books_df.join(
        deltas_df.toDF("book_id", "judged", "gained"), "book_id"
    ).selectExpr(
        "book_id",
        "accepted_before + gained AS accepted",
        "judged_before + judged - accepted AS refused",
        "holder_seq",
        "holder_student_id",
    )


def stream_unpaid_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each student's unpaid balance as payments arrive. Duplicate payments of a fine are ignored."""
    tables = scan_tables(spark, data_dir, "students", "loans", "fines")
    store = TableStore(spark, output_dir)
    table = "balances"
    debts_table = "opening_debts"
    settled_table = "settled_fines"

    def build_balance_upsert(*entry_dfs: DataFrame) -> Upsert:
        amount_exprs = (
            expr(f"CAST(sum({name}) AS DECIMAL(22, 2)) AS {name}")
            for name in ("amount_paid", "total_unpaid")
        )
        totals_df = (
            union_all(entry_dfs)
            .groupBy("student_id")
            .agg(expr("sum(fines_paid) AS fines_paid"), *amount_exprs)
        )
        return Upsert(totals_df, ["student_id"])

    if not store.holds(table):
        unpaid_df = join_fines_to_loans(
            tables["fines"].filter(IS_UNPAID), tables["loans"]
        )
        unpaid_df = materialize(
            unpaid_df.join(tables["students"], "student_id").select(
                "fine_id", "student_id", "amount"
            )
        )
        opening_balances_df = unpaid_df.selectExpr(
            "student_id",
            "0 AS fines_paid",
            "0 AS amount_paid",
            "amount AS total_unpaid",
        )
        store.commit(
            replace={debts_table: unpaid_df.orderBy("fine_id")},
            upsert={table: build_balance_upsert(opening_balances_df)},
        )

    def apply_payments(batch_df: DataFrame, _: int) -> None:
        fine_ids_df = desk.filter_by_kind(batch_df, "pay").select("fine_id")
        settled_df = store.read_matching(debts_table, fine_ids_df)
        if store.holds(settled_table):
            settled_df = settled_df.join(
                store.read_matching(settled_table, fine_ids_df), "fine_id", "left_anti"
            )
        settled_df = materialize(settled_df)
        payments_df = settled_df.selectExpr(
            "student_id",
            "1 AS fines_paid",
            "amount AS amount_paid",
            "-amount AS total_unpaid",
        )
        stored_df = store.read_matching(table, settled_df.select("student_id"))
        store.commit(
            append={settled_table: settled_df},
            upsert={table: build_balance_upsert(stored_df, payments_df)},
        )

    return run_available_now(
        stream_table(spark, data_dir, "desk_requests", files_per_batch),
        store,
        table,
        apply_payments,
    )
