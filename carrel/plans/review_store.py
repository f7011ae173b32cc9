"""Jobs that add, delete and export reviews.

All changes go to the store's shared ``reviews`` table, and each request is recorded in the same commit as
its changes. This makes request processing idempotent, even across different jobs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carrel.catalog.titles import TitleMatches, TitleIndex
from carrel.concurrency import run_concurrently
from carrel.operators.joins import union_all
from carrel.operators.tables import Change, evolve_schema
from carrel.reviews import submissions
from carrel.reviews.listing import to_client_documents
from carrel.scratch import materialize
from carrel.sources.changes import commit_changes
from carrel.sources.exports import export_json
from carrel.sources.schemas import COLUMNS
from carrel.sources.store import TableStore
from carrel.sources.tables import empty_table, has_table, open_store, scan_table

APPLIED = "applied_review_requests"
REJECTED_REQUESTS = "refused_review_requests"


class PendingRequests(NamedTuple):
    """A store's unprocessed ``requests``, with the review submissions parsed from them in ``submitted``."""

    requests: DataFrame
    submitted: submissions.ParsedSubmissions


def open_review_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    """Open the store with its books and reviews, defaulting to an empty reviews table if none exists."""
    store = open_store(
        spark,
        data_dir,
        output_dir,
        "books",
        *["reviews"] * has_table(spark, data_dir, "reviews"),
    )
    store.initial.setdefault("reviews", empty_table(spark, "reviews"))
    return store


def commit_submissions(
    store: TableStore, requests: DataFrame, books: DataFrame | TitleIndex
) -> None:
    """Validate unprocessed submissions, and commit the new reviews and the rejections atomically."""
    additions = materialize(
        submissions.ingest_reviews(_filter_unprocessed(store, requests), books)
    )
    store.commit(
        append={
            "reviews": _select_accepted_reviews(additions),
            **_build_audit_records(add=additions),
        }
    )


def read_pending(
    store: TableStore, requests: DataFrame | PendingRequests
) -> PendingRequests:
    """Filter to the unprocessed requests and parse their submissions."""
    if isinstance(requests, PendingRequests):
        return requests
    pending = _filter_unprocessed(store, requests)
    return PendingRequests(pending, submissions.parse_submissions(pending))


def apply_review_requests(
    store: TableStore,
    requests: DataFrame | PendingRequests,
    books: DataFrame | TitleIndex | TitleMatches,
) -> None:
    """Commit all unprocessed additions and deletions. Deletions apply only to previously stored reviews."""
    pending, parsed_submissions = read_pending(store, requests)
    additions, (remaining_reviews, deletions) = run_concurrently(
        store.spark,
        lambda: materialize(submissions.ingest_reviews(parsed_submissions, books)),
        lambda: submissions.delete_reviews(store.read("reviews"), pending),
    )
    new_reviews = _select_accepted_reviews(additions)
    review_changes = Change(
        remaining_reviews.unionByName(new_reviews),
        new_reviews.select("review_id").union(deletions.select("review_id")),
    )
    commit_changes(
        store,
        {"reviews": review_changes},
        append=_build_audit_records(add=additions, delete=deletions),
    )


def read_accepted_reviews(store: TableStore) -> DataFrame:
    """Return every review added by a request, with its ``request_id``, including reviews deleted since."""
    return store.read(APPLIED).filter("kind = 'add'").drop("kind")


def _filter_unprocessed(store: TableStore, requests: DataFrame) -> DataFrame:
    return store.unseen(requests, "request_id", APPLIED, REJECTED_REQUESTS)


def _select_accepted_reviews(additions: DataFrame) -> DataFrame:
    return additions.filter("error IS NULL").select(*COLUMNS["reviews"])


def _build_audit_records(**evaluated_by_kind: DataFrame) -> dict[str, DataFrame]:
    """Return the audit rows to append, by table, for the evaluated requests of each kind."""
    requests = union_all(
        df.selectExpr("*", f"'{kind}' AS kind")
        for kind, df in evaluated_by_kind.items()
    )
    applied = evolve_schema(requests.filter("error IS NULL"), COLUMNS["reviews"])
    return {
        APPLIED: applied.select("request_id", "kind", *COLUMNS["reviews"]),
        REJECTED_REQUESTS: requests.filter("error IS NOT NULL").select(
            "request_id", "kind", "error", "body"
        ),
    }


def ingest_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid submissions to the reviews, quarantine the rest, and return each submission's outcome."""
    store = open_review_store(spark, data_dir, output_dir)
    commit_submissions(
        store, scan_table(spark, data_dir, "review_requests"), store.read("books")
    )
    return union_all(
        [
            store.read(REJECTED_REQUESTS)
            .filter("kind = 'add'")
            .select("request_id", "error"),
            read_accepted_reviews(store),
        ]
    )


def delete_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the reviews referenced by delete requests, and return each request's outcome."""
    store = open_store(spark, data_dir, output_dir, "reviews")
    pending = _filter_unprocessed(store, scan_table(spark, data_dir, "review_requests"))
    reviews, deletions = submissions.delete_reviews(store.read("reviews"), pending)
    commit_changes(
        store,
        {"reviews": Change(reviews, deletions)},
        append=_build_audit_records(delete=deletions),
    )
    requests = union_all([store.read(APPLIED), store.read(REJECTED_REQUESTS)]).filter(
        "kind = 'delete'"
    )
    return requests.selectExpr(
        "request_id", "review_id", "error", "book_id IS NOT NULL AS removed"
    )


def refresh_review_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending additions and deletions to the reviews in a single commit.

    Return each book's review count before the store's first change, its current count, and its mean rating.
    """
    store = open_review_store(spark, data_dir, output_dir)
    apply_review_requests(
        store, scan_table(spark, data_dir, "review_requests"), store.read("books")
    )
    return submissions.summarize_review_changes(
        store.read("reviews"), store.read(APPLIED).filter("book_id IS NOT NULL")
    )


def export_reviews_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every review as a client-facing JSON document, and read the export back."""
    export = export_json(
        spark,
        {
            "review_documents": to_client_documents(
                scan_table(spark, data_dir, "reviews")
            )
        },
        output_dir,
    )
    return export.read("review_documents").withColumnRenamed("_id", "review_id")
