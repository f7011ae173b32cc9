"""Catalog demand analytics: popular search terms, unresolved titles and title suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.catalog.titles import resolve_titles
from carrel.functions.text import normalize, normalize_search_term
from carrel.operators.joins import lookup
from carrel.operators.similarity import find_similar_texts
from carrel.scratch import materialize

# Tracking this many items keeps the error in a term's count below 0.04% of all searches.
TRACKED_TERMS = 10_000


def find_unresolved_titles(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the title-only requests that no tier matches, with a normalized ``title_key`` column."""
    unresolved = resolve_titles(requests, books).filter(
        "book_id IS NULL AND title IS NOT NULL"
    )
    return unresolved.withColumn("title_key", normalize("title")).filter(
        "title_key != ''"
    )


def unmet_title_demand(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate unresolved requests by normalized title, labeling each with its most common spelling."""
    return (
        find_unresolved_titles(requests, books)
        .groupBy("title_key", "title")
        .agg(
            expr("count(*) AS asked"),
            expr("min(received_at) AS first"),
            expr("max(received_at) AS last"),
        )
        .groupBy("title_key")
        .agg(
            expr("min(struct(-asked, title)).title AS title"),
            expr("sum(asked) AS requests"),
            expr("count(*) AS spellings"),
            expr("min(first) AS first_asked"),
            expr("max(last) AS last_asked"),
        )
    )


def suggest_titles(
    requests: DataFrame, books: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """For each unresolved title, return the books whose title has a trigram similarity of at least ``threshold``."""
    unresolved = materialize(
        find_unresolved_titles(requests, books)
        .selectExpr("title", "title_key AS probe")
        .distinct()
    )
    catalog_titles = books.select("book_id", normalize("title").alias("text"))
    similar_pairs = find_similar_texts(
        unresolved.select("probe"), catalog_titles.select("text"), threshold
    )
    matched = lookup(unresolved, similar_pairs, "probe", "inner")
    return lookup(catalog_titles, matched, "text", "inner").select(
        "title", "book_id", "similarity"
    )


def find_popular_searches(requests: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of non-blank searches, with approximate counts.

    Uses one frequent-items sketch per partition to avoid shuffling all distinct terms.
    """
    top_k = int(1 / min_share) + 1
    return (
        requests.select(normalize_search_term("q").alias("term"))
        .filter("term != ''")
        .selectExpr(
            f"approx_top_k(term, {top_k}, {TRACKED_TERMS}) AS leaders",
            "count(*) AS total",
        )
        .selectExpr("total", "inline(leaders)")
        .filter(f"count >= total * {min_share}")
        .selectExpr("item AS term", "count AS searches")
    )
