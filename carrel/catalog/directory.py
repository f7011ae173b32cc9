"""Views of the catalog by author, by work and by category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, expr, lit, nullif, when

from carrel.functions.text import ascii_lower, is_blank, strip_to_null, normalize
from carrel.operators.graphs import connected_components
from carrel.operators.joins import lookup
from carrel.scratch import materialize

# Default image URL for books that have no cover.
PLACEHOLDER_COVER = "https://covers.example/none.png"


def author_directory(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate book and title counts, publication years, categories and loan counts by stripped author name."""
    return (
        books.withColumn("author", strip_to_null("author"))
        .filter("author IS NOT NULL")
        .join(loans.groupBy("book_id").count(), "book_id", "left")
        .groupBy("author")
        .agg(
            expr("count(*) AS num_books"),
            expr("count(DISTINCT title) AS num_titles"),
            expr("min(publication_year) AS first_year"),
            expr("max(publication_year) AS last_year"),
            expr("sort_array(collect_set(category)) AS categories"),
            expr("coalesce(sum(count), 0) AS loans_count"),
        )
    )


def duplicate_book_clusters(
    books: DataFrame, placeholder_cover: str = PLACEHOLDER_COVER
) -> DataFrame:
    """Cluster copies and editions, returning each book's ``cluster_id`` (the lowest book id) and ``cluster_size``.

    Books match if they share a normalized title and author or a non-placeholder cover, and matches are
    transitive. Each book has an edge only to the lowest book id with the same match key, so the edge
    count grows linearly rather than quadratically, even for a work with millions of copies.
    """
    title, author = (nullif(normalize(name), lit("")) for name in ("title", "author"))
    work_key = concat(lit("work:"), title, lit("/"), author)
    has_cover = ~is_blank("image_url") & (col("image_url") != placeholder_cover)
    cover_key = when(has_cover, expr("concat('cover:', image_url)"))
    match_keys = materialize(
        books.select(
            "book_id", explode(array(work_key, cover_key)).alias("trait")
        ).dropna()
    )

    key_stats = match_keys.groupBy("trait").agg(
        expr("min(book_id) AS first_id"), expr("count(*) > 1 AS shared")
    )
    edges = lookup(match_keys, key_stats.filter("shared"), "trait", "inner").select(
        "book_id", "first_id"
    )
    components = connected_components(edges).toDF("book_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered = books.join(components, "book_id", "left").selectExpr(
        "book_id", "coalesce(cluster_id, book_id) AS cluster_id"
    )
    return lookup(clustered, cluster_sizes, "cluster_id").selectExpr(
        "book_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def find_category_spelling_variants(books: DataFrame) -> DataFrame:
    """Return categories that differ from their most common ``usual_spelling`` only in case or outer whitespace."""
    spellings = (
        books.groupBy("category")
        .count()
        .withColumn("plain", ascii_lower(strip_to_null("category")))
    )
    canonical = spellings.groupBy("plain").agg(
        expr("min(struct(-count, category)).category AS usual_spelling")
    )
    return (
        lookup(spellings, canonical, "plain", "inner")
        .filter("category != usual_spelling")
        .selectExpr("category", "usual_spelling", "count AS num_books")
    )
