"""Resolution of requested titles to books, and of book ids to titles.

A requested title is stripped and then matched in three tiers, from strictest to loosest:

1. *exact*: a stored title equals it, ignoring ASCII case. The lowest id is selected.
2. *partial*: a stored title contains it, ignoring ASCII case, with ``%`` and ``_`` as wildcards.
   The first match in title order is selected.
3. *normalized*: a stored title contains it after both are normalized to a-z and 0-9. The lowest id is selected.

Both sides are deduplicated on the ASCII-lowercased title (``folded``), so duplicates add no matching cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from carrel.functions.numbers import unsigned_number
from carrel.functions.text import ascii_lower, strip_to_null, normalize
from carrel.operators.joins import lookup, union_all
from carrel.operators.ordering import with_sort_key
from carrel.operators.substring import substring_join
from carrel.scratch import write_scratch

GIVEN_ID, EXACT, PARTIAL, NORMALIZED = range(4)

_IS_TITLE_LOOKUP = "book_id IS NULL AND title IS NOT NULL"


class TitleIndex(NamedTuple):
    """One row per ``folded`` title, with its lowest ``book_id``, number of ``copies`` and sort key ``place``."""

    titles: DataFrame


class TitleMatches(NamedTuple):
    """The ``book_id`` and ``match_tier`` of each requested ``folded`` title that matches a book."""

    titles: DataFrame


def build_title_index(books: DataFrame | TitleIndex) -> TitleIndex:
    """Build the index for title matching. Reuse it when resolving many batches against the same books."""
    if isinstance(books, TitleIndex):
        return books
    titles = books.groupBy(ascii_lower("title").alias("folded"))
    titles = titles.agg(expr("min(book_id) AS book_id"), expr("count(*) AS copies"))
    return TitleIndex(with_sort_key(titles, ["folded"], "place"))


def match_title_batches(
    books: DataFrame | TitleIndex, *batches: DataFrame
) -> TitleMatches:
    """Match the titles of several request batches together, so that each tier scans the books only once."""
    cleaned_requests = union_all(
        _strip_book_fields(batch.select("book_id", "title")) for batch in batches
    )
    return TitleMatches(
        write_scratch(_match_titles(cleaned_requests, build_title_index(books)))
    )


def resolve_titles(
    requests: DataFrame, books: DataFrame | TitleIndex | TitleMatches
) -> DataFrame:
    """Resolve each request to a book by its ``book_id``, or by its ``title`` if no id is given.

    ``book_id`` becomes the stripped, unvalidated id, or the matching book's id as a string; ``match_tier``
    indicates which. Both are null if nothing matches. ``title`` is stripped, and null if blank. A
    ``TitleMatches`` is valid only for the batches it was built from.
    """
    cleaned_requests = _strip_book_fields(requests)
    matches = (
        books.titles
        if isinstance(books, TitleMatches)
        else _match_titles(cleaned_requests, build_title_index(books))
    )
    title_lookups = (
        cleaned_requests.filter(_IS_TITLE_LOOKUP)
        .drop("book_id")
        .withColumn("folded", ascii_lower("title"))
    )
    passthrough = cleaned_requests.filter(f"NOT ({_IS_TITLE_LOOKUP})").selectExpr(
        "*", f"IF(book_id IS NULL, NULL, {GIVEN_ID}) AS match_tier"
    )
    return passthrough.unionByName(
        lookup(title_lookups, matches, "folded").drop("folded")
    )


def _strip_book_fields(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {"book_id": strip_to_null("book_id"), "title": strip_to_null("title")}
    )


def _match_titles(cleaned_requests: DataFrame, shelf: TitleIndex) -> DataFrame:
    """Compute the rows of ``TitleMatches``. Each tier processes only the titles left unmatched by earlier tiers."""
    titles = (
        cleaned_requests.filter(_IS_TITLE_LOOKUP)
        .select(ascii_lower("title").alias("folded"))
        .distinct()
    )
    exact_candidates = shelf.titles.selectExpr("folded", f"{EXACT} AS tier", "book_id")
    exact = write_scratch(titles.join(exact_candidates, "folded", "left"))
    unmatched = exact.filter("tier IS NULL").select("folded")
    partial = write_scratch(_find_tier_candidates(unmatched, shelf, PARTIAL))
    normalized = _find_tier_candidates(
        unmatched.join(partial, "folded", "left_anti"), shelf, NORMALIZED
    )
    return union_all(
        [exact.filter("tier IS NOT NULL"), partial, normalized]
    ).selectExpr("folded", "string(book_id) AS book_id", "tier AS match_tier")


def match_title_exact(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the distinct requested titles that match in the exact tier, with the selected book."""
    return _select_tier_matches(requests, books, EXACT)


def match_title_partial(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the distinct requested titles that match in the partial tier, with the selected book."""
    return _select_tier_matches(requests, books, PARTIAL)


def match_title_normalized(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the distinct requested titles that match in the normalized tier, with the selected book."""
    return _select_tier_matches(requests, books, NORMALIZED)


def _select_tier_matches(requests: DataFrame, books: DataFrame, tier: int) -> DataFrame:
    return (
        title_match_candidates(requests, books, [tier])
        .filter("candidates > 0")
        .select("title", "book_id")
    )


def title_match_candidates(
    requests: DataFrame,
    books: DataFrame,
    tiers: Sequence[int] = (EXACT, PARTIAL, NORMALIZED),
) -> DataFrame:
    """Return the match count and selected book for each distinct requested title, evaluating tiers independently."""
    requested_titles = (
        requests.select(strip_to_null("title").alias("title"))
        .dropna()
        .distinct()
        .withColumn("folded", ascii_lower("title"))
    )
    title_index = build_title_index(books)
    folded_titles = requested_titles.select("folded").distinct()
    return (
        requested_titles.withColumn("tier", explode(lit(list(tiers))))
        .join(
            union_all(
                _find_tier_candidates(folded_titles, title_index, tier)
                for tier in tiers
            ),
            ["folded", "tier"],
            "left",
        )
        .selectExpr("title", "tier", "coalesce(candidates, 0) AS candidates", "book_id")
    )


def _find_tier_candidates(
    folded_titles: DataFrame, shelf: TitleIndex, tier: int
) -> DataFrame:
    """Return each ``folded`` title matched in ``tier``, with its ``candidates`` count and selected ``book_id``."""
    if tier == EXACT:
        matches = folded_titles.join(shelf.titles, "folded")
    else:
        match_key = col("folded") if tier == PARTIAL else normalize("folded")
        patterns = folded_titles.select("folded", match_key.alias("pattern")).filter(
            "pattern != ''"
        )
        matches = substring_join(
            patterns, shelf.titles.withColumn("text", match_key).drop("folded")
        )
    best_match_expr = "min_by(book_id, place)" if tier == PARTIAL else "min(book_id)"
    candidates = matches.groupBy("folded").agg(
        expr("sum(copies) AS candidates"), expr(f"{best_match_expr} AS book_id")
    )
    return candidates.withColumn("tier", lit(tier))


def attach_titles(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Look up the ``title`` for each row's string ``book_id``, and add a ``known`` flag for whether the book exists.

    Leading zeros are ignored. An id that matches no stored book gets the title ``Book <id>``.
    """
    titles = books.selectExpr("book_id AS _number", "title AS _title")
    return (
        rows.withColumn("_number", unsigned_number(col("book_id")))
        .join(titles, "_number", "left")
        .selectExpr(
            *rows.columns,
            "coalesce(_title, concat('Book ', book_id)) AS title",
            "_title IS NOT NULL AS known",
        )
    )
