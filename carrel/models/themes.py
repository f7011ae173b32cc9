"""Aspect-based sentiment analysis, with a lexicon learned from the reviews.

*Opinion* words are those whose reviews are rated significantly above or below the mean. Other frequent words
are either part of a collocation, and almost always have the same neighbour, or are *subjects*,
which occur in varied contexts. Each subject in a clause with an opinion word is a *theme* of that review.
No predefined sentiment lexicon or topic list is required.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, posexplode, split

from carrel.functions.numbers import unsigned_number
from carrel.functions.text import tokenize
from carrel.operators.joins import lookup, repartition_if_few_files
from carrel.scratch import write_scratch_with_metrics, write_scratch

# A word must appear in reviews of at least this many books to be considered for the lexicon.
MIN_BOOKS = 5

# Minimum deviation of an opinion word's rating from the overall mean, in both stars and standard errors.
MIN_POLARITY = 0.3
MIN_STANDARD_ERRORS = 3

# A word is part of a collocation if this share of its occurrences has the same word, or any opinion word, on one side.
MAX_COLLOCATION_SHARE = 0.9

# Split clauses on punctuation, line breaks and markup tags.
_CLAUSE_DELIMITER = r"[.,;:!?\r\n]+|</?\w+>"


def review_themes(
    reviews: DataFrame, books: DataFrame, min_mentions: int = 2
) -> DataFrame:
    """Aggregate sentiment per stored book and theme, for themes with opinions in at least ``min_mentions`` reviews.

    ``praise`` and ``complaints`` count the reviews with positive and negative polarity on the theme. ``sentiment`` is
    the mean polarity, in stars from the average rating, and ``tone`` is ``praise``, ``complaint`` or ``mixed``.
    """
    clauses = write_scratch(
        repartition_if_few_files(reviews.filter("text != ''"), "review_id")
        .select(
            "review_id",
            "book_id",
            "rating",
            posexplode(split("text", _CLAUSE_DELIMITER)).alias("clause", "text"),
        )
        .select(
            "review_id", "book_id", "rating", "clause", tokenize("text").alias("words")
        )
    )
    lexicon = _build_lexicon(clauses)
    mentions = (
        clauses.select("review_id", "book_id", "clause", explode("words").alias("word"))
        .join(lexicon, "word")
        .groupBy("review_id", "book_id", "clause")
        .agg(
            expr("avg(leaning) AS leaning"),
            expr("collect_set(word) FILTER (WHERE leaning IS NULL) AS subjects"),
        )
        .filter("leaning IS NOT NULL")
        .withColumn("theme", explode("subjects"))
        .groupBy(unsigned_number(col("book_id")).alias("book_id"), "theme", "review_id")
        .agg(expr("avg(leaning) AS leaning"))
    )
    tone_expr = "IF(praise >= 2 * complaints, 'praise', IF(complaints >= 2 * praise, 'complaint', 'mixed'))"
    return (
        mentions.groupBy("book_id", "theme")
        .agg(
            expr("count(*) AS mentions"),
            expr("count_if(leaning > 0) AS praise"),
            expr("count_if(leaning < 0) AS complaints"),
            expr("double(round(avg(leaning), 3)) AS sentiment"),
        )
        .filter(f"mentions >= {min_mentions}")
        .join(books, "book_id")
        .selectExpr(
            "book_id",
            "title",
            "theme",
            "mentions",
            "praise",
            "complaints",
            "sentiment",
            f"{tone_expr} AS tone",
        )
    )


def _build_lexicon(clauses: DataFrame) -> DataFrame:
    """Return each opinion or subject ``word`` with its polarity in stars (``leaning``), which is null for subjects.

    Each book counts once per word, so a heavily reviewed book cannot turn its subject into an opinion word.
    """
    word_stats, metrics = write_scratch_with_metrics(
        clauses.select(
            "book_id", "rating", explode(array_distinct("words")).alias("word")
        )
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy("word", "book_id")
        .agg(expr("avg(rating) AS stars"))
        .groupBy("word")
        .agg(
            expr("count(*) AS books"),
            expr("avg(stars) AS stars"),
            expr("avg(stars * stars) AS squares"),
        )
        .filter(f"books >= {MIN_BOOKS}"),
        mean=expr("coalesce(sum(books * stars) / sum(books), 0)"),
        mean_square=expr("coalesce(sum(books * squares) / sum(books), 0)"),
    )
    variance = max(metrics["mean_square"] - metrics["mean"] ** 2, 0)
    polarity_expr = f"stars - {metrics['mean']:.17e}"
    is_opinion = f"abs({polarity_expr}) >= greatest({MIN_POLARITY}, {MIN_STANDARD_ERRORS} * sqrt({variance:.17e} / books))"
    vocabulary = word_stats.selectExpr(
        "word",
        f"IF({is_opinion}, TRY_CAST({polarity_expr} AS DECIMAL(4, 3)), NULL) AS leaning",
    )
    opinions = vocabulary.filter("leaning IS NOT NULL")
    subjects = vocabulary.filter("leaning IS NULL").join(
        _find_filler_words(clauses, opinions), "word", "left_anti"
    )
    return write_scratch(opinions.unionByName(subjects))


def _find_filler_words(clauses: DataFrame, opinions: DataFrame) -> DataFrame:
    """Find words that occur in the same contexts as opinion words (e.g. a neutral "decent") or in collocations."""
    context_structs = ", ".join(
        f"(word, {offset} AS side, ifnull(get(words, at + {offset}), '') AS next_to)"
        for offset in (-1, 1)
    )
    bigram_counts = write_scratch(
        clauses.selectExpr(
            f"inline(flatten(transform(words, (word, at) -> array({context_structs}))))"
        )
        .groupBy("word", "side", "next_to")
        .count()
        .join(opinions, "word", "left")
    )
    opinion_shares = bigram_counts.groupBy("side", "next_to").agg(
        expr("sum(nvl2(leaning, count, 0)) / sum(count) AS share")
    )
    opinion_like_words = write_scratch(
        lookup(bigram_counts, opinion_shares, ["side", "next_to"])
        .groupBy("word")
        .agg(
            expr(
                "count(leaning) > 0 OR 2 * sum(share * count) > sum(count) AS is_verdict"
            )
        )
        .filter("is_verdict")
    )
    collocation_words = (
        bigram_counts.join(
            opinion_like_words.withColumnRenamed("word", "next_to"), "next_to", "left"
        )
        .groupBy(
            "word", "side", expr("IF(is_verdict, 'any verdict', next_to) AS next_to")
        )
        .agg(expr("sum(count) AS uses"))
        .groupBy("word", "side")
        .agg(expr("max(uses) FILTER (WHERE next_to != '') / sum(uses) AS fixed_share"))
        .filter(f"fixed_share >= {MAX_COLLOCATION_SHARE}")
    )
    return opinion_like_words.select("word").union(collocation_words.select("word"))
