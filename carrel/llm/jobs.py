"""Corpus jobs. Each applies one operator, with its production settings, to full tables in an input directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Jobs that train a model hold out one fold of the documents for evaluation, selected by the CRC-32 of the id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from carrel.llm.decontamination import mark_contamination
from carrel.llm.frames import WORD_PATTERN
from carrel.llm.html_extraction import extract_main_text
from carrel.llm.jaccard_join import find_near_duplicate_groups
from carrel.llm.language_id import identify_languages, train_language_profiles
from carrel.llm.language_model import score_documents, train_language_model
from carrel.llm.mixing import plan_mix
from carrel.llm.neighbours import find_nearest_neighbours
from carrel.llm.quality import QualityModel, score_quality, train_quality_model
from carrel.llm.substring_dedup import remove_repeated_passages
from carrel.llm.toxicity import score_toxicity, train_toxicity
from carrel.operators.ordering import with_row_numbers
from carrel.sources.tables import scan_table

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose id is a multiple of ``query_every``."""
    vectors = scan_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Return the number of words in each document that overlap benchmark passages, and a digest of the item ids."""
    marked = mark_contamination(
        _read_documents(spark, data_dir),
        scan_table(spark, data_dir, "benchmark"),
        window,
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str, max_copies: int = 3) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_round_robin_weights(docs), max_copies=max_copies)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and under a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(scan_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Estimate the probability that each document is toxic."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Estimate the fraction of each document that is high-quality text."""
    return _select_predictions(
        score_quality(
            _read_documents(spark, data_dir),
            load_and_train_quality_model(spark, data_dir),
        ),
        threshold,
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; return each document's removed word count and a digest of the rest."""
    remaining_words = regexp_extract_all(
        coalesce("text", lit("")), lit(WORD_PATTERN), 0
    )
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, threshold
    )


def load_and_train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the line-level quality classifier on the documents and quality labels in ``data_dir``."""
    return train_quality_model(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign a ``weight`` of 1, 2, 3, 1, ... to each ``source`` in sorted order, with nulls last."""
    numbered_sources = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    )
    return numbered_sources.selectExpr("source", "place % 3 + 1 AS weight")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = scan_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return labels.select("doc_id", col(column).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(2, of=4), "score", predicted)
