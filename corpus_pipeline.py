"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the input directory containing the labels and the
benchmark. Stages preserve all input columns, including extra ones. Empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length

from carrel.llm.decontamination import drop_contaminated
from carrel.llm.jaccard_join import drop_near_duplicates
from carrel.llm.jobs import (
    MIN_QUALITY,
    load_and_train_quality_model,
    assign_round_robin_weights,
)
from carrel.llm.mixing import mix_sources
from carrel.llm.quality import drop_low_quality
from carrel.llm.substring_dedup import drop_repeated_passages
from carrel.scratch import IterationTable
from carrel.session import build_session
from carrel.sources.tables import scan_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(
        docs, load_and_train_quality_model(spark, sf_dir), MIN_QUALITY
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a lower-ID document. Drop documents left empty."""
    deduplicated_df = drop_repeated_passages(docs, window=50)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (at most three copies) to round-robin source weights of 1, 2 and 3. Adds a ``copy`` column."""
    return mix_sources(docs, assign_round_robin_weights(docs), max_copies=3)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet, replacing the previous one."""
    docs = scan_table(spark, sf_dir, "documents")
    stage_table = IterationTable()
    for name, stage in STAGES:
        docs, metrics = stage_table.write(stage(spark, docs, sf_dir), rows=count("*"))
        logging.getLogger(__name__).info("%s left %d rows", name, metrics["rows"])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("result", help="the new folder that the mix is written to")
    folders = parser.parse_args()
    run(build_session(), folders.input).write.parquet(folders.result)
