"""Bounded, class-balanced sampling of labelled documents for classifier training."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnotnull, xxhash64

from carrel.scratch import temporary_tables, write_scratch_with_metrics


class TrainingSample(NamedTuple):
    """Deterministically shuffled features and 0/1 labels, with the log-odds offset that corrects for class balancing."""

    features: pa.ChunkedArray
    labels: np.ndarray
    prior_correction: float


def sample_features(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    size: Column,
    max_rows: int,
    max_size: int,
) -> TrainingSample:
    """Collect ``features``, computed on the full ``text``, for a sample of the documents with a ``label``.

    Labels are joined on ``doc_id``. Each class is limited to half of ``max_rows`` and a total ``size`` of
    half of ``max_size``, so the majority class cannot displace a rare one. Rows are sampled by hash, and only
    the sampled texts are shuffled. Null texts, null ids and labels other than 0 and 1 are dropped. Rows are
    deduplicated, and an id with several labels takes the highest.
    """
    texts = docs.filter(isnotnull("text")).select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("ticket")
    )
    labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    with temporary_tables(docs.sparkSession):
        candidates, class_counts = write_scratch_with_metrics(
            texts.select("doc_id", "ticket", size.alias("size"))
            .join(labels, "doc_id")
            .distinct(),
            negative=count_if(col("label") == 0),
            positive=count_if(col("label") == 1),
        )
        negatives, positives = (
            _take_within_limits(
                candidates.filter(f"label = {label}"), max_rows // 2, max_size // 2
            )
            for label in (0, 1)
        )

    sampled_keys = broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables([negatives, positives]))
    )
    sample = (
        texts.join(sampled_keys, ["doc_id", "ticket"])
        .distinct()
        .select("ticket", "label", features.alias("features"))
    )
    sample = sample.toArrow().sort_by("ticket")
    odds_ratio = (
        (len(negatives) + 1)
        / (class_counts["negative"] + 1)
        * (class_counts["positive"] + 1)
        / (len(positives) + 1)
    )
    return TrainingSample(
        sample["features"], np.asarray(sample["label"]), math.log(odds_ratio)
    )


def _take_within_limits(
    candidates: DataFrame, max_rows: int, max_size: int
) -> pa.Table:
    head = (
        candidates.filter(col("size") <= max_size)
        .orderBy("ticket")
        .limit(max_rows)
        .toArrow()
    )
    return head[: np.count_nonzero(np.cumsum(np.asarray(head["size"])) <= max_size)]
