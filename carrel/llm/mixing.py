"""Mix sources to target weights using pivotal dependent rounding.

All documents in a source have the same expected number of copies, usually fractional. Rounding each one
independently would miss the target through sampling variance. Instead, pairs of unrounded documents exchange
word-weighted probability mass, randomly and without bias, until one fraction is 0 or 1 (Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", 1998). This runs as a tree
reduction: small groups are rounded in parallel and each passes at most one unrounded document to the next
level, so no task has to process an entire source.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from carrel.llm.frames import row_key, temp_column_name, word_count
from carrel.operators.joins import ROW_BYTES, lookup, union_all
from carrel.scratch import temporary_tables, write_scratch_with_metrics, write_scratch

# Approximate number of unrounded documents per node of the reduction tree.
FAN_IN = 128


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for its ``source`` to reach its target word count.

    ``weights`` has ``source`` and ``weight``. A budget of ``scale`` times the corpus word count is split
    across sources by weight. Each target is capped at ``max_copies`` times the source size, and the excess
    is redistributed. Each document gets its source's sampling rate rounded up or down, and each source ends
    within half a document of its target. The result depends on the rows and the seed, not on partitioning.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``source``, ``size`` (words split on ASCII
    whitespace), ``source_size``, ``target`` and ``copies``. Null is treated as a regular source. Sources
    without a positive weight get no copies, and multiple weights for a source are summed. Null texts and
    texts without words have size 0 and get no copies. Duplicate rows are all counted and get the same number
    of copies; ids may be null. Other columns are ignored, and empty input gives an empty result.
    """
    doc_sizes = docs.select(
        row_key().alias("row"),
        struct("source").alias("origin"),
        word_count("text").alias("size"),
    )
    with temporary_tables(docs.sparkSession) as keep:
        sampling_units = write_scratch(
            doc_sizes.groupBy("row", "origin", "size").agg(count("*").alias("repeats"))
        )
        source_targets, metrics = write_scratch_with_metrics(
            _compute_source_targets(sampling_units, weights, scale, max_copies),
            most_units=F.max("units"),
            size=F.sum(2 * ROW_BYTES + octet_length(col("origin").cast("string"))),
        )
        sampling_rate = expr(
            f"IF(size > 0, least(target / source_size, {max_copies}), 0)"
        )
        expected_copies = lookup(
            sampling_units, source_targets, "origin", "inner", metrics["size"] or 0
        ).select(
            "*",
            floor(sampling_rate).alias("whole"),
            (sampling_rate - floor(sampling_rate)).alias("fraction"),
            xxhash64(lit(seed), "row", "origin").alias("ticket"),
        )
        rounded = _tree_pivotal_round(expected_copies, metrics["most_units"] or 0)
        copies = expr("CAST(whole + round(fraction) AS INT) AS copies")
        plan = rounded.select(
            "row.*", "origin.*", "size", "source_size", "target", copies, "repeats"
        )
        return keep(
            plan.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
                "repeats"
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row replicated according to ``plan_mix`` and a 1-based ``copy`` index."""
    plan_col = temp_column_name()
    join_key = struct(struct("doc_id", "text_hash").alias("row"), "source").alias("key")
    plan = plan_mix(docs, weights, scale, max_copies, seed).filter("copies > 0")
    copies_by_key = plan.select(struct(join_key, "copies").alias(plan_col)).distinct()
    joined = docs.join(
        copies_by_key, struct(row_key().alias("row"), "source") == col(plan_col)["key"]
    )
    return joined.withColumn(
        "copy", explode(sequence(lit(1), col(plan_col)["copies"]))
    ).drop(plan_col)


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Return ``origin``, ``source_size``, ``units`` and ``target`` for each source.

    Uses water-filling: the words per unit of weight are increased until no further source reaches its cap.
    Only aggregates are collected to the driver, since there may be many sources.
    """
    positive_weights = weights.filter("weight > 0").selectExpr(
        "struct(source) AS origin", "double(weight) AS weight"
    )
    source_weights = positive_weights.groupBy("origin").agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = sampling_units.groupBy("origin").agg(
        expr("sum(size * repeats) AS source_size"), count("*").alias("units")
    )
    sources, metrics = write_scratch_with_metrics(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0}),
        words=coalesce(F.sum("source_size"), lit(0)),
    )
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (scale * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _tree_pivotal_round(pending: DataFrame, most_units: int) -> DataFrame:
    """Round every ``fraction`` to 0 or 1, leaving at most one fractional row per source."""
    is_fractional = expr("fraction > 0 AND fraction < 1")
    rounded_parts, subtree_size = [], 1
    while subtree_size < most_units:
        subtree_size *= FAN_IN
        node_key = struct("origin", pmod("ticket", ceil(col("units") / subtree_size)))
        draw = shiftrightunsigned(xxhash64("ticket", lit(subtree_size)), 11) / float(
            1 << 53
        )
        level_input = pending.withColumns({"node": to_json(node_key), "draw": draw})
        level_output = write_scratch(
            level_input.repartition("node")
            .sortWithinPartitions("node", "ticket")
            .mapInArrow(_round_within_nodes, level_input.schema.toNullable())
            .drop("node", "draw")
        )
        rounded_parts.append(level_output.filter(~is_fractional))
        pending = level_output.filter(is_fractional)
    return union_all([*rounded_parts, pending])


def _round_within_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a pivotal step between each fractional row and the pending fractional row of the same node.

    Only the pending row is carried over between batches.
    """
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        nodes, fractions, draws = (
            batch[name].to_pylist() for name in ("node", "fraction", "draw")
        )
        word_counts = (batch["size"].to_numpy() * batch["repeats"].to_numpy()).tolist()
        pending_idx = None
        for row_idx in (i for i, fraction in enumerate(fractions) if 0 < fraction < 1):
            if pending_idx is not None and nodes[pending_idx] == nodes[row_idx]:
                new_fractions = _pivotal_step(
                    fractions[pending_idx],
                    word_counts[pending_idx],
                    fractions[row_idx],
                    word_counts[row_idx],
                    draws[row_idx],
                )
                fractions[pending_idx], fractions[row_idx] = new_fractions
                pending_idx = next(
                    (i for i in (pending_idx, row_idx) if 0 < fractions[i] < 1), None
                )
            else:
                pending_idx = row_idx
        column_idx = batch.schema.get_field_index("fraction")
        batch = batch.set_column(
            column_idx, "fraction", pa.array(fractions, pa.float64())
        )
        carryover = (
            None if pending_idx is None else batch[pending_idx : pending_idx + 1]
        )
        yield from (
            [batch]
            if pending_idx is None
            else [batch[:pending_idx], batch[pending_idx + 1 :]]
        )
    if carryover is not None:
        yield carryover


def _pivotal_step(
    one: float, one_words: int, other: float, other_words: int, draw: float
) -> tuple[float, float]:
    """Transfer mass between two fractions until either is 0 or 1.

    Preserves their word-weighted sum and the expected value of each.
    """
    max_increase = min((1 - one) * one_words, other * other_words)
    max_decrease = min(one * one_words, (1 - other) * other_words)
    total_words = one * one_words + other * other_words
    if draw * (max_increase + max_decrease) < max_decrease:
        return (
            min(total_words / one_words, 1.0),
            max(total_words - one_words, 0.0) / other_words,
        )
    return max(total_words - other_words, 0.0) / one_words, min(
        total_words / other_words, 1.0
    )
