"""Exact Jaccard similarity self-join of documents over their word shingles, using prefix trees.

1. Sort each document's shingles in a corpus-wide order, rarest first. Documents with identical sets
   form an equivalence class, which is deduplicated to its smallest ``doc_id``.
2. Apply a prefix filter: similar sets must share several of their first tokens (Wang et al., "Can we
   beat the prefix filtering?", 2012). Only these prefixes are shuffled, and most sets are pruned.
3. Group the remaining candidates into clusters of likely matches (``family``), and split the clusters
   into blocks of bounded size. Sets from two blocks that share enough prefix tokens go to the same task.
4. In that task, build a prefix tree from one block and probe it with the other block's sets in a batch.

Shingles are compared by hashes of at least 52 bits, and whole sets by 128-bit digests.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from carrel.llm.frames import (
    broadcast_model,
    make_text_udf,
    temp_column_name,
    with_struct_fields,
)
from carrel.llm.gram_order import build_ngram_order
from carrel.llm.kernels.arrays import segment_unique
from carrel.llm.kernels.batches import from_list_array, stack_list_array
from carrel.llm.kernels.prefix_tree import find_connected_components, find_similar_sets
from carrel.llm.kernels.words import split_words
from carrel.operators.graphs import connected_components
from carrel.operators.joins import (
    ROW_BYTES,
    lookup,
    selective_join,
    repartition_across_cluster,
    union_all,
)
from carrel.scratch import temporary_tables, write_scratch_with_metrics, write_scratch

# Approximate block size for splitting a cluster, in sets or in shingles, whichever gives smaller blocks.
BLOCK_SETS, BLOCK_SHINGLES = 64, 1 << 18

# For every this many shingles, extend the prefix by one token and require one more shared token.
_SHINGLES_PER_EXTRA_TOKEN = 12

_NARROW_ROW_BYTES = 3 * ROW_BYTES


class SimilarityJoinResult(NamedTuple):
    """The output of ``similarity_join``.

    ``pairs``: the ids ``left_id`` < ``right_id`` of two matching equivalence classes, and their ``similarity``.
    ``members``: ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set) for each input row.
    """

    pairs: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    """Each row's class, the candidate ``sets``, and a size estimate of one narrow row per candidate or duplicate."""

    members: DataFrame
    sets: DataFrame
    max_bytes: int


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A ``text`` with fewer than
    ``shingle_words`` words is a single shingle; long texts are never truncated. A text that is null or
    has no words matches nothing and is its own class. A row with a null ``doc_id`` has no class.
    Duplicate rows appear in ``members`` as often as in the input. Other columns are ignored, and empty
    input gives empty results.
    """
    exact_threshold = _as_fraction(threshold)

    def compute_pairs(tile: pa.Table) -> pa.Table:
        build_ids, probe_ids, similarity = _find_tile_pairs(tile, exact_threshold)
        left = np.minimum(build_ids, probe_ids)
        right = np.maximum(build_ids, probe_ids)
        return pa.table({"left_id": left, "right_id": right, "similarity": similarity})

    with temporary_tables(docs.sparkSession) as persist:
        members, sets, max_bytes = _find_candidates(
            docs, shingle_words, exact_threshold
        )
        tiles = _assign_tiles(
            sets.withColumn("connected", lit(False)), max_bytes, exact_threshold
        )
        pairs = _per_tile(
            tiles, compute_pairs, "left_id bigint, right_id bigint, similarity double"
        )
        return SimilarityJoinResult(
            persist(pairs.filter("left_id < right_id")), persist(members)
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Edges and edge-case handling follow ``similarity_join``. Rows that share an id are treated as one
    document with the edges of all its texts; a row with a null id has no component.

    The components are exact, but not every edge within a component is computed. A large cluster is
    first compared, block by block, with its most representative set (the anchor). Sets connected this
    way are not compared with each other again, so many near duplicates of one text take linear time.
    """
    exact_threshold = _as_fraction(threshold)

    def compute_forest(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(
                find_connected_components(*_find_tile_pairs(tile, exact_threshold)[:2])
            ),
            ["doc_id", "linked_to"],
        )

    with temporary_tables(docs.sparkSession) as persist:
        members, sets, max_bytes = _find_candidates(
            docs, shingle_words, exact_threshold
        )
        anchor_edges = write_scratch(
            _connect_to_anchors(sets, max_bytes, exact_threshold)
        )
        sets = lookup(sets, anchor_edges, "doc_id", max_bytes=max_bytes).withColumn(
            "connected", isnotnull("linked_to")
        )
        tile_edges = _per_tile(
            _assign_tiles(sets, max_bytes, exact_threshold),
            compute_forest,
            "doc_id bigint, linked_to bigint",
        )
        class_edges = members.select("doc_id", col("class_id").alias("linked_to"))
        components = connected_components(
            union_all([class_edges, anchor_edges, tile_edges])
        ).withColumnRenamed("node", "doc_id")
        grouped = lookup(members, components, "doc_id", max_bytes=max_bytes)
        return persist(
            grouped.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``, with all columns.

    If several rows share that id, keep the one whose text sorts last. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    row_number_col = temp_column_name()
    deduplicated = (
        docs.filter(isnotnull("doc_id"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy(desc("text"))),
        )
        .filter(col(row_number_col) == 1)
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated.drop(row_number_col))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _find_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> _Candidates:
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    order = broadcast_model(
        docs, build_ngram_order(texts, shingle_words, fold_case=True)
    )
    signature_udf = make_text_udf(
        partial(_compute_signatures, order=order, threshold=threshold),
        "n_shingles bigint, digest binary, prefix array<bigint>, must_share bigint",
    )
    signatures = write_scratch(
        with_struct_fields(texts, signature_udf("text")).drop("text")
    )
    is_matchable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    classes = (
        signatures.filter(is_matchable)
        .groupBy("digest")
        .agg(expr("min(doc_id) AS class_id"), expr("count(*) AS n"))
    )
    classes, duplicate_counts = write_scratch_with_metrics(
        classes.filter("n > 1"), sets=count("*"), docs=expr("coalesce(sum(n), 0)")
    )
    classified = lookup(
        signatures,
        classes,
        "digest",
        max_bytes=_NARROW_ROW_BYTES * duplicate_counts["sets"],
    ).withColumn(
        "class_id",
        when(is_matchable, coalesce("class_id", "doc_id")).otherwise(col("doc_id")),
    )

    candidates, candidate_counts = write_scratch_with_metrics(
        _apply_prefix_filter(classified.filter("doc_id = class_id")), sets=count("*")
    )
    max_bytes = _NARROW_ROW_BYTES * (
        candidate_counts["sets"] + duplicate_counts["docs"]
    )
    candidate_texts = (
        selective_join(texts, candidates.select("doc_id"), "doc_id", max_bytes)
        .repartition("doc_id")
        .distinct()
    )
    shingle_udf = make_text_udf(
        partial(_compute_shingle_columns, order=order),
        "n_shingles bigint, tokens array<bigint>",
    )
    sets = write_scratch(
        with_struct_fields(
            candidate_texts.join(_with_candidate_cluster(candidates), "doc_id"),
            shingle_udf("text"),
        ).drop("text")
    )
    return _Candidates(
        classified.select("doc_id", "n_shingles", "class_id"), sets, max_bytes
    )


def _apply_prefix_filter(signatures: DataFrame) -> DataFrame:
    """Keep the sets with enough prefix tokens ``shared`` by other sets; ``typicality`` sums those tokens' counts."""
    postings = signatures.select(
        "doc_id", "must_share", explode("prefix").alias("token")
    )
    shared_token_counts = (
        postings.groupBy("token").count().filter("count > 1").hint("shuffle_hash")
    )
    # Pack the count and the token's low bits into one sort key, so that ties break consistently across sets.
    frequency_key = expr("shiftleft(count, 24) | pmod(token, 1 << 24)")
    return (
        lookup(postings, shared_token_counts, "token", "inner")
        .groupBy("doc_id")
        .agg(
            collect_set("token").alias("shared"),
            max_by("token", frequency_key).alias("commonest"),
            F.sum("count").alias("typicality"),
            F.min("must_share").alias("must_share"),
        )
        .filter("size(shared) >= must_share")
    )


def _with_candidate_cluster(candidates: DataFrame) -> DataFrame:
    """Add ``family``, a cluster id that co-locates near duplicates.

    It is the id of the most representative candidate whose prefix contains this set's most frequent prefix token.
    """
    postings = candidates.select(
        "doc_id", "typicality", explode("shared").alias("commonest")
    )
    clusters = postings.groupBy("commonest").agg(
        _representative_doc_id().alias("family")
    )
    return lookup(candidates, clusters, "commonest", "inner").drop("commonest")


def _representative_doc_id() -> Column:
    return max_by("doc_id", struct("typicality", bitwise_not("doc_id")))


def _connect_to_anchors(
    sets: DataFrame, max_bytes: int, threshold: Fraction
) -> DataFrame:
    """Return an edge (``doc_id``, ``linked_to``) for each set connected to its cluster's anchor within its block."""

    def compute_anchor_edges(tile: pa.Table) -> pa.Table:
        nodes, roots = find_connected_components(*_find_tile_pairs(tile, threshold)[:2])
        anchor = tile["anchor"][0].as_py()
        connected_ids = nodes[
            np.isin(roots, roots[nodes == anchor]) & (nodes != anchor)
        ]
        return pa.table(
            {"doc_id": connected_ids, "linked_to": np.full_like(connected_ids, anchor)}
        )

    large_clusters = (
        sets.groupBy("family")
        .agg(_block_count(), _representative_doc_id().alias("anchor"))
        .filter("blocks > 1")
    )
    block_ids = when(
        expr("doc_id = anchor"), expr("sequence(0, blocks - 1)")
    ).otherwise(array(_block_id()))
    tiles = (
        lookup(sets, large_clusters, "family", "inner", max_bytes)
        .withColumn("block", explode(block_ids))
        .selectExpr(
            "struct(family, block) AS tile",
            "true AS alone",
            "false AS probe",
            "anchor",
            "doc_id",
            "tokens",
        )
    )
    return _per_tile(tiles, compute_anchor_edges, "doc_id bigint, linked_to bigint")


def _assign_tiles(sets: DataFrame, max_bytes: int, threshold: Fraction) -> DataFrame:
    """Replicate each set to every ``tile`` (pair of blocks) that needs it, on the build or the ``probe`` side.

    A set is compared with a cluster only if it shares enough prefix tokens with sets of a compatible size there.
    The ``connected`` sets of a cluster are treated as a separate cluster, which is not self-joined.
    """
    members = sets.withColumn("family", struct("family", "connected"))
    large_clusters = members.groupBy("family").agg(_block_count()).filter("blocks > 1")
    with_block_counts = lookup(
        members, large_clusters, "family", max_bytes=max_bytes
    ).fillna({"blocks": 1})
    postings = with_block_counts.withColumn("token", explode("shared"))
    token_cluster_stats = postings.groupBy(
        "token", expr("family AS other"), expr("blocks AS other_blocks")
    ).agg(
        expr("min(n_shingles) AS smallest"),
        expr("max(n_shingles) AS largest"),
        expr("count(*) AS holders"),
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    assignments = (
        lookup(postings, token_cluster_stats, "token", "inner")
        .filter("other != family OR holders > 1 AND NOT family.connected")
        .filter(
            f"{denominator} * n_shingles >= {numerator} * smallest AND {denominator} * largest >= {numerator} * n_shingles"
        )
        .groupBy("doc_id", "family", "blocks", "other", "other_blocks")
        .agg(expr("count(*) >= min(must_share) AS enough"))
        .filter("enough")
        .select(
            "*",
            _block_id().alias("block"),
            expr("explode(sequence(0, other_blocks - 1)) AS met"),
        )
        .selectExpr(
            "doc_id",
            "struct(family, block) AS own",
            "struct(other AS family, met AS block) AS met",
        )
    )
    tile_exprs = (
        "array(least(own, met), greatest(own, met)) AS tile",
        "own = met AS alone",
        "own > met AS probe",
    )
    return (
        sets.select("doc_id", "tokens")
        .join(assignments, "doc_id")
        .selectExpr(*tile_exprs, "doc_id", "tokens")
    )


def _block_count() -> Column:
    return ceil(
        greatest(count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    ).alias("blocks")


def _block_id() -> Column:
    return pmod(xxhash64("doc_id"), "blocks")


def _per_tile(
    tiles: DataFrame, compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        repartition_across_cluster(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(compute, schema)
    )


def _find_tile_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both ids and the similarity of each matching pair in a tile. A block marked ``alone`` is self-joined."""

    def extract_side(
        mask: np.ndarray,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        tokens, offsets = from_list_array(tile["tokens"].filter(mask))
        return tile["doc_id"].to_numpy()[mask], (tokens.view(np.uint64), offsets)

    is_probe = tile["probe"].to_numpy()
    build_ids, build_sets = extract_side(~is_probe)
    probe_ids, probe_sets = (
        (build_ids, None) if tile["alone"][0].as_py() else extract_side(is_probe)
    )
    build_indices, probe_indices, overlap = find_similar_sets(
        build_sets, probe_sets, threshold
    ).T
    union = (
        np.diff(build_sets[1])[build_indices]
        + np.diff((probe_sets or build_sets)[1])[probe_indices]
        - overlap
    )
    return build_ids[build_indices], probe_ids[probe_indices], overlap / union


def _build_ordered_shingle_sets(
    texts: list[bytes], order: Broadcast
) -> list[np.ndarray]:
    words = split_words(texts, fold_case=True)
    sets = segment_unique(
        order.value.rarity_keys(words), words.gram_offsets(order.value.length)
    )
    return [tokens.view(np.int64) for tokens in sets]


def _compute_shingle_columns(texts: list[bytes], order: Broadcast) -> dict[str, object]:
    sets = _build_ordered_shingle_sets(texts, order)
    return {"n_shingles": list(map(len, sets)), "tokens": stack_list_array(sets)}


def _compute_signatures(
    texts: list[bytes], order: Broadcast, threshold: Fraction
) -> dict[str, object]:
    """Compute each set's size, digest and prefix, and the minimum overlap of that prefix with any match's prefix.

    A matching set lacks at most ``size - min_overlap`` of a set's tokens, so a prefix that is n tokens longer
    contains their first n common tokens. The matching set itself has at least ``min_overlap`` tokens.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-size * threshold.numerator // threshold.denominator)

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return 1 + min_overlap(size) // _SHINGLES_PER_EXTRA_TOKEN

    sets = _build_ordered_shingle_sets(texts, order)
    sizes = np.array(list(map(len, sets)))
    prefix_lengths = sizes - min_overlap(sizes) + prefix_extension(sizes)
    return {
        "n_shingles": sizes,
        "digest": [hashlib.sha256(tokens).digest()[:16] for tokens in sets],
        "prefix": stack_list_array(
            [tokens[:length] for tokens, length in zip(sets, prefix_lengths.tolist())]
        ),
        "must_share": prefix_extension(min_overlap(sizes)),
    }
