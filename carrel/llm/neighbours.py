"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to one leaf. Queries probe leaves in
best-bin-first order (Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data",
2014). The number of probes is calibrated by increasing it until a sample of the queries reaches the target
recall against exact search. Queries are then cogroupedws with their leaves' rows in tiles of bounded size, so
a heavily skewed leaf is split into many tiles.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from carrel.llm.frames import broadcast_model
from carrel.llm.kernels.arrays import (
    mark_run_starts,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from carrel.llm.kernels.batches import from_list_array, to_list_array
from carrel.llm.kernels.kmeans_tree import KMeansTree, fit_tree
from carrel.operators.joins import repartition_across_cluster
from carrel.scratch import write_scratch_with_metrics, write_scratch

# Approximate upper bounds on the number of indexed rows and queries compared in one tile.
TILE_ROWS, TILE_QUERIES = 2048, 512

_MIN_LEAF_SAMPLE = 16
_PROBE_GROWTH_FACTOR = 1.1
_NEIGHBOUR_LIST_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"

_log = logging.getLogger(__name__)


class VectorIndex(NamedTuple):
    """``rows`` has ``vec_id``, ``embedding`` and ``leaf``. ``leaf_sizes`` holds the row count per ``tree`` node."""

    rows: DataFrame
    tree: Broadcast
    leaf_sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall it achieved on the sampled queries."""

    leaf_visits: int
    recall: float


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, at the target ``recall``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id. A query never
    matches its own id, and matches all other vectors if there are fewer than ``k``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. Empty input gives an empty result.
    """
    index = build_index(vectors)
    queries = write_scratch(filter_valid_vectors(queries))
    calibration = calibrate(index, queries, k, recall)
    _log.info(
        "Of %d leaves, visiting %d gives recall %.3f",
        np.count_nonzero(index.leaf_sizes),
        *calibration,
    )
    return search(index, queries, k, calibration.leaf_visits)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector, deduplicated by id."""
    all_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value != 0)"
    )
    return valid_vectors.groupBy(col("vec_id").cast("bigint")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, branching: int = 16, sample_values: int = 1 << 23
) -> VectorIndex:
    """Fit a k-means tree and assign every valid vector to a leaf, targeting about sqrt(n) rows per leaf.

    The tree is fitted on a sample of at most ``sample_values`` vector components, which also bounds its size.
    """
    rows, metrics = write_scratch_with_metrics(
        filter_valid_vectors(vectors),
        count=count("*"),
        width=F.max(F.size("embedding")),
    )
    num_rows = max(metrics["count"], 1)
    width = metrics["width"] or 1
    sample = (
        _sample_vectors(rows, max(sample_values // width, 1), width)[1]
        if metrics["count"]
        else np.zeros((1, 1))
    )
    tree = fit_tree(
        sample, max(len(sample) / math.sqrt(num_rows), _MIN_LEAF_SAMPLE), branching
    )
    broadcast_tree = broadcast_model(rows, tree)

    @arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(broadcast_tree.value.leaves_of(_to_matrix(embeddings, width)))

    indexed_rows = write_scratch(rows.withColumn("leaf", assign_leaf("embedding")))
    return VectorIndex(indexed_rows, broadcast_tree, _count_by_leaf(indexed_rows, tree))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 512,
) -> Calibration:
    """Increase the probe count until a sample of up to ``sample_size`` queries reaches ``recall`` against brute force."""
    tree = index.tree.value
    query_ids, query_vectors = _sample_vectors(
        queries, sample_size, tree.centres.shape[1]
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + TILE_ROWS]
            for batch in batches
            for start in range(0, len(batch), TILE_ROWS)
        )
        top_k = []
        for block in blocks:
            top_k = [
                _merge_top_k_lists(
                    [*top_k, _score_block(query_ids, query_vectors, block, k)], k
                )
            ]
        yield from top_k

    ground_truth = _merge_by_query(
        index.rows.select("vec_id", "embedding").mapInArrow(
            brute_force_search, _NEIGHBOUR_LIST_SCHEMA
        ),
        k,
    )
    neighbour_leaves = (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("leaf"))
        .collect()
    )
    vectors_by_id = dict(zip(query_ids.tolist(), query_vectors))
    required_probes = []
    for query_id, leaves in neighbour_leaves:
        rank_by_leaf = {
            leaf: rank
            for rank, leaf in enumerate(
                tree.best_bins_first(vectors_by_id[query_id]), 1
            )
        }
        required_probes += [rank_by_leaf[leaf] for leaf in leaves]

    required_probes = np.array(required_probes or [1])
    num_probes = 1
    while np.mean(required_probes <= num_probes) < min(recall, 1):
        num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
    return Calibration(num_probes, float(np.mean(required_probes <= num_probes)))


def search(
    index: VectorIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    """Return the top ``k`` rows from each valid query's first ``leaf_visits`` leaves.

    More leaves are probed if those hold too few rows.
    """
    broadcast_tree = index.tree
    leaf_sizes = index.leaf_sizes
    width = broadcast_tree.value.centres.shape[1]

    @arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        probe_leaves = [
            _select_probe_leaves(
                broadcast_tree.value, leaf_sizes, query, leaf_visits, k + 1
            )
            for query in _to_matrix(embeddings, width)
        ]
        return pa.array(probe_leaves, pa.list_(pa.int32()))

    def search_tile(tile_queries: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.table(
            _score_block(
                np.asarray(tile_queries["vec_id"]),
                _to_matrix(tile_queries["embedding"], width),
                rows,
                k,
            )
        )

    routed_queries = write_scratch(
        queries.select(
            "vec_id", "embedding", route_queries("embedding").alias("leaves")
        )
    )
    probes = routed_queries.select(
        "vec_id", "embedding", explode("leaves").alias("leaf")
    )
    tile_grid = {
        "leaf": np.arange(len(leaf_sizes), dtype=np.int32),
        "shards": -(-leaf_sizes // TILE_ROWS),
        "blocks": -(-_count_by_leaf(probes, broadcast_tree.value) // TILE_QUERIES),
    }
    tile_grid = broadcast(
        queries.sparkSession.createDataFrame(pa.table(tile_grid)).filter("blocks > 0")
    )

    def group_by_tile(
        rows: DataFrame, hash_col: str, replicate_col: str
    ) -> GroupedData:
        tiled_rows = rows.join(tile_grid, "leaf").selectExpr(
            "vec_id",
            "embedding",
            "leaf",
            f"pmod(xxhash64(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {replicate_col}s - 1)) AS {replicate_col}",
        )
        return repartition_across_cluster(tiled_rows, "leaf", "shard", "block").groupBy(
            "leaf", "shard", "block"
        )

    tiles = group_by_tile(probes, "block", "shard").cogroup(
        group_by_tile(index.rows, "shard", "block")
    )
    return _merge_by_query(tiles.applyInArrow(search_tile, _NEIGHBOUR_LIST_SCHEMA), k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because components beyond the index width would only be multiplied by zeros.
    """
    values, offsets = from_list_array(embeddings)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _sample_vectors(
    rows: DataFrame, size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of at most ``size`` rows, sampled deterministically by id hash."""
    sample_key = shiftrightunsigned(xxhash64("vec_id", lit("sample")), 11) / float(
        1 << 53
    )
    sample = (
        rows.filter(sample_key * rows.count() < size)
        .orderBy(sample_key, "vec_id")
        .limit(size)
        .toArrow()
    )
    return np.asarray(sample["vec_id"]), _to_matrix(sample["embedding"], width)


def _count_by_leaf(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    leaf_counts = rows.groupBy("leaf").count().toArrow()
    counts = np.zeros(len(tree.centres), np.int64)
    counts[np.asarray(leaf_counts["leaf"])] = leaf_counts["count"]
    return counts


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    min_leaves: int,
    min_rows: int,
) -> list[int]:
    leaves, num_rows = [], 0
    for leaf in tree.best_bins_first(query):
        if leaf_sizes[leaf]:
            leaves.append(leaf)
            num_rows += leaf_sizes[leaf]
            if len(leaves) >= min_leaves and num_rows >= min_rows:
                break
    return leaves


def _score_block(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.RecordBatch | pa.Table, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows within a block.

    Rounding in a matrix product varies with position, which would make tie-breaking nondeterministic. The
    product is therefore only used to select candidates, which are rescored one component at a time.
    """
    vec_ids = np.asarray(rows["vec_id"])
    vectors = _to_matrix(rows["embedding"], queries.shape[1])
    candidate_mask = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        approx_scores = np.where(candidate_mask, queries @ vectors.T, -np.inf)
        tolerance = (
            1e-10
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        candidate_mask &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_indices, row_indices = np.nonzero(candidate_mask)
    scores = np.zeros(len(query_indices))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_indices] * vector_component[row_indices]
    return _build_top_k_lists(query_ids[query_indices], vec_ids[row_indices], scores, k)


def _build_top_k_lists(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((vec_ids, -scores, query_ids))
    group_offsets = run_offsets(mark_run_starts(query_ids[order]))
    top_indices = order[
        concat_ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), k))
    ]
    offsets = run_offsets(mark_run_starts(query_ids[top_indices]))
    list_columns = {
        "vec_ids": to_list_array(vec_ids[top_indices], offsets),
        "scores": to_list_array(scores[top_indices], offsets),
    }
    return pa.record_batch(
        {"query_id": query_ids[top_indices[offsets[:-1]]], **list_columns}
    )


def _merge_top_k_lists(partial_lists: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    def flatten(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        vec_ids, offsets = from_list_array(batch["vec_ids"])
        return (
            batch["query_id"].to_numpy()[segment_ids(offsets)],
            vec_ids,
            from_list_array(batch["scores"])[0],
        )

    return _build_top_k_lists(
        *map(np.concatenate, zip(*map(flatten, partial_lists))), k
    )


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        merged = _merge_top_k_lists([*carryover, batch], k)
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _merge_by_query(partial_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial lists into its top ``k``, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    by_query = partial_lists.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(partial(_merge_sorted, k=k), _NEIGHBOUR_LIST_SCHEMA)
    ranked = merged.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, found)"
    )
    return ranked.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_ids AS vec_id",
        "found.scores AS score",
    )
