"""Iterative solver for large sparse linear systems ``x = c + A x`` where ``A`` is a contraction."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr, lit

from carrel.concurrency import run_concurrently
from carrel.operators.joins import union_all
from carrel.scratch import IterationTable, write_scratch_with_metrics, write_scratch
from carrel.session import estimate_partitions

MAX_CYCLES = 200

# Entries of a skewed source node are salted into splits, sized so that this many fill a partition.
SPLITS_PER_PARTITION = 16

# Below this many equations, a matrix-vector product costs the same however few entries it touches.
LARGE_SYSTEM_THRESHOLD = 10_000

# A long cycle converges faster per product, but a short one does less work beyond the required tolerance.
SHORT_CYCLE_STEPS = 6
LONG_CYCLE_STEPS = 12


class _PartitionedMatrix(NamedTuple):
    """A factor's cached ``entries``, partitioned by source ``node`` and ``piece``, and its salted nodes (``hubs``)."""

    entries: DataFrame
    hubs: DataFrame
    partitions: int


def solve(
    equations_df: DataFrame, factors: Sequence[DataFrame], steps: int | None = None
) -> DataFrame:
    """Solve for the ``value`` of each integer ``node``, given its equation's ``constant`` and ``tolerance``.

    ``A`` is the ``factors`` applied in sequence, each a table of ``source``, ``target`` and ``weight``.
    Weights must be non-negative and sum to less than 1 per source. On return, every equation's
    residual is within its tolerance.

    Each cycle multiplies the residual by ``A`` up to ``steps`` times. Fixed-point iteration would sum
    these products; this solver weights them to minimize the residual (restarted GMRES), which needs
    far fewer passes. Only a small Gram matrix is collected to the driver to compute the weights.

    The factors are shuffled once. After that, only vectors and partial sums are shuffled, at any scale.
    Larger systems are more likely to contain a few slowly converging equations, such as a closed loop of nodes.
    A large system therefore runs one full cycle, long by default, to converge most equations. All later
    cycles are local: they propagate only significant residuals and skip the other entries.
    """
    spark = equations_df.sparkSession
    state_df, initial_metrics = write_scratch_with_metrics(
        equations_df.selectExpr(
            "node", "tolerance", "0D AS value", "double(constant) AS residual"
        ),
        nodes=count("*"),
        worst=expr("coalesce(max(abs(residual) / tolerance), 0)"),
        floor=expr("double(min(tolerance)) / 2"),
    )
    is_large = initial_metrics["nodes"] >= LARGE_SYSTEM_THRESHOLD
    steps = steps or (LONG_CYCLE_STEPS if is_large else SHORT_CYCLE_STEPS)
    materialized_factors = run_concurrently(
        spark, *(partial(_materialize_factor, factor) for factor in factors)
    )
    partitions = estimate_partitions(
        spark,
        max(initial_metrics["nodes"], *(size for _, size in materialized_factors)),
    )
    matrices = run_concurrently(
        spark,
        *(
            partial(_partition_factor, entries, size, partitions)
            for entries, size in materialized_factors
        ),
    )
    try:
        # Spark only knows a cached table's partitioning once the cache has been populated.
        run_concurrently(spark, *(matrix.entries.count for matrix in matrices))
        table, product_tables, max_residual = (
            IterationTable(),
            [IterationTable() for _ in range(steps)],
            initial_metrics["worst"],
        )
        for cycle in range(MAX_CYCLES):
            if max_residual <= 1:
                return state_df.select("node", "value")
            floor = initial_metrics["floor"] if is_large and cycle > 0 else 0
            state_df, max_residual = _minimize_residual(
                *_compute_krylov_products(state_df, matrices, product_tables, floor),
                table,
            )
        raise RuntimeError(
            f"No convergence in {MAX_CYCLES} cycles: an equation is off by {max_residual:.3g} tolerances"
        )
    finally:
        for matrix in matrices:
            matrix.entries.unpersist()


def _materialize_factor(factor: DataFrame) -> tuple[DataFrame, int]:
    """Write a factor to a scratch table so lost partitions can be recomputed. Return its entries and row count."""
    entries, metrics = write_scratch_with_metrics(
        factor.selectExpr("source AS node", "target", "weight"), size=count("*")
    )
    return (
        entries.selectExpr("*", "xxhash64(target, _metadata.row_index) AS salt"),
        metrics["size"],
    )


def _partition_factor(
    entries: DataFrame, size: int, partitions: int
) -> _PartitionedMatrix:
    """Partition the entries by source node, salting hubs (nodes with more entries than fit in one split).

    There are at most ``SPLITS_PER_PARTITION`` hubs per partition, so the hub table is safe to broadcast.
    """
    split_size = size // (partitions * SPLITS_PER_PARTITION) + 1
    hubs_df = write_scratch(
        entries.groupBy("node")
        .agg(expr(f"ceil(count(*) / {split_size}) AS pieces"))
        .filter("pieces > 1")
    )
    salted_df = entries.join(broadcast(hubs_df), "node", "left").selectExpr(
        "bigint(node) AS node",
        "pmod(salt, coalesce(pieces, 1)) AS piece",
        "target",
        "weight",
    )
    return _PartitionedMatrix(
        salted_df.repartition(partitions, "node", "piece").cache(), hubs_df, partitions
    )


def _multiply(matrix: _PartitionedMatrix, vector: DataFrame) -> DataFrame:
    """Multiply the matrix by a sparse vector of ``node`` and ``amount``, omitting nodes with no contributions."""
    replicated_df = (
        vector.join(broadcast(matrix.hubs), "node", "left")
        .selectExpr(
            "bigint(node) AS node",
            "amount",
            "explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece",
        )
        .repartition(matrix.partitions, "node", "piece")
    )
    return (
        matrix.entries.join(replicated_df.hint("shuffle_hash"), ["node", "piece"])
        .groupBy(expr("target AS node"))
        .agg(expr("sum(weight * amount) AS amount"))
    )


def _compute_krylov_products(
    state_df: DataFrame,
    matrices: Sequence[_PartitionedMatrix],
    product_tables: Sequence[IterationTable],
    floor: float,
) -> tuple[DataFrame, list[str]]:
    """Return the state with product columns ``v1``, ``v2``, ... and the SQL for each product's search direction.

    Each product is ``A`` times its direction. The first direction is the residual, and each later one is the
    previous product. In a local cycle (non-zero ``floor``), directions drop residuals within half their
    tolerance and amounts within the floor. Dropped values remain in the residual, so no accuracy is lost,
    but they do not fan out through the hubs to all other nodes.

    Each product is written to its own table in ``product_tables``, so later steps do not have to rewrite it.
    """
    state_df = state_df.filter("node IS NOT NULL")
    direction = (
        "IF(abs(residual) > tolerance / 2, residual, 0D)" if floor else "residual"
    )
    vector = state_df.selectExpr("node", f"{direction} AS amount").filter("amount != 0")
    directions, product_dfs, total_rows = [], [], 0
    for power, table in enumerate(product_tables, 1):
        for matrix in matrices:
            vector = _multiply(matrix, vector)
        exceeds_floor = F.abs("amount") > floor
        vector, metrics = table.write(
            vector, size=count("*"), passed_on=count_if(exceeds_floor)
        )
        directions.append(direction)
        product_dfs.append(vector.withColumn("power", lit(power)))
        total_rows += metrics["size"]
        if not metrics["passed_on"]:
            break
        vector = vector.filter(exceeds_floor)
        direction = f"IF(abs(v{power}) > {floor:.17e}, v{power}, 0D)"
    products_df = (
        union_all(product_dfs)
        .repartition(estimate_partitions(state_df.sparkSession, total_rows), "node")
        .groupBy("node")
        .agg(
            *(
                expr(f"sum(IF(power = {j}, amount, 0D)) AS v{j}")
                for j in range(1, len(directions) + 1)
            )
        )
    )
    zero_filled_exprs = (
        f"coalesce({name}, 0D) AS {name}" for name in products_df.columns[1:]
    )
    return (
        state_df.join(products_df.hint("merge"), "node", "left").selectExpr(
            *state_df.columns, *zero_filled_exprs
        ),
        directions,
    )


def _minimize_residual(
    products_df: DataFrame, directions: Sequence[str], table: IterationTable
) -> tuple[DataFrame, float]:
    """Return the next state and its maximum residual, as a multiple of the tolerance.

    Adding a search direction ``d`` to the solution reduces the residual by ``d - A d``.
    """
    reductions = [f"({direction} - v{j})" for j, direction in enumerate(directions, 1)]
    terms = [*reductions, "residual"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products_df, dot_products = table.write(
        products_df,
        **{
            f"dot_{i}_{j}": expr(
                f"sum({terms[i]} * {terms[j]} / (tolerance * tolerance))"
            )
            for i, j in index_pairs
        },
    )
    gram_matrix = np.empty((len(terms), len(terms)))
    for i, j in index_pairs:
        gram_matrix[i, j] = gram_matrix[j, i] = dot_products[f"dot_{i}_{j}"]
    # Normalize, because later reductions are far smaller than early ones and would be treated as rounding error.
    norms = np.sqrt(gram_matrix.diagonal()[:-1])
    norms[norms == 0] = 1
    scaled_weights = np.linalg.lstsq(
        gram_matrix[:-1, :-1] / np.outer(norms, norms),
        gram_matrix[:-1, -1] / norms,
        rcond=None,
    )[0]

    def build_residual_expr(weights: Sequence[float]) -> str:
        return (
            "residual - ("
            + " + ".join(
                f"{weight:.17e} * {reduction}"
                for weight, reduction in zip(weights, reductions)
            )
            + ")"
        )

    # Fixed-point iteration (unit weights) always reduces the total residual, so picking the better candidate cannot stall.
    candidate_weights = [scaled_weights / norms, np.ones(len(directions))]
    error_exprs = [
        f"abs({build_residual_expr(weights)})" for weights in candidate_weights
    ]
    error_stats = products_df.selectExpr(
        *(f"struct(sum({error}), max({error} / tolerance))" for error in error_exprs)
    ).first()
    (_, max_residual), weights = min(
        zip(error_stats, candidate_weights), key=lambda candidate: candidate[0]
    )
    value_expr = "value + " + " + ".join(
        f"{weight:.17e} * {direction}" for weight, direction in zip(weights, directions)
    )
    state_df = products_df.selectExpr(
        "node",
        "tolerance",
        f"{value_expr} AS value",
        f"{build_residual_expr(weights)} AS residual",
    )
    return state_df, max_residual
