"""Iterative graph algorithms over edge tables. Neighbours are aggregated or joined, never collected into lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from carrel.operators.joins import ROW_BYTES, lookup
from carrel.operators.linear import solve
from carrel.scratch import IterationTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That root node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path of n nodes takes about log n iterations.
    """
    endpoint_cols = ", ".join(edges.columns)
    edges = edges.selectExpr(
        f"greatest({endpoint_cols}) AS high", f"least({endpoint_cols}) AS low"
    ).filter("high != low")
    table = IterationTable()
    edges, metrics = table.write(edges, moved=count("*"))
    max_bytes = metrics["moved"] * ROW_BYTES

    def with_min_neighbour(current_edges: DataFrame, endpoint_col: str) -> DataFrame:
        min_neighbours = (
            current_edges.groupBy("high")
            .agg(expr("min(low) AS lowest"))
            .withColumnRenamed("high", endpoint_col)
        )
        return lookup(current_edges, min_neighbours, endpoint_col, max_bytes=max_bytes)

    while metrics["moved"]:
        large_star = with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = with_min_neighbour(large_star, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        deduped_edges = small_star.groupBy("high", "low").agg(
            expr("any(moved) AS moved")
        )
        edges, metrics = table.write(deduped_edges, moved=count_if("moved"))
    return edges.selectExpr("high AS node", "low AS component")


def bipartite_k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the edges of the largest subgraph in which every node has a degree of at least ``min_degree``.

    ``edges`` must have two columns, one per side, and no duplicate rows. Nodes below the threshold are
    removed from each side in turn until none remain.
    """
    table = IterationTable()
    edges, metrics = table.write(edges, size=count("*"))
    previous_size = None
    while metrics["size"] not in (0, previous_size):
        previous_size = metrics["size"]
        for side in edges.columns:
            low_degree_nodes = (
                edges.groupBy(side).count().filter(f"count < {min_degree}").select(side)
            )
            edges = lookup(
                edges, low_degree_nodes, side, "left_anti", previous_size * ROW_BYTES
            ).select(*edges.columns)
        edges, metrics = table.write(edges, size=count("*"))
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` from weighted ``edges`` (``source``, ``target``, ``weight``).

    A dangling node distributes its score over all nodes. That only rescales the solution of
    ``x = 1 + damping * P x``, so this system is solved and then normalized. If every residual is at
    most e, the relative error is at most e for each value and about 2e for each score,
    so every score is within the relative ``precision`` of its converged value.
    """
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS total"))
    transitions = lookup(edges, out_weights, "source").withColumn(
        "weight", expr("weight / total") * damping
    )
    tolerance = lit(precision / (2 + precision)).alias("tolerance")
    solution = solve(
        nodes.select("node", expr("1 AS constant"), tolerance), [transitions]
    )
    return solution.select(
        "node", (col("value") / solution.agg(F.sum("value")).scalar()).alias("score")
    )
