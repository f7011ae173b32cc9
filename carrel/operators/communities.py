"""Community detection in bipartite graphs by greedy modularity optimization.

Modularity compares intra-community edges with the number expected in a random graph with the same
degrees, so a hub connected to every node does not attract nodes to its community. With one side's
communities fixed, all nodes on the other side can be assigned in parallel (Barber, "Modularity and community
detection in bipartite networks", 2007). This needs only joins and aggregations, none of which
produces more than a few rows per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from carrel.operators.joins import ROW_BYTES, lookup
from carrel.scratch import temporary_tables, write_scratch_with_metrics, write_scratch

# Two communities merge if their shared edge count exceeds MERGE_LIFT times the expected count, and the
# excess is more than MERGE_DEVIATIONS standard deviations plus MERGE_MARGIN, which guards against tiny counts.
MERGE_LIFT = 3
MERGE_DEVIATIONS = 3
MERGE_MARGIN = 1


def bipartite_communities(
    edges: DataFrame, seeds: DataFrame | None = None, tolerance: float = 1e-3
) -> DataFrame:
    """Label distinct (``member``, ``item``) edges with the ``member_community`` and ``item_community`` of their endpoints.

    Communities are initialized from ``seeds`` (``item``, ``item_community``); items that no seed reaches start as
    singletons. By default, items are grouped by the MinHash of their members, which matches with probability equal
    to their Jaccard similarity. Each iteration reassigns both sides in turn and merges closely linked communities,
    until modularity improves by less than ``tolerance``. Returns the assignment with the highest modularity.
    """
    with temporary_tables(edges.sparkSession) as retain:
        with_degrees = edges
        for side in ("member", "item"):
            with_degrees = lookup(
                with_degrees,
                edges.groupBy(side).agg(expr(f"count(*) AS {side}_degree")),
                side,
            )
        edges, metrics = write_scratch_with_metrics(with_degrees, total=count("*"))
        num_edges = max(metrics["total"], 1)

        def label_edges(*assignments: DataFrame) -> DataFrame:
            labelled_edges = edges
            for assignment in assignments:
                labelled_edges = lookup(
                    labelled_edges,
                    assignment,
                    assignment.columns[0],
                    max_bytes=num_edges * ROW_BYTES,
                )
            return labelled_edges

        if seeds is None:
            items = edges.groupBy("item").agg(
                expr("min_by(member, xxhash64(member)) AS item_community")
            )
        else:
            seeded_items = _assign_communities(
                label_edges(
                    _assign_communities(label_edges(seeds), "member", "item", num_edges)
                ),
                "item",
                "member",
                num_edges,
            )
            items = (
                label_edges(seeded_items)
                .selectExpr("item", "coalesce(item_community, item) AS item_community")
                .distinct()
            )

        best_assignment, best_modularity = None, -1.0
        while True:
            members = _assign_communities(
                label_edges(items), "member", "item", num_edges
            )
            items = _assign_communities(
                label_edges(members), "item", "member", num_edges
            )
            edge_counts = write_scratch(
                label_edges(members, items)
                .groupBy("member_community", "item_community")
                .count()
            )
            volumes, modularity = _compute_volumes_and_modularity(
                edge_counts, num_edges
            )
            gain = modularity - best_modularity
            if gain > 0:
                best_assignment, best_modularity = (
                    label_edges(members, items),
                    modularity,
                )
            if gain < tolerance:
                return retain(
                    best_assignment.select(
                        "member", "item", "member_community", "item_community"
                    )
                )
            items = _merge_communities(edge_counts, volumes, items, num_edges)


def _assign_communities(
    edges: DataFrame, side: str, other_side: str, num_edges: int
) -> DataFrame:
    """Assign each node on ``side`` to the neighbouring community with the highest modularity gain."""
    neighbour_counts = (
        edges.filter(f"{other_side}_community IS NOT NULL")
        .groupBy(
            side,
            expr(f"{side}_degree AS degree"),
            expr(f"{other_side}_community AS community"),
        )
        .count()
    )
    volumes = neighbour_counts.groupBy("community").agg(expr("sum(count) AS volume"))
    best_community_expr = f"max(struct(count - volume / {num_edges} * degree, community)).community AS {side}_community"
    candidates = lookup(
        neighbour_counts, volumes, "community", max_bytes=num_edges * ROW_BYTES
    )
    return write_scratch(candidates.groupBy(side).agg(expr(best_community_expr)))


def _compute_volumes_and_modularity(
    edge_counts: DataFrame, num_edges: int
) -> tuple[DataFrame, float]:
    """Return each community's volume (total degree) on the member and item sides, and the overall modularity."""
    endpoints_expr = "stack(2, member_community, count, 0L, item_community, 0L, count) AS (community, of_members, of_items)"
    volumes, metrics = write_scratch_with_metrics(
        edge_counts.selectExpr(
            endpoints_expr,
            "IF(member_community = item_community, count / 2, 0) AS inside",
        )
        .groupBy("community")
        .agg(
            expr(
                "struct(double(sum(of_members)) AS members, double(sum(of_items)) AS items) AS volume"
            ),
            expr("sum(inside) AS inside"),
        ),
        excess=expr(
            f"coalesce(sum(inside) - sum(volume.members * volume.items) / {num_edges}, 0)"
        ),
    )
    return volumes.drop("inside"), metrics["excess"] / num_edges


def _merge_communities(
    edge_counts: DataFrame, volumes: DataFrame, items: DataFrame, num_edges: int
) -> DataFrame:
    """Reassign each community's items to the most closely linked larger community, if any meets the merge thresholds."""
    endpoints_expr = "stack(2, member_community, item_community, item_community, member_community) AS (small, large)"
    pairs = edge_counts.selectExpr("count", endpoints_expr)
    max_bytes = num_edges * ROW_BYTES
    pairs = pairs.groupBy("small", "large").agg(expr("sum(count) AS shared"))
    for community_col, volume_col in (("small", "s"), ("large", "l")):
        pairs = lookup(
            pairs,
            volumes.toDF(community_col, volume_col),
            community_col,
            max_bytes=2 * max_bytes,
        )
    merges, metrics = write_scratch_with_metrics(
        pairs.filter("(s.members + s.items, small) < (l.members + l.items, large)")
        .selectExpr(
            "*", f"(s.members * l.items + l.members * s.items) / {num_edges} AS chance"
        )
        .filter(
            f"shared > greatest({MERGE_LIFT} * chance, chance + {MERGE_DEVIATIONS} * sqrt(chance) + {MERGE_MARGIN})"
        )
        .groupBy(expr("small AS item_community"))
        .agg(
            expr("max(struct((shared - chance) / sqrt(chance), large)).large AS target")
        ),
        moving=count("*"),
    )
    # A target may itself be merged. Resolve such chains by pointer jumping, doubling the distance on each pass.
    while metrics["moving"]:
        next_targets = merges.selectExpr("item_community AS target", "target AS onward")
        chained_merges = lookup(merges, next_targets, "target", max_bytes=max_bytes)
        merges, metrics = write_scratch_with_metrics(
            chained_merges, moving=count("onward")
        )
        merges = merges.selectExpr(
            "item_community", "coalesce(onward, target) AS target"
        )
    items_with_targets = lookup(items, merges, "item_community", max_bytes=max_bytes)
    return items_with_targets.selectExpr(
        "item", "coalesce(target, item_community) AS item_community"
    )
