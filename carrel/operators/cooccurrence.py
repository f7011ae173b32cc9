"""Exact co-occurrence counts for item pairs, without a full self-join on member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr, struct

from carrel.operators.joins import lookup, repartition_across_cluster
from carrel.operators.ordering import top_n_per_group
from carrel.scratch import materialize

# For pair generation, each member's items are split into tiles of about this size.
ITEMS_PER_TILE = 256
MAX_TILES = 4096

# Number of 64-bit words in an item's signature. Each member sets one bit; a saturated signature prunes little.
SIGNATURE_WORDS = 4
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(SIGNATURE_WORDS)]


def find_overlapping_items(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find all item pairs with at least ``min_shared`` common members, given distinct (``item``, ``member``) rows.

    Returns ``item_a`` < ``item_b``, their ``size_a`` and ``size_b``, the number of ``shared`` members
    and their Jaccard ``similarity``.

    Uses prefix filtering: members are ordered by item count, and each item's ``min_shared - 1`` most
    frequent members form its suffix. A qualifying pair must share a member in the remaining prefix,
    so a member linked to a large fraction of all items generates no pairs. A bitmap signature of
    each item's members prunes most other pairs before the shuffle, and a suffix member is
    looked up only if it matches the other item's signature. ``memberships`` is scanned several times.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1, all pairs of a member's items qualify"
        )
    member_degrees = memberships.groupBy("member").agg(expr("count(*) AS load"))
    with_degrees = materialize(lookup(memberships, member_degrees, "member"))

    suffixes = (
        top_n_per_group(
            with_degrees, ["item"], [desc("load"), desc("member")], min_shared - 1
        )
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(load, member))) AS aside"))
    )
    suffix_cols = [f"aside_{index}" for index in range(min_shared - 1)]
    signature_exprs = [
        f"bit_or({_signature_bit_expr('member', word)}) AS {name}"
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    item_profiles = (
        with_degrees.groupBy("item")
        .agg(expr("count(*) AS size"), *map(expr, signature_exprs))
        .filter(f"size >= {min_shared}")
        .join(suffixes, "item")
        .selectExpr(
            "item",
            "size",
            *_SIGNATURE_COLUMNS,
            "aside[0].load AS cut_load",
            *(
                f"aside[{index}].member AS {name}"
                for index, name in enumerate(suffix_cols)
            ),
        )
    )
    is_in_prefix = "load < cut_load OR load = cut_load AND member < aside_0"
    prefixes = lookup(
        with_degrees.filter("load > 1"), item_profiles, "item", "inner"
    ).filter(is_in_prefix)

    pairs = _count_candidate_pairs(prefixes, suffix_cols, min_shared)
    membership_lookup = memberships.selectExpr(
        "item AS other_item", "member", "1 AS found"
    )
    for index, column in enumerate(suffix_cols):
        unchecked_count = " + ".join(
            f"int({name} IS NOT NULL)" for name in suffix_cols[index:]
        )
        pairs = (
            pairs.filter(f"shared + {unchecked_count} >= {min_shared}")
            .withColumnRenamed(column, "member")
            .join(membership_lookup, ["other_item", "member"], "left")
            .withColumn("shared", expr("shared + coalesce(found, 0)"))
            .drop("member", "found")
        )
    jaccard_expr = "shared / (size_a + size_b - shared) AS similarity"
    qualifying_pairs = pairs.filter(f"shared >= {min_shared}")
    return qualifying_pairs.selectExpr(
        "item_a", "item_b", "size_a", "size_b", "shared", jaccard_expr
    )


def _signature_bit_expr(member_expr: str, word: int) -> str:
    """Return SQL for the bit that a member sets in the given signature word, or 0 if it hashes to another word."""
    return f"IF(pmod(hash({member_expr}) >> 6, {SIGNATURE_WORDS}) = {word}, shiftleft(1L, hash({member_expr}) & 63), 0L)"


def _count_candidate_pairs(
    prefixes: DataFrame, suffix_cols: list[str], min_shared: int
) -> DataFrame:
    """Count shared prefix members for item pairs whose signatures allow an overlap of ``min_shared``.

    Any other common member is in the suffix of the item with the earlier prefix cutoff. ``suffix_cols`` hold
    those members, to be looked up in ``other_item``, or null where its signature rules a member out.
    """

    def max_overlap_expr(left: str, right: str) -> str:
        """Return SQL for an upper bound on the overlap: each bit set only in ``left`` implies an unshared member."""
        return f"{left}.size" + "".join(
            f" - bit_count({left}.{name} & ~{right}.{name})"
            for name in _SIGNATURE_COLUMNS
        )

    def candidate_member_expr(column: str) -> str:
        member_expr = f"IF(a_first, a.{column}, b.{column})"
        matching_bits = " | ".join(
            f"(IF(a_first, b.{name}, a.{name}) & {_signature_bit_expr(member_expr, word)})"
            for word, name in enumerate(_SIGNATURE_COLUMNS)
        )
        return f"IF(({matching_bits}) != 0, {member_expr}, NULL) AS {column}"

    return (
        _generate_tiled_pairs(
            prefixes, ["item", "size", *_SIGNATURE_COLUMNS, "cut_load", *suffix_cols]
        )
        .filter(
            f"least({max_overlap_expr('a', 'b')}, {max_overlap_expr('b', 'a')}) >= {min_shared}"
        )
        .withColumn(
            "a_first",
            expr(
                "a.cut_load < b.cut_load OR a.cut_load = b.cut_load AND a.aside_0 <= b.aside_0"
            ),
        )
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.size AS size_a",
            "b.size AS size_b",
            "a_first",
            *map(candidate_member_expr, suffix_cols),
        )
        .groupBy("item_a", "item_b", "size_a", "size_b", "a_first", *suffix_cols)
        .agg(expr("count(*) AS shared"))
        .withColumn("other_item", expr("IF(a_first, item_b, item_a)"))
    )


def _generate_tiled_pairs(prefixes: DataFrame, columns: list[str]) -> DataFrame:
    """Generate each member's item pairs as structs of ``columns``: ``a`` for the lower item and ``b`` for the higher.

    Each pair of a member's tiles forms one group, so a high-degree member's pairs are generated by many tasks.
    """
    tiled = (
        prefixes.withColumn(
            "tiles", expr(f"int(least(ceil(load / {ITEMS_PER_TILE}), {MAX_TILES}))")
        )
        .selectExpr(
            "*",
            "pmod(hash(item), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "member",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "tile",
            *columns,
        )
    )
    return (
        repartition_across_cluster(tiled, "member", "low", "high")
        .groupBy("member", "low", "high")
        .agg(collect_list(struct("tile", *columns)).alias("items"))
        .selectExpr("low", "high", "items", "explode(items) AS a")
        .selectExpr("low", "high", "a", "explode(items) AS b")
        .filter("a.item < b.item AND (low = high OR a.tile != b.tile)")
        .select("a", "b")
    )
