"""Equi-join keys for the condition ``value > bound`` between non-negative integers.

A value exceeds a bound if and only if it has a 1 at the most significant bit where they differ.
Each side is exploded into at most 63 candidate bit prefixes (dyadic ranges). A pair shares exactly one
prefix if it satisfies the condition and none otherwise. Values can therefore be summed or ranked per
prefix, and each bound combines a few of these aggregates instead of joining to every value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def explode_value_ranges(value: str) -> Column:
    """Return a generator column ``span`` with one row per set bit of the integer expression ``value``."""
    return _explode_dyadic_ranges(value, 1)


def explode_ranges_above(bound: str) -> Column:
    """Return a generator column ``span`` with the ranges that together cover all values above ``bound``."""
    return _explode_dyadic_ranges(bound, 0)


def _explode_dyadic_ranges(int_expr: str, bit_value: int) -> Column:
    """Emit one range per bit equal to ``bit_value``, keyed by its lower bound: the higher bits, a 1, then zeros."""
    int_expr = f"CAST({int_expr} AS BIGINT)"
    bit_positions = (
        f"filter(sequence(0, 62), bit -> getbit({int_expr}, bit) = {bit_value})"
    )
    return expr(
        f"explode(transform({bit_positions}, bit -> shiftleft(shiftright({int_expr}, bit) | 1, bit))) AS span"
    )
