"""Column expressions for parsing numbers from strings and rounding averages for display."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, ltrim, pmod, when

from carrel.functions.text import strip

MAX_BIGINT = 2**63 - 1


def unsigned_number(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_clamped_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, clamping on overflow. Return null for any other input."""
    magnitude = coalesce(ltrim(text, lit("+-")).try_cast("bigint"), lit(MAX_BIGINT))
    sign = when(text.startswith("-"), -1).otherwise(1)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), sign * magnitude)


def parse_integer_param(raw_value: Column | str, default: int) -> Column:
    """Strip and parse a request parameter as an integer. Return ``default`` if it is missing and null if invalid."""
    return parse_clamped_integer(strip(coalesce(raw_value, lit(str(default)))))


def round_hundredths(value: Column) -> Column:
    """Round the exact binary value of a double to two decimal places, with ties to even.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat 107/40 as
    the tie 2.675 although the double is slightly smaller. Splitting the value into its leading 24 bits
    and a remainder makes both multiplications by 100 exact, so the comparison with the midpoint is exact too.
    """
    high_part = value.cast("float").cast("double")
    scaled_floor = floor(value * 100)
    midpoint_offset = (high_part * 100 - (scaled_floor + 0.5)) + (
        value - high_part
    ) * 100
    return (
        scaled_floor
        + when(midpoint_offset > 0, 1)
        .when(midpoint_offset < 0, 0)
        .otherwise(pmod(scaled_floor, 2))
    ) / 100
