"""Strictly typed access to JSON values stored in VARIANT columns.

A plain cast would coerce the string ``"4"`` to a number and the number ``2015`` to a string. The
``as_*`` functions return null unless the JSON value itself has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    isnull,
    lit,
    pmod,
    regexp_extract,
    rlike,
    schema_of_variant,
    startswith,
    try_element_at,
    try_variant_get,
    when,
)

# String representations of the falsy JSON values. JSON null casts to SQL null.
_FALSY_JSON_LITERALS = ("false", "0", "0.0", "-0.0", "[]", "{}")


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast the value to ``data_type``, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def _has_schema(value: Column, pattern: str) -> Column:
    return rlike(schema_of_variant(value), lit(f"^({pattern})"))


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return startswith(schema_of_variant(value), lit("STRING"))


def is_number(value: Column) -> Column:
    """Return whether the value is a JSON number."""
    return _has_schema(value, "BIGINT|DECIMAL|DOUBLE")


def json_type(value: Column) -> Column:
    """Return ``object``, ``list``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    type_names = expr(
        "map('OBJECT', 'object', 'ARRAY', 'list', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    )
    return try_element_at(
        type_names, regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    )


def is_empty(value: Column) -> Column:
    """Return whether the value is missing or falsy: null, false, 0, "", [] or {}."""
    text = try_cast_variant(value, "string")
    return isnull(text) | when(is_string(value), text == "").otherwise(
        text.isin(*_FALSY_JSON_LITERALS)
    )


def is_mistyped_text(value: Column) -> Column:
    """Return whether a value expected to be text is neither a string nor empty."""
    return ~(is_string(value) | is_empty(value))


def as_text(value: Column) -> Column:
    """Extract the decoded value of a JSON string."""
    return when(is_string(value), try_cast_variant(value, "string"))


def as_number(value: Column, data_type: str) -> Column:
    """Extract a JSON number that fits ``data_type``. Decimals round half up; integers truncate toward zero."""
    return when(is_number(value), try_cast_variant(value, data_type))


def as_whole_number(value: Column, data_type: str) -> Column:
    """Extract a JSON number that has no fractional part and fits ``data_type``."""
    is_integer = _has_schema(value, r"BIGINT|DECIMAL\(\d+,0\)")
    is_integral_double = _has_schema(value, "DOUBLE") & (
        pmod(try_cast_variant(value, "double"), 1) == 0
    )
    return when(is_integer | is_integral_double, try_cast_variant(value, data_type))


def as_date(value: Column) -> Column:
    """Parse a JSON string that contains a valid date in ``yyyy-MM-dd`` format."""
    text = try_cast_variant(value, "string")
    return when(rlike(text, lit(r"\A(?!0000)\d{4}-\d\d-\d\d\z")), text.try_cast("date"))


def as_type(value: Column, data_type: str) -> Column:
    """Extract the value as ``string``, ``date``, ``decimal(p,s)`` or an integer type; null if it is incompatible."""
    if data_type == "string":
        return as_text(value)
    if data_type == "date":
        return as_date(value)
    return (
        as_number(value, data_type)
        if data_type.startswith("decimal")
        else as_whole_number(value, data_type)
    )
