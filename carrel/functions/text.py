"""Column expressions for normalizing user input and stored text before comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or all whitespace. Only leading whitespace is scanned."""
    return isnull(text) | (ltrim(text, lit(WHITESPACE_CHARS)) == "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, leaving accented and non-Latin uppercase letters unchanged."""
    # ``lower`` is several times faster than ``translate``, and equivalent on ASCII text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalize(text: Column | str) -> Column:
    """Lowercase the text and keep only a-z and 0-9. Accented letters are removed, not transliterated."""
    return regexp_replace(lower(text), "[^a-z0-9]+", "")


def normalize_search_term(raw_term: Column | str) -> Column:
    """Strip and lowercase a search term. Null becomes an empty string."""
    return lower(strip(coalesce(raw_term, lit(""))))


def tokenize(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
