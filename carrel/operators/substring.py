"""Exact many-to-many substring join between search patterns and texts.

In a pattern, ``%`` matches any sequence of characters and ``_`` matches exactly one. All other
characters, including the backslash, are literal.

The join avoids a cross product. A text can match only if it contains every byte n-gram in the
pattern's literal parts. Each pattern therefore selects one n-gram as its anchor, is equi-joined to
the texts on that n-gram, and is verified against only those candidates. The anchor is the n-gram
shared with the fewest other patterns. Nearly every anchor is then unique to one pattern, so the
candidate count scales with the total text length rather than with patterns times texts.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    expr,
    lit,
    regexp_replace,
    rlike,
    translate,
    when,
)

from carrel.operators.joins import (
    ROW_BYTES,
    can_broadcast,
    lookup,
    selective_join,
    repartition_across_cluster,
    union_all,
)
from carrel.scratch import write_scratch_with_metrics

# Each pattern uses the largest n-gram width that fits in one of its literal parts. A wildcard-only
# pattern has width 0 and is keyed on the minimum text length it requires instead of an n-gram.
NGRAM_WIDTHS = (0, 1, 2, 4, 8, 16)

_LITERAL_PARTS = "CAST(split(pattern, '[%_]+') AS ARRAY<BINARY>)"


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Return whether the text contains the pattern.

    Each segment between ``%`` wildcards is matched at its first occurrence using an atomic group.
    This avoids the catastrophic backtracking that LIKE can hit on patterns with many wildcards.
    """
    escaped_pattern = regexp_replace(pattern, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    regex_body = regexp_replace(translate(escaped_pattern, "_", "."), "%+", ")(?>.*?")
    wildcard_match = rlike(text, concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(")")))
    has_wildcard = contains(pattern, lit("%")) | contains(pattern, lit("_"))
    return when(has_wildcard, wildcard_match).otherwise(contains(text, pattern))


def substring_join(
    patterns: DataFrame, texts: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``patterns`` to the rows of ``texts`` whose ``text`` contains its ``pattern``.

    ``on`` lists additional equi-join keys; no other column names may overlap. The rows of ``patterns``
    must be distinct. Texts are exploded into n-grams without repartitioning, so ``texts`` should
    already be well distributed across the cluster.
    """
    row_bytes_expr = f"octet_length(string(struct(*))) + {ROW_BYTES}"
    probes_df, metrics = write_scratch_with_metrics(
        _with_ngram_width(patterns),
        **{
            f"width_{width}": expr(f"sum(IF(_width = {width}, {row_bytes_expr}, 0))")
            for width in NGRAM_WIDTHS
        },
    )
    bytes_by_width = {
        width: metrics[f"width_{width}"]
        for width in NGRAM_WIDTHS
        if metrics[f"width_{width}"]
    }
    anchors_df = _select_anchor_ngrams(probes_df, on, sum(bytes_by_width.values()))

    def find_candidates(widths: Sequence[int]) -> DataFrame:
        group_anchors_df = anchors_df.filter(col("_width").isin(widths)).drop(
            *on, "_width"
        )
        return selective_join(
            _build_postings(texts, on, widths),
            group_anchors_df,
            "_gram",
            sum(bytes_by_width[width] for width in widths),
        )

    # Broadcast short anchors first: they match so many n-grams that shuffling the matches would be
    # expensive. Long anchors can be far more numerous, but are highly selective.
    broadcast_widths = [
        width
        for width, total_bytes in zip(
            bytes_by_width, accumulate(bytes_by_width.values())
        )
        if can_broadcast(total_bytes)
    ]
    shuffle_widths = [
        width for width in bytes_by_width if width not in broadcast_widths
    ]
    width_groups = (
        [broadcast_widths, shuffle_widths]
        if broadcast_widths and shuffle_widths
        else [broadcast_widths + shuffle_widths]
    )

    has_earlier_occurrence = "contains(substr(binary(text), 1, _at + _width - 2), substr(binary(text), _at, _width))"
    is_first_occurrence = expr(f"_width = 0 OR NOT {has_earlier_occurrence}")
    return (
        union_all(map(find_candidates, width_groups))
        .filter(
            when(contains_pattern(col("text"), col("pattern")), is_first_occurrence)
        )
        .drop("_bytes", "_width", "_last", "_at", "_gram")
    )


def _select_anchor_ngrams(
    probes_df: DataFrame, on: Sequence[str], probe_bytes: int
) -> DataFrame:
    """Return each pattern with its anchor ``_gram``: the n-gram shared with the fewest other patterns."""
    ngrams_df = _generate_anchor_candidates(
        repartition_across_cluster(probes_df, "pattern"), on
    )
    shared_ngrams_df = ngrams_df.groupBy("_gram").count().filter("count > 1")
    # Break ties on the hash's high bits, so a retried task selects the same anchors.
    rank_expr = "shiftleft(least(coalesce(count, 1), 1000000), 43) + shiftrightunsigned(_gram, 21)"
    return (
        lookup(
            ngrams_df, shared_ngrams_df, "_gram", max_bytes=probe_bytes // 2 * ROW_BYTES
        )
        .groupBy(*probes_df.columns)
        .agg(expr(f"min_by(_gram, {rank_expr}) AS _gram"))
    )


def _with_ngram_width(patterns: DataFrame) -> DataFrame:
    max_literal_length = f"array_max(transform({_LITERAL_PARTS}, part -> length(part)))"
    width_cases = " ".join(
        f"WHEN _longest >= {width} THEN {width}" for width in reversed(NGRAM_WIDTHS)
    )
    with_length_df = patterns.selectExpr("*", f"{max_literal_length} AS _longest")
    return with_length_df.selectExpr(
        *patterns.columns, f"CASE {width_cases} END AS _width"
    )


def _generate_anchor_candidates(probes_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Generate each literal part's n-grams at a stride of ``_width / 4`` (at least 1), plus its final n-gram."""
    positions_expr = (
        "array_union(sequence(1, _last, greatest(_width >> 2, 1)), array(_last))"
    )
    min_length_expr = "length(replace(pattern, '%'))"
    literals_df = probes_df.selectExpr("*", f"explode({_LITERAL_PARTS}) AS _bytes")
    return _explode_ngrams(literals_df, on, positions_expr, min_length_expr)


def _build_postings(
    texts: DataFrame, on: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Explode each text into all of its n-grams for each of the given widths."""
    widths_expr = (
        f"explode(CAST(array({', '.join(map(str, widths))}) AS ARRAY<INT>)) AS _width"
    )
    text_widths_df = texts.selectExpr("*", "CAST(text AS BINARY) AS _bytes").selectExpr(
        "*", widths_expr
    )
    return _explode_ngrams(text_widths_df, on, "sequence(1, _last)", "_at - 1")


def _explode_ngrams(
    df: DataFrame, on: Sequence[str], positions_expr: str, length_expr: str
) -> DataFrame:
    """Emit one row per position ``_at`` in ``positions_expr``, hashing that n-gram of ``_bytes`` into ``_gram``.

    ``positions_expr`` may reference ``_last``, the last valid start position. Width 0 hashes ``length_expr`` instead.
    """
    join_keys_sql = "".join(f"{column}, " for column in on)
    hash_expr = f"IF(_width = 0, xxhash64({join_keys_sql}'length', {length_expr}), xxhash64({join_keys_sql}substr(_bytes, _at, _width)))"
    return (
        df.selectExpr("*", "length(_bytes) - _width + 1 AS _last")
        .filter("_last >= 1")
        .selectExpr("*", f"explode({positions_expr}) AS _at")
        .selectExpr("*", f"{hash_expr} AS _gram")
    )
