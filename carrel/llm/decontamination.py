"""Detect benchmark contamination in a training corpus by winnowing, using only built-in Spark functions.

Winnowing selects the minimum of each sliding window of k-gram hashes as a fingerprint (Schleimer et al.,
"Winnowing: local algorithms for document fingerprinting", 2003). Two texts that share a span of
``guarantee`` words select the same fingerprint in it, so a join on fingerprints has no false negatives.
Each seed match is then extended to the full word windows around it, which are compared as text to rule
out false positives. Only documents with a seed match are tokenized a second time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    upper,
)

from carrel.functions.text import ascii_lower
from carrel.llm.frames import row_key, temp_column_name, word_count
from carrel.operators.joins import ROW_BYTES, selective_join, union_all
from carrel.scratch import temporary_tables, write_scratch_with_metrics

# Matches digits, ASCII letters and all non-ASCII characters. Excluded characters are listed individually because
# Java checks those with a lookup table, whereas it tests ranges one by one for every character of the text.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

NGRAM_SIZE = 6

# Longer windows are found by a prefix of this many words, which keeps the code generated per span small enough to compile.
MAX_GUARANTEE_THRESHOLD = 16


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the ``text`` of any benchmark item.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Matching ignores
    ASCII case, punctuation and whitespace. Adds ``n_words``; ``n_hit``, the number of words covered by any
    matching window; ``spans``, the contiguous ranges of those words (``first`` and ``last``, 1-based);
    and ``item_ids``, the ids of the matching items as sorted strings.

    Null and empty texts have no words, and long texts are never truncated. Each row is evaluated on its
    own text, even if its ``doc_id`` is null or duplicated. A duplicate ``item_id`` is listed once; an
    item with a null id still matches but is not listed. An empty benchmark produces no matches.
    """
    temp_name = temp_column_name()
    hit_col = col(temp_name)
    hits = find_contaminated_rows(docs, benchmark, window).select(
        struct("*").alias(temp_name)
    )
    docs_with_counts = docs.withColumn("n_words", word_count("text", WORD_PATTERN))
    return (
        docs_with_counts.withColumn(f"{temp_name}_row", row_key())
        .join(hits, col(f"{temp_name}_row") == hit_col["row"], "left")
        .withColumns(
            {
                "n_hit": coalesce(hit_col["n_hit"], lit(0)),
                "spans": coalesce(hit_col["spans"], array()),
                "item_ids": coalesce(hit_col["item_ids"], array()),
            }
        )
        .drop(temp_name, f"{temp_name}_row")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``mark_contamination`` finds a match, leaving the rest unchanged."""
    temp_name = temp_column_name()
    hits = find_contaminated_rows(docs, benchmark, window).select(
        col("row").alias(temp_name)
    )
    return docs.join(hits, row_key() == col(temp_name), "left_anti")


def find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``row`` (the ``row_key``), ``n_hit``, ``spans`` and ``item_ids`` for each contaminated document."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(row_key().alias("row"), "text")
    with temporary_tables(docs.sparkSession) as persist_result:
        # Short items need denser fingerprints. Round their lengths down to powers of two to limit distinct thresholds.
        rounded_length = (
            f"IF(length = {window}, length, 1 << (length(bin(length)) - 1))"
        )
        items, metrics = write_scratch_with_metrics(
            benchmark.select(col("item_id").cast("string"), "text")
            .withColumn(
                "length",
                least(word_count("text", WORD_PATTERN), lit(window)).cast("int"),
            )
            .filter("length > 0")
            .withColumn(
                "guarantee", expr(f"least({rounded_length}, {MAX_GUARANTEE_THRESHOLD})")
            ),
            kinds=collect_set(array("guarantee", "length")),
        )
        window_configs = sorted(map(tuple, metrics["kinds"])) or [
            (min(window, MAX_GUARANTEE_THRESHOLD), window)
        ]
        candidates = _extend_seed_matches(
            texts,
            _find_seed_matches(texts, items, sorted(dict(window_configs))),
            window_configs,
        )
        windows, metrics = write_scratch_with_metrics(
            _build_benchmark_windows(items),
            size=_estimate_broadcast_bytes("phrase", concat_ws("", "item_ids")),
        )
        return persist_result(
            _summarize_hits(
                selective_join(candidates, windows, "phrase", metrics["size"])
            )
        )


def winnow(df: DataFrame, guarantee: int, *keys: str) -> DataFrame:
    """Return ``keys`` and each ``fingerprint`` of ``text``, with the ``start`` of the first span that selects it.

    Every span of ``guarantee`` words selects its leftmost minimum k-gram hash. The selection differs from
    that of the previous span only if the outgoing hash was the minimum or the incoming hash is the new one.

    Spark interprets lambdas in higher-order functions, so they are used only to hash each word once. K-gram
    hashes combine the word hashes, each shifted by its position, in plain expressions that support codegen.
    """
    ngram_size = min(NGRAM_SIZE, guarantee)
    hashes_per_span = _spans_per_fingerprint(guarantee)
    # ``upper`` is much cheaper than ASCII-only case folding. Any false positives are removed after seed extension.
    tokenized = df.select(
        *keys, regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    hashed = tokenized.selectExpr(
        *keys, "transform(words, word -> xxhash64(word)) AS hashes"
    )
    starts_expr = f"IF(size(hashes) >= {guarantee}, sequence(1, size(hashes) - {guarantee - 1}), NULL)"
    spans = hashed.selectExpr(*keys, "hashes", f"explode({starts_expr}) AS start")

    def hash_ngram(offset: int) -> Column:
        shifted = (
            expr(f"shiftleft(get(hashes, start + {offset + position - 1}), {position})")
            for position in range(ngram_size)
        )
        return reduce(Column.bitwiseXOR, shifted)

    outgoing_hash, *overlap_hashes, incoming_hash = map(
        hash_ngram, range(-1, hashes_per_span)
    )
    overlap_min = least(*overlap_hashes, lit((1 << 63) - 1), lit(None))
    span_hashes = spans.select(
        *keys,
        "start",
        outgoing_hash.alias("slid_out"),
        overlap_min.alias("stayed"),
        incoming_hash.alias("slid_in"),
    )
    fingerprint_expr = "IF(start = 1 OR slid_out <= stayed OR slid_in < stayed, array(least(stayed, slid_in)), NULL)"
    # Each span yields at most one fingerprint. Use explode, since a filter would recompute the hashes per comparison.
    return span_hashes.selectExpr(
        *keys, "start", f"explode({fingerprint_expr}) AS fingerprint"
    )


def _spans_per_fingerprint(guarantee: int) -> int:
    return guarantee - min(NGRAM_SIZE, guarantee) + 1


def _tokenize_words(text: str) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0).alias("words")


def _estimate_broadcast_bytes(*text_columns: Column | str) -> Column:
    """Return an aggregate expression for an upper bound on the broadcast size of rows with these text columns."""
    return coalesce(
        F.sum(2 * ROW_BYTES + 4 * sum(map(octet_length, text_columns))), lit(0)
    )


def _find_seed_matches(
    texts: DataFrame, items: DataFrame, guarantees: list[int]
) -> DataFrame:
    """Return ``row``, ``guarantee`` and ``start`` for each document fingerprint shared with a benchmark item."""

    def match_fingerprints(guarantee: int) -> DataFrame:
        item_fingerprints = (
            winnow(items.filter(col("guarantee") == guarantee), guarantee)
            .select("fingerprint")
            .distinct()
        )
        item_fingerprints, metrics = write_scratch_with_metrics(
            item_fingerprints, size=count("*")
        )
        hits = selective_join(
            winnow(texts, guarantee, "row"),
            item_fingerprints,
            "fingerprint",
            ROW_BYTES * metrics["size"],
        )
        return hits.select("row", lit(guarantee).alias("guarantee"), "start")

    return union_all(map(match_fingerprints, guarantees))


def _extend_seed_matches(
    texts: DataFrame, seeds: DataFrame, window_configs: list[tuple[int, int]]
) -> DataFrame:
    """Return ``row``, ``first``, ``last`` and ``phrase`` for every candidate span implied by a seed match."""
    alignments = [
        f"named_struct('kind', {guarantee}, 'shift', {shift}, 'length', {length})"
        for guarantee, length in window_configs
        for shift in range(_spans_per_fingerprint(guarantee))
    ]
    span = expr(
        "named_struct('first', start + shift, 'last', start + shift + length - 1)"
    )
    candidate_spans, metrics = write_scratch_with_metrics(
        seeds.selectExpr("*", f"inline(array({', '.join(alignments)}))")
        .filter("kind = guarantee")
        .groupBy("row")
        .agg(collect_set(span).alias("stretches")),
        size=coalesce(F.sum(2 + size("stretches")), lit(0)),
    )
    phrase_expr = "concat_ws(' ', slice(words, s.first, s.last - s.first + 1))"
    return (
        selective_join(texts, candidate_spans, "row", ROW_BYTES * metrics["size"])
        .select("row", "stretches", _tokenize_words("text"))
        .selectExpr(
            "row",
            "inline_outer(transform(filter(stretches, s -> s.last <= size(words)), "
            f"s -> named_struct('first', s.first, 'last', s.last, 'phrase', {phrase_expr})))",
        )
    )


def _build_benchmark_windows(items: DataFrame) -> DataFrame:
    """Return each distinct window as a ``phrase``, with the ``item_ids`` of the items that contain it."""
    phrases_expr = "transform(sequence(1, size(words) - length + 1), at -> concat_ws(' ', slice(words, at, length)))"
    return (
        items.select("item_id", "length", _tokenize_words("text"))
        .selectExpr("item_id", f"explode({phrases_expr}) AS phrase")
        .groupBy("phrase")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _summarize_hits(matches: DataFrame) -> DataFrame:
    hits_per_row = matches.groupBy("row").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(first, last))))) AS hit"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
    )
    span_starts = expr(
        "filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1)"
    ).alias("first")
    span_ends = expr(
        "filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1)"
    ).alias("last")
    n_hit = size("hit").cast("bigint").alias("n_hit")
    return hits_per_row.select(
        "row", n_hit, arrays_zip(span_starts, span_ends).alias("spans"), "item_ids"
    )
