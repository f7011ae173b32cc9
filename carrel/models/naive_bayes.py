"""A naive Bayes classifier whose model is a sparse table, so the vocabulary and labels need not fit in memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, desc, expr

from carrel.operators.joins import lookup, union_all
from carrel.scratch import write_scratch_with_metrics, write_scratch
from carrel.session import estimate_partitions

# Logarithms are stored as fixed-point integers with this scale. Their sums are then independent of
# the order of addition, so identical documents get exactly the same scores.
LOG_SCALE = 1_000_000

# Additive smoothing. A value of 1 would overwhelm small classes, as the vocabulary is mostly names that occur once.
SMOOTHING = 0.2

# Maximum number of model rows to broadcast, taken from the tokens with the most join matches.
COMMON_ROWS = 100_000


def fit(documents: DataFrame) -> DataFrame:
    """Fit the model on rows of ``tokens`` and ``label``. A token counts once per document.

    The model has one row per co-occurring token and label, with the token's log-scale weight for that
    label (``evidence``). Each row also has the label's log ``prior`` and per-token log normalizer (``cost``).
    """
    # A null sentinel token is added once to every document, so its count is the label's document count.
    occurrences = documents.selectExpr(
        "label", "explode(array_union(tokens, array(NULL))) AS token"
    )
    counts, metrics = write_scratch_with_metrics(
        occurrences.groupBy("token", "label").count(),
        vocabulary=approx_count_distinct("token"),
    )
    total_smoothing = SMOOTHING * (metrics["vocabulary"] + 1)
    label_stats = counts.groupBy("label").agg(
        expr(f"bigint({LOG_SCALE} * ln(max(IF(token IS NULL, count, 0)))) AS prior"),
        expr(
            f"bigint({LOG_SCALE} * ln(sum(IF(token IS NULL, 0, count)) + {total_smoothing})) AS cost"
        ),
    )
    return lookup(counts.filter("token IS NOT NULL"), label_stats, "label").selectExpr(
        "token",
        "label",
        f"bigint({LOG_SCALE} * log1p(count / {SMOOTHING})) AS evidence",
        "prior",
        "cost",
    )


def compute_log_scores(documents: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Compute, for each document (``key``, ``tokens``), the ``score`` of every ``label`` it shares a token with.

    A token like "the" matches most documents and most labels, so its join output would overload a single task.
    To avoid this skew, only rare tokens use a shuffle join, and frequent tokens use a broadcast join.
    Scores are summed by ``key``, with the number of partitions estimated from the total match count.
    """
    documents = write_scratch(
        documents.selectExpr(key, "array_distinct(tokens) AS tokens")
    )
    documents = documents.selectExpr("*", "size(tokens) AS length")
    occurrences = documents.selectExpr(key, "length", "explode(tokens) AS token")
    frequent_tokens, match_count = _find_frequent_tokens(occurrences, model)

    entries = model.selectExpr("token", "struct(label, evidence, prior, cost) AS entry")
    frequent_entries = entries.join(broadcast(frequent_tokens), "token", "left_semi")
    rare_matches = (
        occurrences.join(broadcast(frequent_tokens), "token", "left_anti")
        .join(entries.hint("merge"), "token")
        .selectExpr(key, "length", "entry AS rare_entry")
    )
    return (
        union_all([documents, rare_matches])
        .repartition(estimate_partitions(model.sparkSession, match_count), key)
        .selectExpr(key, "length", "rare_entry", "explode_outer(tokens) AS token")
        .join(broadcast(frequent_entries), "token", "left")
        .selectExpr(key, "length", "coalesce(entry, rare_entry) AS entry")
        .select(key, "length", "entry.*")
        .groupBy(key, "label")
        .agg(expr("max(prior - length * cost) + sum(evidence) AS score"))
        .filter("score IS NOT NULL")
    )


def _find_frequent_tokens(
    occurrences: DataFrame, model: DataFrame
) -> tuple[DataFrame, int]:
    """Return the tokens with the most join matches between ``occurrences`` and ``model``, and the total match count."""
    label_counts = model.groupBy("token").agg(expr("count(*) AS labels"))
    token_counts = (
        occurrences.groupBy("token").count().join(label_counts.hint("merge"), "token")
    )
    token_stats, metrics = write_scratch_with_metrics(
        token_counts.selectExpr("token", "labels", "count * labels AS matches"),
        matches=expr("coalesce(sum(matches), 0)"),
        widest=expr("coalesce(max(labels), 1)"),
    )
    frequent_tokens = token_stats.orderBy(desc("matches"), "token").limit(
        COMMON_ROWS // metrics["widest"]
    )
    return write_scratch(frequent_tokens.select("token")), metrics["matches"]
