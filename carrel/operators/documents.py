"""Strict parsing of JSON string columns."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.operators.joins import repartition_if_few_files
from carrel.scratch import materialize
from carrel.session import DUPLICATE_JSON_KEYS

_settings_lock = threading.Lock()


def with_parsed_json(df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Add ``document``: ``json_col`` parsed as a VARIANT, or null unless it holds exactly one JSON value.

    Parsing is expensive, so a small input is first repartitioned across the cluster by ``key``.

    Duplicate object keys resolve to the last value, as in most JSON parsers. Spark supports this
    only through a session config, which ``build_session`` enables. If the session has it disabled, it is
    enabled temporarily while the rows are parsed and checkpointed.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        if conf.get(DUPLICATE_JSON_KEYS) == "true":
            return _parse_json_body(df, key, json_col)
        conf.set(DUPLICATE_JSON_KEYS, "true")
        try:
            return materialize(_parse_json_body(df, key, json_col))
        finally:
            conf.set(DUPLICATE_JSON_KEYS, "false")


def _parse_json_body(df: DataFrame, key: str, json_col: str) -> DataFrame:
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the input in an
    # array with its own hash as a sentinel second element, which trailing content cannot forge.
    # The explode prevents Catalyst from inlining the parse into every expression that uses it.
    parse_expr = f"explode(array(try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']')))) AS _pair"
    is_single_value = f"try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({json_col})"
    document = expr(f"IF({is_single_value}, variant_get(_pair, '$[0]'), NULL)")
    return (
        repartition_if_few_files(df, key)
        .selectExpr("*", parse_expr)
        .withColumn("document", document)
        .drop("_pair")
    )
