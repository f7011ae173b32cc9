"""Tests that column expressions match their plain Python equivalents."""

import json
import re
import string
from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, to_json

from carrel.functions import json_values, numbers, text, times
from carrel.operators.documents import with_parsed_json
from tests.helpers import make_df, rows

ASCII_FOLDING = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_CHARS = (
    "aZ9 \t\x1cÉéßİΣЖ🌍%_\\\N{KELVIN SIGN}\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}"
)


def evaluate(spark, data_type, values, column_fn):
    result_df = make_df(
        spark, f"value {data_type}", [(value,) for value in values]
    ).select(column_fn(col("value")))
    return [result for (result,) in rows(result_df)]


def evaluate_on_json(spark, bodies, column_fn):
    parsed = with_parsed_json(
        make_df(spark, "id int, body string", enumerate(bodies)), "id", "body"
    ).orderBy("id")
    return [result for (result,) in rows(parsed.select(column_fn(col("document"))))]


def test_strip_matches_python(spark):
    padded = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)]
    assert evaluate(spark, "string", padded, text.strip) == [
        value.strip() for value in padded
    ]


@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=8), min_size=100, max_size=100, unique=True
    )
)
def test_text_normalization_matches_python(spark, values):
    def apply_normalizers(value):
        return array(
            text.ascii_lower(value),
            text.normalize(value),
            text.normalize_search_term(value),
            text.strip_to_null(value),
        )

    assert evaluate(spark, "string", values, apply_normalizers) == [
        [
            value.translate(ASCII_FOLDING),
            re.sub("[^a-z0-9]", "", value.lower()),
            value.strip().lower(),
            value.strip() or None,
        ]
        for value in values
    ]


def test_is_blank_treats_null_as_blank(spark):
    assert evaluate(spark, "string", [None, "", "\x1f\xa0", " x"], text.is_blank) == [
        True,
        True,
        True,
        False,
    ]


def test_rounding_matches_python_for_every_small_mean(spark):
    means = [
        total / count
        for count in range(1, 201)
        for total in range(-count, 5 * count + 1)
    ] + [1e9 + 0.125]
    assert evaluate(spark, "double", means, numbers.round_hundredths) == [
        round(mean, 2) for mean in means
    ]


def test_parses_integer_params(spark):
    max_bigint = numbers.MAX_BIGINT
    cases = {
        None: 50,
        " 7\n": 7,
        "+02": 2,
        "-3": -3,
        "0" * 30 + "4": 4,
        "9" * 30: max_bigint,
        "-" + "9" * 30: -max_bigint,
    }
    cases |= dict.fromkeys(["", "-", "+-1", "1.0", "1 2", "1_0", "٣"])
    assert evaluate(
        spark, "string", cases, lambda value: numbers.parse_integer_param(value, 50)
    ) == list(cases.values())


def test_parses_unsigned_numbers(spark):
    cases = {"007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "", " 7", "7\n", "+7", "7.0"]
    )
    assert evaluate(spark, "string", cases, numbers.unsigned_number) == list(
        cases.values()
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_timestamps = [datetime(2023, 3, 12, 2, 5, 7, 999999)]
    assert evaluate(spark, "timestamp_ntz", gap_timestamps, times.http_date) == [
        "Sun, 12 Mar 2023 02:05:07 GMT"
    ]
    assert evaluate(spark, "timestamp_ntz", gap_timestamps, times.minute_start) == [
        datetime(2023, 3, 12, 2, 5)
    ]
    assert evaluate(spark, "timestamp_ntz", gap_timestamps, times.month_start) == [
        date(2023, 3, 1)
    ]


def test_document_must_be_exactly_one_json_value(spark):
    # These bodies are intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1 2",
        "1, 2",
        "{}]",
        "[1],[2]",
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        '"a\nb"',
    ]
    valid = {
        " {} ": "object",
        "[]": "list",
        '"x"': "string",
        "1e400": "number",
        "true": "boolean",
        "null": "null",
    }
    assert evaluate_on_json(spark, [*malformed, *valid], json_values.json_type) == [
        None
    ] * len(malformed) + list(valid.values())


def test_duplicate_json_key_keeps_last_value(spark):
    body = '{"a": 1, "b": {"c": 1, "c": 2}, "a": 3}'
    assert [
        json.loads(value) for value in evaluate_on_json(spark, [body], to_json)
    ] == [json.loads(body)]


def test_values_are_cast_only_from_matching_json_type(spark):
    bodies = [
        "4",
        "4.0",
        "4e1",
        "4.5",
        '"4"',
        "true",
        "4000000000",
        '"2024-02-29"',
        '"2023-02-29"',
        "null",
    ]
    assert (
        evaluate_on_json(
            spark, bodies, lambda value: json_values.as_whole_number(value, "int")
        )
        == [4, 4, 40] + [None] * 7
    )
    assert evaluate_on_json(spark, bodies, json_values.as_text) == [
        *[None] * 4,
        "4",
        None,
        None,
        "2024-02-29",
        "2023-02-29",
        None,
    ]
    assert evaluate_on_json(spark, bodies, json_values.as_date) == [
        *[None] * 7,
        date(2024, 2, 29),
        None,
        None,
    ]


def test_is_empty_matches_python_falsy_values(spark):
    bodies = [
        "null",
        "false",
        "0",
        "-0.0",
        "0e3",
        '""',
        "[ ]",
        "{}",
        '"0"',
        '"false"',
        '"[]"',
        '" "',
        "[0]",
        "0.1",
        "true",
    ]
    assert evaluate_on_json(spark, bodies, json_values.is_empty) == [
        not json.loads(body) for body in bodies
    ]
