"""Test column expressions against pure Python references. All inputs, including malformed JSON, are synthetic."""

import json
import re
import time
from datetime import datetime, timezone
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from entloom.frames import literal_table
from entloom.functions import arrays, instants, json_text, money, patterns, spans, text
from tests.support import rows_of

batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=60)


def concatenated_strings(fragments):
    return st.lists(st.sampled_from(fragments), max_size=12).map("".join)


def evaluate(spark, column_fn, values, value_type="string"):
    indexed_df = literal_table(
        spark, list(enumerate(values)), f"n int, value {value_type}"
    )
    return [
        result
        for _, result in rows_of(
            indexed_df.select("n", column_fn(col("value")).alias("result"))
        )
    ]


@batch_settings
@given(
    batches_of(
        concatenated_strings(
            [*text.WHITESPACE, "\u200b", "\ufeff", "\x00", "a", "\U0001f409"]
        )
    )
)
def test_strip_matches_python_strip(spark, texts):
    assert evaluate(spark, text.strip, texts) == [value.strip() for value in texts]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


@batch_settings
@given(
    batches_of(
        concatenated_strings(
            [*"aZéØß-' 3.☆ǆǅﬁİ中Σσ", "\U00010428", "\U0001f409", "\u0301"]
        )
    )
)
def test_title_case_matches_python_title(spark, names):
    names = [*names, "velmor-u", "tov3k", "gal'el", ""]
    assert evaluate(spark, text.title_case, names) == [name.title() for name in names]


def test_url_key(spark):
    cases = {
        "a/7": 7,
        "a/007///": 7,
        "12": 12,
        "a/7?x": None,
        "a/+7": None,
        "a/7\n": None,
        "a/ 7": None,
        "/": None,
    }
    cases |= {"a/" + "9" * 18: 10**18 - 1, "a/" + "1" * 19: None}
    assert evaluate(spark, text.url_key, cases) == list(cases.values())


@batch_settings
@given(
    batches_of(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
        )
    )
)
def test_timestamp_expressions_use_utc(spark, timestamps):
    timestamps = [*timestamps, *[value.replace(microsecond=0) for value in timestamps]]
    assert evaluate(spark, instants.iso_text, timestamps, "timestamp") == [
        value.isoformat() for value in timestamps
    ]
    assert evaluate(spark, instants.utc_day, timestamps, "timestamp") == [
        value.date() for value in timestamps
    ]
    hours = [value.replace(minute=0, second=0, microsecond=0) for value in timestamps]
    assert evaluate(spark, instants.utc_hour, timestamps, "timestamp") == hours


def is_strict_json(value: str) -> bool:
    try:
        json.loads(value, parse_constant=int)
    except ValueError:
        return False
    return True


JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a"',
    '"a":',
    "1",
    "null",
    " ",
    '{"a":1}',
    "[1]",
    "tru",
    "NaN",
    "'b'",
]
MALFORMED_JSON = [
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},"b":2',
    "1,2]",
    '{"a":1,}',
    '{"a":"\t"}',
    '{"a":01}',
    '{"a":1}{}',
    "-",
]


@batch_settings
@given(batches_of(concatenated_strings(JSON_FRAGMENTS)))
def test_json_parsing_requires_single_complete_value(spark, texts):
    texts = [
        *texts,
        *JSON_FRAGMENTS,
        *MALFORMED_JSON,
        '{"b":tru,"a":1}',
        '{"b":"\\q","a":1}',
        '{"a":[tru]}',
    ]
    assert evaluate(spark, json_text.is_json, texts) == [
        is_strict_json(value) for value in texts
    ]
    parsed = evaluate(
        spark,
        lambda value: json_text.parse_object(value, StructType.fromDDL("a int")),
        texts,
    )
    is_object = [
        is_strict_json(value) and isinstance(json.loads(value), dict) for value in texts
    ]
    assert [row is not None for row in parsed] == is_object


def test_parse_object_nulls_only_mistyped_fields(spark):
    schema = StructType.fromDDL("a int, items array<struct<b: int, c: string>>")
    mistyped_json = (
        '{"a": 1.0, "items": [{"b": 1}, "text", {"b": "2", "c": [1, 2]}, null]}'
    )
    parsed = evaluate(
        spark,
        lambda value: json_text.parse_object(value, schema),
        [mistyped_json, '{"a": 1, "a": 2}'],
    )
    assert parsed == [
        (None, [(1, None), (None, None), (None, "[1,2]"), None]),
        (2, None),
    ]


REFERENCE_PATTERNS = {
    "MONEY": r"[$€][0-9]+(?:,[0-9]{3})*(?:\.[0-9]{2})?",
    "DATE": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:May|June) [0-9]{1,2}",
    "EMAIL": r"[A-Za-z0-9._]+@[A-Za-z0-9]+(?:\.[A-Za-z0-9]+)+",
    "IP": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "PHONE": r"[0-9]{3}-[0-9]{4}",
}
SPAN_FRAGMENTS = [
    *"$€,.-@_ a1\n",
    "\U0001f409",
    "000",
    "May ",
    "June 3",
    "2025-01-02",
    "a@b.c",
    "1.2.3.4",
    "555-0100",
]


@pytest.mark.parametrize(
    "rules",
    [patterns.PAYMENT_RULES, patterns.CONTACT_RULES],
    ids=["payment", "contact"],
)
@batch_settings
@given(texts=batches_of(concatenated_strings(SPAN_FRAGMENTS)))
def test_find_spans_matches_reference_regex(spark, rules, texts):
    reference_regex = re.compile(
        "|".join(f"(?P<{label}>{REFERENCE_PATTERNS[label]})" for label in rules)
    )
    texts = [*texts, "".join(texts)]
    expected = [
        [
            (m.lastgroup, m.group(), m.start(), m.end())
            for m in reference_regex.finditer(value)
        ]
        for value in texts
    ]
    assert (
        evaluate(spark, lambda value: patterns.find_spans(value, rules), texts)
        == expected
    )


def test_find_spans_fully_scans_long_texts_in_linear_time(spark):
    long_word = "a" * 2_000_000 + " x@y.z"
    many_spans = "555-0100 " * 50_000
    start_time = time.perf_counter()
    matches = evaluate(
        spark,
        lambda value: patterns.find_spans(value, patterns.CONTACT_RULES),
        [long_word, many_spans],
    )
    assert time.perf_counter() - start_time < 60
    assert matches[0] == [("EMAIL", "x@y.z", 2_000_001, 2_000_006)]
    assert [span[2] for span in matches[1]] == list(range(0, len(many_spans), 9))


def test_find_spans_scans_long_dotted_digit_token_in_linear_time(spark):
    texts = [
        "1.2.3.4." * 250_000,
        "1.2.3.4_" * 100_000 + "-a@b.c",
        "a@1.2.3.4_" * 50_000,
    ]
    start_time = time.perf_counter()
    matches = evaluate(
        spark, lambda value: patterns.find_spans(value, patterns.CONTACT_RULES), texts
    )
    assert time.perf_counter() - start_time < 60
    assert [(len(spans), spans[-1]) for spans in matches] == [
        (250_000, ("IP", "1.2.3.4", 1_999_992, 1_999_999)),
        (100_001, ("EMAIL", "a@b.c", 800_001, 800_006)),
        (50_000, ("EMAIL", "_a@1.2.3.4", 499_989, 499_999)),
    ]


def test_find_spans_matches_email_adjacent_to_previous_match(spark):
    [matches] = evaluate(
        spark,
        lambda value: patterns.find_spans(value, patterns.CONTACT_RULES),
        ["555-0100a@b.c_d@e.f"],
    )
    assert matches == [
        ("PHONE", "555-0100", 0, 8),
        ("EMAIL", "a@b.c", 8, 13),
        ("EMAIL", "_d@e.f", 13, 19),
    ]


def test_slices_across_block_boundaries(spark):
    long_text = "".join(f"{n}\U0001f409\n" for n in range(200))
    offsets = [(0, 1), (255, 256), (255, 257), (256, 512), (3, len(long_text))]

    def slice_at_offsets(text_col):
        return array(
            *[
                spans.slice_text_blocks(
                    spans.to_text_blocks(text_col), lit(start), lit(end)
                )
                for start, end in offsets
            ]
        )

    assert evaluate(spark, slice_at_offsets, [long_text]) == [
        [long_text[start:end] for start, end in offsets]
    ]


def test_array_helpers(spark):
    lists = [[5], [3, 3], [2, 1, 2], list(range(8)), [7, 0] * 17]
    assert evaluate(spark, arrays.prefix_sums, lists, "array<int>") == [
        list(accumulate(values)) for values in lists
    ]
    assert evaluate(spark, arrays.sorted_set, lists, "array<int>") == [
        sorted(set(values)) for values in lists
    ]
    assert evaluate(spark, arrays.with_first_copies, [[2, 1, 2]], "array<int>") == [
        [(1, True), (2, True), (2, False)]
    ]


def test_parses_amount_and_currency(spark):
    valid_cases = {
        "$1,200.50": ("1200.50", "USD"),
        "€7": ("7", "EUR"),
        "31 dollars": ("31", "USD"),
    }
    valid_cases |= {
        "$" + "0" * 50 + "1": ("1", "USD"),
        "$" + "9" * 16: ("9" * 16, "USD"),
    }
    invalid_inputs = [
        "$",
        "7",
        "$7 dollars",
        "$1,20",
        "$1.5",
        "$-3",
        " $3",
        "$3\n",
        "$1" + "0" * 16,
        None,
    ]
    assert evaluate(spark, money.amount, valid_cases) == [
        Decimal(amount) for amount, _ in valid_cases.values()
    ]
    assert evaluate(spark, money.currency, valid_cases) == [
        currency for _, currency in valid_cases.values()
    ]
    assert set(
        evaluate(spark, money.amount, invalid_inputs)
        + evaluate(spark, money.currency, invalid_inputs)
    ) == {None}
