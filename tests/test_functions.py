import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from lorelake.functions import csv_text, flows, names, numbers, text, times
from lorelake.functions.vectors import is_usable
from lorelake.schemas import TIMESTAMP, LONG, TEXT, TEXT_ARRAY, VECTOR, schema
from lorelake.sources.inline import inline_table
from tests.helpers import at, rows, vector


def apply_column_function(spark, function, inputs, data_type=TEXT) -> list:
    df = inline_table(spark, enumerate(inputs), schema(("n", LONG), ("x", data_type)))
    return [value for _, value in rows(df, "n", function(col("x")))]


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.strip, {"\u3000\xa0a b\t\n": "a b", "\u200ba": "\u200ba", None: None}),
        (text.is_blank, {None: True, "": True, "\u2028\x85": True, " . ": False}),
        (text.squeeze, {" a\r\n\u3000b ": "a b"}),
        (text.lines, {"\ufeffa\r\nb\rc\n": ["a", "b", "c", ""]}),
        (text.words, {"C# 가온_2x²": ["c", "가온", "2x²"], None: []}),
        (names.claim_key, {"C#/.NET": "c# .net", "C++ (가온)": "c++ 가온", "!?": ""}),
        (names.plain_form, {"R&D.Hub": "r and d hub"}),
        (
            names.core_form,
            {"Zephrel Qel Database": "qel", "Services": "", "Servicesx": "servicesx"},
        ),
        (names.bare_form, {"Qel (old (v1) x) DB (open": "qel x db open"}),
        (names.word_count, {"": 0, "a b": 2}),
        (
            flows.cell_items,
            {"a<br>\u3000<BR />b <br\t>": ["a", "b"], "a<br/ >b": ["a<br/ >b"]},
        ),
        (flows.flow_stages, {"a → → b->c ⇒ d➜e ⟶ f => g —> ": list("abcdefg"), "": []}),
        (flows.plain_arrow_pieces, {"A -> ": ["A", ""], "A ⇒ B": ["A ⇒ B"]}),
        (
            flows.name_spelling,
            {
                " Qel  분석 구조": "Qel",
                "Qel 운영 분석": "Qel 운영",
                "Qel에 공급": "Qel",
            },
        ),
        (
            numbers.parse_integer,
            {"+7": 7, "-0": 0, "3.0": None, "1\n": None, "2147483648": None, "٣": None},
        ),
        (numbers.parse_flag, {"TRUE": True, "0": False, "yes": None}),
        (
            times.parse_utc,
            {
                "2025-03-01T00:00:01.5": at(seconds=1.5),
                "2025-02-30 00:00:00": None,
                "2025-03-01": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, expected):
    assert apply_column_function(spark, function, expected) == list(expected.values())


def test_padded_ids_widen_instead_of_colliding(spark):
    ids = apply_column_function(
        spark, lambda n: numbers.format_padded_id("T", n), [1, 9999, 10000], LONG
    )
    assert ids == ["T0001", "T9999", "T10000"]


def test_ratios_are_truncated_toward_zero(spark):
    assert apply_column_function(
        spark, lambda n: numbers.truncated_ratio(n, lit(3)), [2, -2, 2**40], LONG
    ) == [
        Decimal("0.666666"),
        Decimal("-0.666666"),
        Decimal("366503875925.333333"),
    ]
    assert apply_column_function(
        spark, lambda n: numbers.truncated_ratio(n, n), [0], LONG
    ) == [None]


def test_timestamps_are_floored_and_durations_are_truncated_toward_zero(spark):
    timestamps = [at(microseconds=-1500)]
    assert apply_column_function(spark, times.cut_to_millis, timestamps, TIMESTAMP) == [
        at(milliseconds=-2)
    ]
    assert apply_column_function(spark, times.format_utc, timestamps, TIMESTAMP) == [
        "2025-02-28 23:59:59.998"
    ]
    assert apply_column_function(
        spark, lambda end: times.millis_between(lit(at()), end), timestamps, TIMESTAMP
    ) == [-1]


def test_usable_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        vector(),
        vector(1, float("nan")),
        vector(float("-inf")),
        [None, *vector(1, 1)[1:]],
    ]
    assert apply_column_function(
        spark, is_usable, [vector(-1), *invalid_vectors], VECTOR
    ) == [True, *[False] * len(invalid_vectors)]


CELLS = st.text(alphabet='a가 ,"\\\r\n', max_size=5)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(CELLS, min_size=2, max_size=4), min_size=15, max_size=40))
def test_csv_text_matches_standard_library(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = apply_column_function(
        spark,
        lambda document: transform(csv_text.records(document), csv_text.fields),
        [buffer.getvalue()],
    )
    assert parsed == [records]
    assert (
        "\r\n".join(
            [*apply_column_function(spark, csv_text.record_of, records, TEXT_ARRAY), ""]
        )
        == buffer.getvalue()
    )


def test_parses_very_large_csv_fields(spark):
    cell = 'say "hi",\n' * 50_000
    document = 'a,"' + cell.replace('"', '""') + '"\n'
    assert apply_column_function(
        spark, lambda x: transform(csv_text.records(x), csv_text.fields), [document]
    ) == [[["a", cell]]]
