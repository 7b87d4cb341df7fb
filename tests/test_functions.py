"""Tests for column expressions against NumPy, Python's CSV reader and hand-computed values."""

import csv
import datetime
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.functions import accuracy, fields, numeric
from bidwright.functions.columns import (
    column,
    date_literal,
    make_unique_column_names,
    map_literal,
)
from tests.support import make_df


def evaluate(spark, expression, schema: str, records) -> list:
    return [
        value
        for (value,) in make_df(spark, schema, records).select(expression).collect()
    ]


def parse_fields(spark, parser, texts) -> dict:
    parsed = evaluate(spark, parser(F.col("text")), "text string", zip(texts))
    return dict(zip(texts, parsed))


def test_round_half_even_matches_numpy(spark):
    grid = np.arange(-5000, 5000) / 1000
    rounded = evaluate(
        spark, numeric.round_half_even("x", 2), "x double", zip(grid.tolist())
    )
    assert rounded == grid.round(2).tolist()


def test_ratio_or_zero_returns_zero_when_undefined(any_spark):
    pairs = [
        (6.0, 4.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (None, 2.0),
        (math.nan, 2.0),
        (1e308, 1e-308),
    ]
    ratios = evaluate(
        any_spark, numeric.ratio_or_zero("a", "b"), "a double, b double", pairs
    )
    assert ratios == [1.5, 0, 0, 0, 0, 0]


def test_floored_ratio_clamps_denominator_and_propagates_nulls(spark):
    pairs = [(1.0, 4.0), (1.0, 0.0), (1.0, -3.0), (1.0, None), (None, 1.0)]
    ratios = evaluate(
        spark, numeric.floored_ratio("a", "b"), "a double, b double", pairs
    )
    assert ratios == [0.25, 1e6, 1e6, None, None]


def test_clamp_prioritizes_upper_bound_and_propagates_nulls(spark):
    cases = [
        (0, 1, 3),
        (2, 1, 3),
        (9, 1, 3),
        (0, 3, 1),
        (None, 1, 3),
        (2, None, 3),
        (2, 1, None),
    ]
    clamped = evaluate(
        spark, numeric.clamp("x", "lo", "hi"), "x int, lo int, hi int", cases
    )
    assert clamped == [1, 2, 3, 1, None, None, None]


def test_zero_if_missing_replaces_non_numeric_values(any_spark):
    expected = {"3.5": 3.5, "x": 0, "NaN": 0, None: 0, "-inf": -math.inf}
    assert parse_fields(any_spark, numeric.zero_if_missing, expected) == expected


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 2), (3, 4)], 0.5),
        ([(1, 5)], None),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.2)], 0.0),
    ],
)
def test_r_squared(spark, pairs, expected):
    (actual,) = evaluate(
        spark, accuracy.r_squared("y", "p"), "y double, p double", pairs
    )
    assert actual == pytest.approx(expected)


def test_split_record_matches_strict_csv_parsing_for_all_short_lines(spark):
    def parse_strict_csv(line: str) -> list[str] | None:
        try:
            (parsed,) = csv.reader([line], strict=True)
        except csv.Error:
            return None
        # csv.reader accepts quotes in unquoted fields, so check that a writer could emit this line.
        field_encodings = [
            [
                '"' + text.replace('"', '""') + '"',
                *([] if {*'",'} & {*text} else [text]),
            ]
            for text in parsed
        ]
        return (
            parsed
            if line in map(",".join, itertools.product(*field_encodings))
            else None
        )

    def split_and_unescape(line):
        return F.transform(fields.split_record(line), fields.unescape)

    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    assert parse_fields(spark, split_and_unescape, lines) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_split_record_does_not_truncate_long_quoted_line(spark):
    line = '"' + 'a"",' * 250_000 + '"' + ',"b"' * 100_000
    (parts,) = parse_fields(spark, fields.split_record, [line]).values()
    assert (len(parts), len(parts[0])) == (100_001, 1_000_000)


def test_only_plain_decimals_parse_as_finite_numbers(spark):
    valid_numbers = {"7": 7, " +7. ": 7, "-.5": -0.5, "1E3": 1000, "1e-999": 0}
    invalid_texts = [
        "",
        ".",
        "1d",
        "0x1p3",
        "1,204.50",
        "12%",
        "NaN",
        "inf",
        "1e999",
        "\t1",
        "1\n",
    ]
    expected = {**valid_numbers, **dict.fromkeys(invalid_texts)}
    assert parse_fields(spark, fields.as_finite_number, expected) == expected
    is_finite_by_text = parse_fields(spark, fields.is_finite_number, expected)
    assert is_finite_by_text == {text: text in valid_numbers for text in expected}


def test_as_number_accepts_infinities(spark):
    expected = {
        "inf": math.inf,
        " -Infinity ": -math.inf,
        "2": 2,
        "infinite": None,
        "nan": None,
    }
    assert parse_fields(spark, fields.as_number, expected) == expected


def test_integers_must_fit_64_bits(spark):
    expected = {
        str(2**63 - 1): True,
        str(-(2**63)): True,
        str(2**63): False,
        " +1 ": True,
    }
    assert parse_fields(spark, fields.is_integer, expected) == expected


def test_as_date_accepts_only_valid_iso_dates(spark):
    expected = {
        "2024-02-29": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-2-1", "2025", "2025-02-01T10", "0000-01-01"]
        ),
    }
    assert parse_fields(spark, fields.as_date, expected) == expected


def test_literals_preserve_sentinel_dates_and_special_character_keys(spark):
    dates = [datetime.date.min, datetime.date(1582, 10, 10), datetime.date.max, None]
    codes = {"": 1.5, 'a"\\': 0.1, "\N{SHOPPING TROLLEY}": -3.0}
    row = (
        spark.range(1)
        .select(*map(date_literal, dates), map_literal(codes, "double"))
        .first()
    )
    assert list(row) == [*dates, codes]


def test_column_resolves_names_with_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(column("a.b`c")).first()[0] == 0


def test_column_names_are_deduplicated_case_insensitively():
    names = make_unique_column_names(
        ["Search", "search", "search_2", "", "Market"], taken=["market"]
    )
    assert list(names.values()) == [
        "Search",
        "search_2",
        "search_2_2",
        "_2",
        "Market_2",
    ]
