"""Tests for chronological train/validation/test splits."""

import datetime
import random
from collections import Counter

import pytest

from bidwright.operators.splitting import split_by_date, split_by_row, with_split
from bidwright.schema import SPLITS
from tests.support import day, make_df, values

SCHEMA = "row_id bigint, date date"


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, [0, 0, 0]), (1, [0, 0, 1]), (10, [7, 1, 2]), (90, [62, 14, 14])],
)
def test_split_sizes(spark, n_rows, sizes):
    df = make_df(spark, SCHEMA, [(row_id, day(row_id % 4)) for row_id in range(n_rows)])
    split_counts = Counter(values(with_split(df), "split"))
    assert [split_counts[name] for name in SPLITS] == sizes


@pytest.mark.parametrize(
    "dates",
    [
        [day(n) for n in range(30)],
        [day(1)],
        [None],
        [day(1), day(2), day(3), None],
        [datetime.date.min] * 4 + [datetime.date.max],
    ],
    ids=["many days", "one day", "undated", "partly undated", "placeholder dates"],
)
def test_split_by_row_matches_global_sort(any_spark, dates):
    rng = random.Random(1)
    row_ids = {
        *range(2**62, 2**62 + 200),
        *(rng.randrange(-(2**63), 2**63) for _ in range(100)),
    }
    records = [(row_id, rng.choice(dates)) for row_id in row_ids]
    sorted_ids = [
        row_id
        for row_id, _ in sorted(records, key=lambda r: (not r[1], r[1] or 0, r[0]))
    ]

    df = make_df(any_spark, SCHEMA, records)
    periods = split_by_row(df)
    for name, expected in zip(
        SPLITS, (sorted_ids[:210], sorted_ids[210:255], sorted_ids[255:])
    ):
        actual = values(periods.select(df, name), "row_id", "split")
        assert actual == [(row_id, name) for row_id in sorted(expected)]


def test_boundary_date_is_assigned_to_later_split(spark):
    dates = [day(1)] * 12 + [day(2)] * 4 + [day(3)] * 3 + [None]
    df = make_df(spark, SCHEMA, enumerate(dates))
    assert dict(values(split_by_date(df).assign(df), "date", "split")) == {
        day(1): "train",
        day(2): "valid",
        day(3): "test",
        None: "test",
    }


def test_rejects_descending_split_fractions(spark):
    with pytest.raises(ValueError, match="ascend"):
        split_by_row(make_df(spark, SCHEMA, []), shares=(0.9, 0.5))
