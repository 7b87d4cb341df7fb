"""Tests for data repair, filtering, feature engineering and clipping."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from bidwright.functions.marketing import RATIO_FEATURES, SEASON_MONTHS
from bidwright.operators import clipping
from bidwright.operators.audit import compute_cleaning_counts
from bidwright.operators.cleaning import add_features, clean, clean_snapshots
from bidwright.schema import MEASURE_COLUMNS
from tests.support import make_df, table, values


def snapshots(spark, *measures):
    return table(
        spark, "ad_snapshots", [dict(zip(MEASURE_COLUMNS, row)) for row in measures]
    )


def test_ratio_features_match_hand_calculated_values(spark):
    df = snapshots(
        spark,
        (1000, 50, 25, 5, 203),
        (10, 15, 5, 1, 21),
        (0, 0, 0, 0, 0),
        (64, 8, 1, 8, math.nan),
        (5, -1, 1, 0, 3),
    )
    assert values(add_features(clean_snapshots(df)), *RATIO_FEATURES, by="row_id") == [
        (0.05, 0.5, 0.1, 8.12, 5, 4),
        (1, 0.5, 0.1, 4.2, 5, 2),
        (0, 0, 0, 0, 0, 1),
        (0.125, 0.12, 1, 0, 0.12, None),
        (-0.2, -1, 0, 3, 0, None),
    ]


def test_counts_violations_before_dropping_incomplete_rows(spark):
    df = table(
        spark,
        "ad_snapshots",
        [
            {"market": ""},
            {"clicks": None},
            {"market": None, "clicks": 5000},
            {"campaign": None},
        ],
    )
    counts = compute_cleaning_counts(df).first()
    assert values(clean_snapshots(df), "row_id") == [1, 4]
    assert (counts.n_clicks_over, counts.n_dropped, counts.n_kept) == (1, 2, 2)


def test_calendar_features(spark):
    dates = [
        date(2024, 11, 29),
        date(2024, 12, 1),
        date(2025, 2, 3),
        date(2025, 4, 12),
        None,
    ]
    features_df = add_features(
        table(spark, "ad_snapshots", [{"date": day} for day in dates])
    )
    actual = [
        (
            row.dow,
            row.is_weekend,
            row.month,
            [name for name in SEASON_MONTHS if row[f"sf_{name}"]],
        )
        for row in features_df.orderBy("row_id").collect()
    ]
    assert actual == [
        (4, 0, 11, ["BlackFridayWeek"]),
        (6, 1, 12, ["XmasShippingWindow"]),
        (0, 0, 2, ["ValentineWindow"]),
        (5, 1, 4, []),
        (None, 0, None, []),
    ]


def test_clipping_interpolates_bounds_and_runs_after_ratio_features(spark):
    amounts = [0, 10, 20, 30, 1000, None]
    raw_df = snapshots(spark, *[(100, 10, amount, amount, 1) for amount in amounts])
    cleaned_df = clean(raw_df.withColumn("owner", F.lit("team a")))
    assert values(cleaned_df, "cost", by="row_id") == pytest.approx(
        [0.4, 10, 20, 30, 961.2, None]
    )
    assert values(cleaned_df, "conversions", by="row_id") == amounts
    assert values(cleaned_df, "cpc_calc", by="row_id") == [0, 1, 2, 3, 100, 0]
    assert set(values(cleaned_df, "owner")) == {"team a"}


@pytest.mark.parametrize("fit", [clipping.fit_bounds, clipping.fit_approximate_bounds])
def test_clipping_skips_missing_and_all_null_columns(spark, fit):
    bounds = fit(make_df(spark, "cost double", [(None,), (math.nan,)]))
    assert bounds == {"cost": None}
    assert values(
        clipping.clip(make_df(spark, "cost double", [(1e9,)]), bounds), "cost"
    ) == [1e9]


def test_winsorizes_each_group_independently(any_spark):
    costs_by_campaign = {"a": [0, 10, 20, 30, 1000], "A": [7], None: [0, 100, None]}
    records = [
        (campaign, cost)
        for campaign, costs in costs_by_campaign.items()
        for cost in costs
    ]
    df = make_df(any_spark, "campaign string, cost double", records)
    clipped_df = clipping.winsorize_by_group(df, ["campaign"], ["cost"])
    actual = values(clipped_df, "cost", by=["campaign", "cost"])
    assert actual == pytest.approx([None, 1, 99, 7, 0.4, 10, 20, 30, 961.2])
