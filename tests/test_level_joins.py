"""Tests that joining categorical levels avoids a shuffle when the levels can be broadcast."""

import pytest

from bidwright.model import levels
from bidwright.model.boosting import Encoder
from bidwright.model.roles import FeatureRoles


@pytest.mark.parametrize(
    ("threshold", "most_bytes", "is_shuffled"),
    [("1k", None, False), ("1k", 10_000, True), ("-1", None, True)],
)
def test_rows_are_shuffled_only_for_levels_that_cannot_be_broadcast(
    spark, monkeypatch, threshold, most_bytes, is_shuffled
):
    if most_bytes:
        monkeypatch.setattr(levels, "_BROADCAST_BYTES", most_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = session.range(900).selectExpr("string(id % 300) as shop", "sqrt(id) as label")
    encoded_df = Encoder.fit(df, "label", FeatureRoles(("shop",), ())).with_features(df)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" in plan, encoded_df.count()) == (is_shuffled, 900)
