"""Tests that batch feature encoding matches encoding by joining categorical levels to rows."""

import numpy as np
import pytest

from bidwright.model import histograms, levels
from bidwright.model.batches import from_arrays
from bidwright.model.boosting import Encoder, TrainingSet
from bidwright.model.roles import FeatureRoles
from bidwright.session import batches_by_row_count

LABEL = "value_per_click"
ROLES = FeatureRoles(("shop", "device"), ("size", "paused"))


@pytest.fixture(autouse=True)
def all_tables_are_large(monkeypatch):
    monkeypatch.setattr(histograms, "_MIN_ROWS_TO_COMPACT", 1)


def make_df_with_nulls(spark, n_shops: int = 300):
    return spark.range(3000, numPartitions=2).selectExpr(
        "id as row_id",
        f"nullif(concat('shöp ', id % {n_shops}), 'shöp 7') as shop",
        "array('', 'a', 'A', 'a ', null)[int(id % 5)] as device",
        "array(sin(id), cos(id), double('nan'), null)[int(id % 4)] as size",
        "if(id % 11 = 0, null, id % 3 = 0) as paused",
        f"if(id % 50 = 0, null, sqrt(id % 300) + 3 * sin(id) + id % 5) as {LABEL}",
    )


@pytest.mark.parametrize(
    "roles", [ROLES, FeatureRoles(("shop",), ()), FeatureRoles((), ("size",))]
)
def test_batch_encoding_matches_join_based_encoding(spark, roles):
    encoder = Encoder.fit(make_df_with_nulls(spark), LABEL, roles)
    df = make_df_with_nulls(spark, 400)
    for in_training in (True, False):
        features = encoder.with_features(df, in_training)
        features = features.select(
            "_features", encoder.uncoded(df, in_training)
        ).toArrow()
        joined, unencoded = (column.combine_chunks()[5:] for column in features.columns)
        assert np.array_equal(encoder.unpacker(unencoded), from_arrays(joined))


def test_training_set_joins_levels_only_when_too_large_to_broadcast(spark, monkeypatch):
    plan = (
        TrainingSet.of(make_df_with_nulls(spark))
        .uncoded._jdf.queryExecution()
        .executedPlan()
    )
    assert "Join" not in plan.toString()
    monkeypatch.setattr(levels, "_BROADCAST_BYTES", 10_000)
    assert TrainingSet.of(make_df_with_nulls(spark)).uncoded is None


@pytest.mark.parametrize("chosen", [None, "1m"])
def test_batch_byte_limit_is_temporarily_raised_unless_configured(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(config_key, chosen)
    with batches_by_row_count(session):
        assert session.conf.get(config_key) == (chosen or "2147483647")
    assert session.conf.get(config_key, None) == chosen
