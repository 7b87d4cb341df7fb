"""Tests that training errors recorded during a fit match those from rescoring the training set."""

from dataclasses import replace

import pytest

from bidwright.model import evaluation
from bidwright.model.boosting import BoostingSettings, TrainingSet
from tests.support import values


@pytest.mark.parametrize("min_gain", [None, 0.02])
def test_error_curve_does_not_rescore_training_data(spark, min_gain):
    label_expr = "sqrt(id % 30) * (id % 7) + sin(id) as value_per_click"
    df = spark.range(900).selectExpr("id % 30 as size", "id % 7 as day", label_expr)
    training_set = TrainingSet.of(df)
    model = training_set.fit(
        BoostingSettings(n_rounds=5, max_depth=2, min_gain=min_gain)
    )
    recorded_df = evaluation.error_by_round(
        model, replace(training_set, examples=None), df
    )
    rescored_df = evaluation.error_by_round(
        replace(model, train_errors=()), training_set, df
    )
    assert values(recorded_df, "train_rmse", by="round_no") == pytest.approx(
        values(rescored_df, "train_rmse", by="round_no"), rel=1e-12
    )
