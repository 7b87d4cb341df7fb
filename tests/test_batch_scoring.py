"""Tests that batch predictions match MLlib's row-by-row predictions."""

import pytest
from pyspark.sql import functions as F

from bidwright.model import boosting, histograms
from bidwright.model.boosting import BoostingSettings, TrainingSet, ValueModel
from tests.support import values
from tests.test_batch_encoding import make_df_with_nulls


@pytest.mark.parametrize("max_depth", [0, 9])
def test_large_model_scores_without_vectors_before_and_after_reload(
    spark, monkeypatch, tmp_path, max_depth
):
    monkeypatch.setattr(histograms, "_MIN_ROWS_TO_COMPACT", 1)
    settings = BoostingSettings(
        n_rounds=2, max_depth=max_depth, min_leaf_rows=1, min_gain=None
    )
    model = TrainingSet.of(make_df_with_nulls(spark)).fit(settings)
    model.save(str(tmp_path))
    df = make_df_with_nulls(spark, 400).withColumn(
        "size", F.expr("if(row_id = 1, double('inf'), size)")
    )
    expected_df = model.predict_encoded(model.encoder.with_features(df), "expected")

    monkeypatch.setattr(
        boosting, "as_vectors", lambda _: pytest.fail("Rows became vectors")
    )
    scored_df = ValueModel.load(spark, str(tmp_path)).predict(
        model.predict(df, "before"), "after"
    )
    before, after = zip(*values(scored_df, "before", "after", by="row_id"))
    assert (
        before
        == after
        == pytest.approx(values(expected_df, "expected", by="row_id"), abs=1e-12)
    )
    assert not model.predict(df.filter("size < -2")).collect()
