"""Tests for histogram-based tree training, using MLlib's trainer as the reference."""

import math
import random
from pathlib import Path

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from bidwright.model import histograms, trees
from bidwright.model.boosting import BoostingSettings, TrainingSet
from tests.support import make_df, values


def make_noisy_training_df(spark, n_rows: int):
    rng = random.Random(4)
    features = [
        (0.0, rng.gauss(0, 1), rng.randrange(5), rng.random()) for _ in range(n_rows)
    ]
    records = [
        (Vectors.dense(x), math.sin(x[1]) * x[2] + rng.gauss(x[3], 0.1))
        for x in features
    ]
    return spark.createDataFrame(records, ["features", "label"]).localCheckpoint()


def get_persisted_rdds(spark) -> dict:
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize(("n_rows", "max_bins"), [(900, 300), (30_000, 32)])
def test_trees_match_mllib(spark, monkeypatch, n_rows, max_bins):
    monkeypatch.setattr(trees, "_MAX_BINS_PER_PASS", 200)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 1)
    train_df = make_noisy_training_df(spark, n_rows)
    regressor = GBTRegressor(
        maxIter=3, maxDepth=3, maxBins=max_bins, minInstancesPerNode=20
    )
    actual = trees.fit_trees(train_df, (n_rows, 4), regressor)
    expected = regressor.fit(train_df)
    assert values(
        actual.transform(train_df), "prediction", by="label"
    ) == pytest.approx(
        values(expected.transform(train_df), "prediction", by="label"), abs=1e-9
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )


def test_fit_uses_histogram_subtraction_and_releases_storage(spark, monkeypatch):
    original_histograms = histograms.BinnedRows.histograms
    row_counts = []

    def spy_histograms(binned_rows, *args):
        sums = original_histograms(binned_rows, *args)
        row_counts.append(sums[:, 0].sum())
        return sums

    def get_checkpoints_and_cached_rdds():
        context = spark.sparkContext
        checkpoint_dirs = Path(
            context.getCheckpointDir().removeprefix("file:")
        ).iterdir()
        return {*checkpoint_dirs, *context._jsc.getPersistentRDDs()}

    monkeypatch.setattr(histograms.BinnedRows, "histograms", spy_histograms)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 1)
    records = [(n, float(n * n)) for n in range(30_000)]
    training_set = TrainingSet.of(
        make_df(spark, "size int, value_per_click double", records)
    )
    storage_before = get_checkpoints_and_cached_rdds()
    training_set.fit(BoostingSettings(n_rounds=3, max_depth=2))
    assert row_counts[::2] == [30_000] * 3
    assert 0 < max(row_counts[1::2]) <= 15_000
    assert get_checkpoints_and_cached_rdds() <= storage_before


@pytest.mark.parametrize("loses_cache", [False, True])
def test_trees_match_mllib_with_compacted_rows(spark, monkeypatch, loses_cache):
    train_df = make_noisy_training_df(spark, 30_000)
    original_add_tree = histograms.BinnedRows.add_tree
    existing_rdds = get_persisted_rdds(spark)

    def evict_cache_and_add_tree(binned_rows, *args):
        for rdd_id, rdd in get_persisted_rdds(spark).items():
            if rdd_id not in existing_rdds:
                rdd.unpersist(True)
        original_add_tree(binned_rows, *args)

    monkeypatch.setattr(histograms, "_MIN_ROWS_TO_COMPACT", 1)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 2)
    if loses_cache:
        monkeypatch.setattr(histograms.BinnedRows, "add_tree", evict_cache_and_add_tree)
    regressor = GBTRegressor(maxIter=4, maxDepth=3, maxBins=32, minInstancesPerNode=20)
    actual = trees.fit_trees(train_df, (30_000, 4), regressor)
    expected = regressor.fit(train_df)
    assert values(
        actual.transform(train_df), "prediction", by="label"
    ) == pytest.approx(
        values(expected.transform(train_df), "prediction", by="label"), abs=1e-9
    )


def test_each_tree_caches_only_new_predictions(spark, monkeypatch):
    original_histograms = histograms.BinnedRows.histograms
    cached_bytes = []

    def spy_histograms(binned_rows, *args):
        sums = original_histograms(binned_rows, *args)
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        cached_bytes.append(
            max(storage_info, key=lambda rdd_info: rdd_info.id()).memSize()
        )
        return sums

    monkeypatch.setattr(histograms.BinnedRows, "histograms", spy_histograms)
    feature_exprs = [f"id % {n} as size_{n}" for n in range(100, 130)]
    df = spark.range(30_000).selectExpr(
        *feature_exprs, "sqrt(id % 100) as value_per_click"
    )
    TrainingSet.of(df).fit(BoostingSettings(n_rounds=3, max_depth=1))
    assert len(cached_bytes) == 3 and max(cached_bytes) < 10 * 30_000
