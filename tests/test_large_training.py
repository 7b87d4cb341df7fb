"""Tests that force large-scale training paths on small data and compare with the standard paths."""

from contextlib import closing
from pathlib import Path

import numpy as np
import pytest

from bidwright.model import boosting, histograms
from bidwright.model.blocks import BinFinder
from bidwright.model.boosting import BoostingSettings, TrainingSet
from bidwright.sources import files
from bidwright.sources.scratch import get_shared_dir
from tests.support import values


def make_shop_df(spark, row_id_expr: str = "id"):
    return spark.range(30_000).selectExpr(
        f"{row_id_expr} as row_id",
        "nullif(concat('shop ', id % 150), 'shop 7') as shop",
        "sin(id % 20000) as size",
        "if(id % 50 = 0, null, sqrt(id % 20000 % 150) + 3 * sin(id % 20000)) as value_per_click",
    )


@pytest.mark.parametrize(
    "edges",
    [[], [0.0], [-1e308, 0.0, 1e308], [1e-9, 2e-9, 3e-9, 1e9], list(range(-300, 300))],
)
def test_bin_finder_matches_binary_search(edges):
    bin_edges = np.array(edges, float)
    boundary_values = [
        bin_edges,
        np.nextafter(bin_edges, np.inf),
        np.nextafter(bin_edges, -np.inf),
        [-1.7e308, -0.0, 1.7e308],
    ]
    inputs = np.concatenate(
        [*boundary_values, np.random.default_rng(1).normal(0, 200, 5000)]
    )
    assert np.array_equal(BinFinder(edges).find(inputs), bin_edges.searchsorted(inputs))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_large_training_set_skips_array_checkpoint_and_fits_same_model(
    spark, monkeypatch, is_mounted
):
    df = make_shop_df(spark)
    settings = BoostingSettings(n_rounds=2, max_depth=3, max_bins=32)

    def fit_and_predict() -> list[float]:
        model = TrainingSet.of(df).fit(settings)
        return values(model.predict(df), "value_per_click_pred", by="row_id")

    expected = fit_and_predict()
    monkeypatch.setattr(histograms, "_MIN_ROWS_TO_COMPACT", 1)
    monkeypatch.setattr(
        boosting, "checkpoint", lambda _: pytest.fail("The arrays were stored")
    )
    if not is_mounted:
        monkeypatch.setattr(files, "make_if_mounted", lambda *_: None)
    assert fit_and_predict() == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("row_id", ["id % 20000", "nullif(id % 20000, 3)"])
def test_key_sampling_matches_positional_sampling_with_duplicate_rows(spark, row_id):
    df = make_shop_df(spark, row_id).drop("shop")
    training_set = TrainingSet.of(df)
    expected = histograms.sample_by_position(training_set.examples, 0.3, 5)
    actual = training_set.encoder.sample(df, 0.3, 5)
    assert sorted(row[0] for row in actual.collect()) == sorted(
        row[0] for row in expected.collect()
    )


def test_blocks_are_read_in_place_and_deleted_on_close(spark, monkeypatch):
    def get_cached_bytes() -> int:
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(info.memSize() for info in rdd_infos if info.id() > baseline_rdd_id)

    monkeypatch.setattr(histograms, "_MIN_ROWS_TO_COMPACT", 1)
    baseline_rdd_id = spark.sparkContext.emptyRDD().id()
    shared_dir = Path(get_shared_dir(spark))
    columns = "array_repeat(id % 200 + 0.5d, 30) as features", "double(id) as label"
    examples_df = spark.range(30_000).selectExpr(*columns)
    with closing(
        histograms.BinnedRows(examples_df, 30_000, [range(200)] * 30)
    ) as binned_rows:
        assert binned_rows.histograms(0, 1, 1.0)[0, 0].sum() == 30 * 30_000
        assert get_cached_bytes() < 10 * 30_000
    assert not list(shared_dir.glob("bidwright/blocks-*"))
