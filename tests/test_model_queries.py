"""Tests for model training queries, evaluated by held-out accuracy on the sample data."""

import datetime
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from bidwright.functions.marketing import CALENDAR_FEATURES
from bidwright.model.boosting import DEFAULT_SETTINGS, TrainingSet
from bidwright.plans.compare import get_report_path
from bidwright.plans.run import RunPaths, run_stages
from bidwright.queries import (
    inputs_sql,
    modelling,
    revisions_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from bidwright.schema import BID_COLUMNS, PLACEMENT_COLUMNS, TEXT_COLUMNS
from bidwright.sources.datasets import dataset_path
from bidwright.sources.tables import read_table
from tests.support import run_sql, started_together

QUERIES = (
    stages.end_to_end_market_lift,
    stages.train_and_recommend,
    streams.stream_model_scoring,
    modelling.vpc_model_tuning,
    modelling.monthly_retrain_backtest,
    modelling.train_on_open_schema,
    modelling.vpc_model_validation,
    modelling.vpc_model_without_leak,
    modelling.roas_model,
    modelling.vpc_model_reload_scoring,
    modelling.vpc_feature_importance,
    modelling.boosting_round_curve,
    modelling.next_day_bid_run,
)
LABEL = "value_per_click"
PREDICTION = "value_per_click_pred"


@pytest.fixture(scope="module")
def result(spark, small_data, tmp_path_factory):
    """Yield a query result getter. Fits are capped at 24 rounds for speed, except in the full run."""
    original_fit = TrainingSet.fit

    def fit_with_round_limit(training_set, settings=DEFAULT_SETTINGS):
        max_rounds = 24 if training_set.encoder.n_train < 10_000 else settings.n_rounds
        return original_fit(
            training_set, replace(settings, n_rounds=min(settings.n_rounds, max_rounds))
        )

    def run_query(query) -> pd.DataFrame:
        return query(spark, small_data).toArrow().to_pandas()

    def run_pipeline() -> RunPaths:
        output_dir = str(tmp_path_factory.mktemp("run"))
        data_dir = Path(small_data).with_name("sf0.01")
        run_stages(spark, dataset_path(str(data_dir), "ad_snapshots"), output_dir)
        return RunPaths.under(output_dir)

    tasks = {
        run_stages: run_pipeline,
        **{query: partial(run_query, query) for query in QUERIES},
    }
    with patch.object(TrainingSet, "fit", fit_with_round_limit), started_together(
        tasks
    ) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def history(small_data) -> pd.DataFrame:
    """Return the cleaned rows with their date and split, indexed by `row_id`."""
    cleaned, splits = (
        run_sql(statement, small_data).to_pandas().set_index("row_id").sort_index()
        for statement in (stages_sql.CLEANED_SNAPSHOTS, stages_sql.SPLIT_ROWS)
    )
    return cleaned.assign(split=splits.split)


def mae(labels, predictions) -> float:
    return (labels - predictions).abs().mean()


def baseline_mae(history, split: str, label: str = LABEL) -> float:
    labels_by_split = history.groupby("split")[label]
    return mae(labels_by_split.get_group(split), labels_by_split.mean()["train"])


def assert_follows_policy(bids: pd.DataFrame) -> None:
    ratio = (bids[PREDICTION] / bids.value_per_click_current.clip(lower=1e-6)).clip(
        0.8, 1.2
    )
    bid_caps = bids.bid_cap_min.to_numpy(), bids.bid_cap_max.to_numpy()
    assert np.isfinite(bids[PREDICTION]).all()
    np.testing.assert_allclose(bids.ratio_capped, ratio)
    np.testing.assert_allclose(
        bids.bid_new, (bids.bid_old * ratio).to_numpy().clip(*bid_caps)
    )


@pytest.mark.parametrize(
    ("query", "label", "prediction", "splits", "share_of_baseline"),
    [
        (
            modelling.vpc_model_reload_scoring,
            LABEL,
            "pred_reloaded",
            "train valid test",
            0.5,
        ),
        (modelling.roas_model, "roas_calc", "roas_pred", "valid test", 0.65),
        (modelling.vpc_model_without_leak, LABEL, PREDICTION, "valid test", 0.8),
    ],
)
def test_model_scores_every_row_and_beats_baseline(
    result, history, query, label, prediction, splits, share_of_baseline
):
    scored = result(query).set_index("row_id").sort_index()
    expected = history[history.split.isin(splits.split())]
    pd.testing.assert_frame_equal(scored[["split", label]], expected[["split", label]])
    assert np.isfinite(scored[prediction]).all()
    for split, split_rows in scored.groupby("split"):
        max_mae = share_of_baseline * baseline_mae(history, split, label)
        assert mae(split_rows[label], split_rows[prediction]) < max_mae


def test_reloaded_model_matches_original_predictions(result):
    scored = result(modelling.vpc_model_reload_scoring)
    np.testing.assert_array_equal(scored.pred_reloaded, scored.pred_fitted)


def test_validation_metrics_match_returned_rows(result, history):
    scored = result(modelling.vpc_model_validation)
    validation_rows = history[history.split == "valid"].dropna(subset=LABEL)
    errors = scored[PREDICTION] - scored[LABEL]
    assert sorted(scored.row_id) == list(validation_rows.index)
    np.testing.assert_allclose(scored.mae, errors.abs().mean())
    np.testing.assert_allclose(scored.baseline_mae, baseline_mae(history, "valid"))
    np.testing.assert_allclose(
        scored.r2, 1 - (errors**2).mean() / validation_rows[LABEL].var(ddof=0)
    )
    assert scored.mae[0] < scored.baseline_mae[0] / 2


def test_recommendations_cover_test_period(result, history):
    bids = result(stages.train_and_recommend).set_index("row_id").sort_index()
    test_rows = history[history.split == "test"].rename(
        columns={LABEL: "value_per_click_current"}
    )
    shared_columns = bids.columns.intersection(test_rows.columns)
    pd.testing.assert_frame_equal(bids[shared_columns], test_rows[shared_columns])
    assert_follows_policy(bids)
    assert (
        mae(bids.value_per_click_current, bids[PREDICTION])
        < baseline_mae(history, "test") / 2
    )


def test_markets_are_ranked_by_lift_over_recommendation_period(result, history):
    lifts = (
        result(stages.end_to_end_market_lift)
        .set_index("market")
        .sort_values("lift_rank")
    )
    test_rows = history[history.split == "test"]
    in_period = history.date.between(
        test_rows.date.dropna().min(), test_rows.date.dropna().max()
    )
    actual_revenue = history[in_period].groupby("market").revenue.sum()
    assert set(lifts.index) == set(actual_revenue.index) & set(test_rows.market)
    np.testing.assert_array_equal(
        lifts.n_recommendations, test_rows.market.value_counts()[lifts.index]
    )
    np.testing.assert_allclose(lifts.rev, actual_revenue[lifts.index])
    assert lifts.lift_pct.is_monotonic_decreasing


def test_every_placement_gets_next_day_bid(result, small_data):
    bids = result(modelling.next_day_bid_run).set_index("row_id").sort_index()
    merged_sql = inputs_sql.usable(f"({revisions_sql.MERGED_SNAPSHOTS})")
    snapshots = run_sql(inputs_sql.featured(f"({merged_sql})"), small_data).to_pandas()
    placement_rows = snapshots.dropna(subset=[*PLACEMENT_COLUMNS, "date"]).sort_values(
        ["date", "row_id"]
    )
    placements = placement_rows.groupby(list(PLACEMENT_COLUMNS)).agg(
        row_id=("row_id", "last"), mean=(LABEL, "mean"), n=(LABEL, "count")
    )
    assert list(bids.index) == sorted(placements.row_id)
    assert set(bids.n_train) == {snapshots[LABEL].count()}
    assert set(bids.bid_date) == {
        snapshots.date.dropna().max() + datetime.timedelta(days=1)
    }
    assert_follows_policy(bids)
    means = placements[placements.n >= 10].set_index("row_id")["mean"]
    assert mae(means, bids[PREDICTION][means.index]) < 0.6 * mae(
        means, snapshots[LABEL].mean()
    )


def test_outcome_features_have_higher_importance_than_calendar_features(result):
    ranking = (
        result(modelling.vpc_feature_importance)
        .sort_values("place")
        .set_index("feature")
    )
    outcome_importances = ranking.importance[
        ["revenue", "conversions", "cvr_calc", "cpa_calc"]
    ]
    assert list(ranking.place) == list(range(1, 35))
    assert set(ranking.index[ranking.role == "categorical"]) == set(TEXT_COLUMNS)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert outcome_importances.sum() > ranking.importance[list(CALENDAR_FEATURES)].sum()


def test_training_error_decreases_with_every_tree(result, history):
    curve = result(modelling.boosting_round_curve).set_index("round_no").sort_index()
    assert list(curve.index) == list(range(1, 25))
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.valid_mae.idxmin()]
    np.testing.assert_allclose(curve.baseline_mae, baseline_mae(history, "valid"))
    assert curve.valid_mae.min() < curve.baseline_mae.min() / 2


def test_only_best_hyperparameters_are_evaluated_on_test_split(result, history):
    trials = result(modelling.vpc_model_tuning).set_index(
        ["max_depth", "learning_rate"]
    )
    best_params = [trials.valid_mae.idxmin()]
    assert list(trials.index) == [(4, 0.08), (4, 0.16), (6, 0.08), (6, 0.16)]
    assert (
        list(trials.index[trials.chosen])
        == list(trials.test_mae.dropna().index)
        == best_params
    )
    assert trials.valid_mae.min() < baseline_mae(history, "valid") / 2


def test_monthly_backtest_trains_only_on_prior_months(result, history):
    scored = result(modelling.monthly_retrain_backtest)
    months = history.date.dropna().map(lambda day: day.replace(day=1))
    assert sorted(set(scored.month_start)) == sorted(set(months))[-3:]
    for month_start, month_rows in scored.groupby("month_start"):
        prior_labels = history[LABEL][months.index[months < month_start]]
        assert sorted(month_rows.row_id) == list(months.index[months == month_start])
        assert set(month_rows.n_train) == {prior_labels.count()}
        assert (
            mae(month_rows[LABEL], month_rows[PREDICTION])
            < mae(month_rows[LABEL], prior_labels.mean()) / 2
        )


def test_extra_export_columns_become_features(result):
    features = result(modelling.train_on_open_schema)
    assert (~features.is_extra).sum() == 34
    assert list(features.n_levels.notna()) == list(features.role == "categorical")
    assert features.valid_mae[0] < 0.75 * features.baseline_mae[0]


def test_every_complete_message_gets_one_bid(result, history, small_data):
    bids = result(streams.stream_model_scoring).set_index("update_id").sort_index()
    messages = run_sql(streams_sql.CLEANED_MESSAGES, small_data).to_pandas()
    messages = messages.set_index("update_id").sort_index()
    passthrough_columns = ["row_id", *BID_COLUMNS]
    pd.testing.assert_frame_equal(
        bids[passthrough_columns], messages[passthrough_columns]
    )
    assert_follows_policy(bids)
    train_mean = history[LABEL][history.split == "train"].mean()
    assert mae(messages[LABEL], bids[PREDICTION]) < 0.65 * mae(
        messages[LABEL], train_mean
    )


def test_pipeline_projection_matches_stored_bids_and_approximates_ground_truth(
    spark, result
):
    paths = result(run_stages)
    bids = read_table(spark, paths.recommendations).toPandas()
    lifts = read_table(
        spark, get_report_path(paths.reports, "optimistic", "lift_by_market")
    ).toPandas()

    def project_revenue(prediction: pd.Series, bid: pd.Series) -> pd.Series:
        click_multiplier = (
            bid.fillna(0) / bids.bid_old.fillna(0).clip(lower=1e-6)
        ).clip(lower=0) ** 0.9
        return (
            (bids.clicks * click_multiplier * prediction * 1.15)
            .groupby(bids.market)
            .sum()[lifts.market]
        )

    np.testing.assert_allclose(
        lifts.rev_pred, project_revenue(bids[PREDICTION], bids.bid_new)
    )
    true_vpc = bids.value_per_click_current
    bid_ratio = (true_vpc / true_vpc.clip(lower=1e-6)).clip(0.8, 1.2)
    true_bid = np.minimum(
        np.maximum(bids.bid_old * bid_ratio, bids.bid_cap_min), bids.bid_cap_max
    )
    assert lifts.rev_pred.sum() == pytest.approx(
        project_revenue(true_vpc, true_bid).sum(), rel=0.15
    )
