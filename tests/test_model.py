"""Tests for feature roles, encoding and model fitting on data whose label follows a known rule."""

import math
import random
import re
import threading

import pytest

from bidwright.errors import MissingColumnsError, MissingInputError, NoTrainingRowsError
from bidwright.model import evaluation, one_hot, selection
from bidwright.model.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    TrainingSet,
    ValueModel,
)
from bidwright.model.roles import OUTCOME_FEATURES, FeatureRoles
from bidwright.operators.cleaning import clean
from bidwright.queries.inputs import load_prepared_snapshots
from bidwright.queries.modelling import train_on_open_schema
from bidwright.schema import TEXT_COLUMNS
from bidwright.sources.tables import read_table
from tests.support import (
    write_data_dir,
    day,
    make_export_records,
    make_df,
    make_standard_table,
    table,
    values,
)

FAST_SETTINGS = BoostingSettings(n_rounds=2, max_depth=4)
SCHEMA = "row_id bigint, shop.name string, size double, value_per_click double"
PREMIUMS = {"a": 0.0, "A": 10.0, "": 20.0, None: 30.0}


def make_rule_based_df(spark):
    """Build a DataFrame whose label is a per-shop premium, plus 1 when the size is positive."""
    rng = random.Random(2)
    samples = [
        (rng.choice(list(PREMIUMS)), rng.choice([None, math.nan, 0.0, 3.0, 4.0]))
        for _ in range(600)
    ]
    records = [
        (row_id, shop, size, PREMIUMS[shop] + ((size or 0) > 0))
        for row_id, (shop, size) in enumerate(samples)
    ]
    return make_df(spark, SCHEMA, records)


def test_roles_are_inferred_from_types_and_exclude_labels_and_metadata(spark):
    base_schema = "row_id int, date date, market int, roas_calc double"
    df = make_df(
        spark,
        f"{base_schema}, note string, launched date, share double, paused boolean",
        [],
    )
    roles = FeatureRoles.of(df)
    assert roles == FeatureRoles(("market", "note", "launched"), ("share", "paused"))


def test_excluding_outcomes_leaves_only_features_known_in_advance(spark):
    roles = FeatureRoles.of(
        clean(table(spark, "ad_snapshots", []), {}), exclude=OUTCOME_FEATURES
    )
    assert roles.categorical == TEXT_COLUMNS
    assert (roles.numeric[0], len(roles.numeric)) == ("quality_score", 15)


def test_reloaded_model_is_accurate_and_handles_unseen_levels(any_spark, tmp_path):
    df = make_rule_based_df(any_spark)
    training_set = TrainingSet.of(df.filter("row_id < 500"))
    training_set.fit(BoostingSettings(n_rounds=1, max_depth=1)).save(str(tmp_path))
    training_set.fit(FAST_SETTINGS).save(str(tmp_path))
    model = ValueModel.load(any_spark, str(tmp_path))

    assert model.settings == FAST_SETTINGS
    holdout_metrics = evaluation.measure(
        model, model.predict(df.filter("row_id >= 500"))
    )
    assert (holdout_metrics.mae, holdout_metrics.r2) == pytest.approx((0, 1), abs=0.1)
    unseen_df = make_df(
        any_spark, SCHEMA, [(1, "new", 3.0, None), (2, " a", 3.0, None)]
    )
    first, second = values(
        model.predict(model.predict(unseen_df)), "value_per_click_pred"
    )
    assert first == second and math.isfinite(first)
    with pytest.raises(MissingColumnsError, match="size"):
        model.predict(df.drop("size"))


def test_each_subsequent_tree_reduces_error_by_learning_rate(spark):
    records = [(a, b, 100.0 * a + 2.0 * b) for a in (0, 1) for b in (0, 1)] * 30
    df = make_df(spark, "a int, b int, value_per_click double", records)
    training_set = TrainingSet.of(df)
    model = training_set.fit(BoostingSettings(n_rounds=3, max_depth=1, min_gain=None))
    curve_df = evaluation.error_by_round(model, training_set, df)
    assert values(curve_df, "valid_mae", by="round_no") == pytest.approx(
        [1, 0.92, 0.92**2]
    )


@pytest.mark.parametrize(("n_copies", "scale"), [(30, 1e-4), (3000, 1e4)])
def test_early_stopping_is_independent_of_row_count_and_label_scale(
    spark, n_copies, scale
):
    # The first stump leaves 20% of the variance; each later one removes 15.36% of the remainder.
    records = [(a, b, scale * (2 * a + b)) for a in (0, 1) for b in (0, 1)] * n_copies
    training_set = TrainingSet.of(
        make_df(spark, "a int, b int, value_per_click double", records)
    )
    n_improving_rounds = sum(
        0.2 * 0.1536 * 0.8464**n >= DEFAULT_SETTINGS.min_gain for n in range(400)
    )
    assert (
        training_set.fit(BoostingSettings(max_depth=1)).trees.getNumTrees
        == 1 + n_improving_rounds
        > 20
    )


def test_unseen_level_is_not_treated_as_rare_level(spark):
    shops = [(f"common {n}", 1.0) for n in range(200)] * 40
    shops += [(f"rare {n}", 100.0) for n in range(4)] * 10
    df = make_df(
        spark, SCHEMA, [(n, shop, 0.0, label) for n, (shop, label) in enumerate(shops)]
    )
    model = TrainingSet.of(df).fit()
    scoring_df = make_df(
        spark, SCHEMA, [(1, "new", 0.0, None), (2, "rare 0", 0.0, None)]
    )
    unseen_pred, rare_pred = values(
        model.predict(scoring_df), "value_per_click_pred", by="row_id"
    )
    assert (unseen_pred, rare_pred) == pytest.approx((1, 100), rel=0.2)


def test_target_encoding_does_not_leak_own_label(spark):
    def encode_first_row(label: float) -> float:
        records = [
            (0, "a", 9.0, label),
            *((n, "ab"[n % 2], 0.0, n % 2) for n in range(1, 30)),
        ]
        examples = TrainingSet.of(make_df(spark, SCHEMA, records)).examples.collect()
        return next(row[0][0] for row in examples if row[0][1] == 9)

    assert encode_first_row(0.0) == encode_first_row(1000.0) < 0


def test_fit_is_independent_of_partitioning_and_row_order(spark, crowded_spark):
    rng = random.Random(6)
    records = [(n, None, size := rng.random(), size**2) for n in range(70_000)]
    ensembles = [
        TrainingSet.of(make_df(session, SCHEMA, rows).repartition(n_partitions))
        .fit(FAST_SETTINGS)
        .trees
        for session, rows, n_partitions in (
            (spark, records, 2),
            (crowded_spark, records[::-1], 7),
        )
    ]
    first_splits, second_splits = (
        re.findall(r"<= [\d.]+", trees.toDebugString) for trees in ensembles
    )
    assert first_splits and first_splits == second_splits


def test_training_rows_are_stored_as_plain_arrays(spark):
    training_set = TrainingSet.of(make_rule_based_df(spark))
    assert training_set.examples.dtypes[0][1] == "array<double>"
    assert {row[0][1] for row in training_set.examples.collect()} == {0.0, 3.0, 4.0}


@pytest.mark.parametrize(
    "roles", [FeatureRoles(("shop.name",), ()), FeatureRoles((), ("size",))]
)
def test_fits_with_single_categorical_or_numeric_feature(spark, roles):
    df = make_rule_based_df(spark)
    model = TrainingSet.of(df, roles=roles).fit(FAST_SETTINGS)
    assert evaluation.measure(model, model.predict(df)).r2 > 0


def test_all_edge_case_rows_get_finite_predictions(spark, awkward_data):
    snapshots = load_prepared_snapshots(spark, awkward_data)
    model = TrainingSet.of(snapshots.splits("train")).fit(FAST_SETTINGS)
    predictions = values(model.predict(snapshots.cleaned), "value_per_click_pred")
    assert len(predictions) == snapshots.cleaned.count()
    assert all(map(math.isfinite, predictions))


def test_missing_labels_or_saved_model_raise_errors(spark, tmp_path):
    with pytest.raises(NoTrainingRowsError):
        TrainingSet.of(
            make_df(spark, SCHEMA, [(1, "a", 1.0, None), (2, "a", 1.0, math.nan)])
        )
    with pytest.raises(MissingInputError):
        ValueModel.load(spark, str(tmp_path))


def test_backtest_excludes_predicted_month_from_training(spark):
    records = [
        (1, day(5), 0, 1.0),
        (2, day(40), 0, 3.0),
        (3, day(100), 0, 50.0),
        (4, None, 0, 9.0),
    ]
    df = make_df(
        spark, "row_id bigint, date date, size int, value_per_click double", records
    )
    backtest_df = selection.backtest_monthly(df, FAST_SETTINGS)
    assert values(backtest_df, "row_id", "n_train", "value_per_click_pred") == [
        (2, 1, 1),
        (3, 2, 2),
    ]


@pytest.mark.parametrize(
    ("rows_per_core", "side_by_side"), [(1, False), (10_000, True)]
)
def test_fits_run_sequentially_when_cache_capacity_is_exceeded(
    spark, monkeypatch, rows_per_core, side_by_side
):
    original_fit, thread_ids = TrainingSet.fit, set()

    def spy_fit(training_set, settings):
        thread_ids.add(threading.get_ident())
        return original_fit(training_set, settings)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    monkeypatch.setattr(selection, "CACHED_ROWS_PER_CORE", rows_per_core)
    df = make_rule_based_df(spark)
    best_model, _ = selection.tune_hyperparameters(
        df, df, df, FAST_SETTINGS, depths=(1, 2, 4), learning_rates=[0.08]
    )
    # The first fit sets the number of rounds for the others and always runs alone in this thread.
    thread_ids.remove(threading.get_ident())
    assert (best_model.settings.max_depth, len(thread_ids) > 1) == (4, side_by_side)


def test_extra_features_keep_header_names_and_exclude_empty_columns(spark, tmp_path):
    header = "market,channel,device,impressions,clicks,revenue,Revenue,page,blank,"
    lines = [
        header,
        *[f"UK,search,mobile,9,1,5,{n},page {n % 3},,1" for n in range(20)],
    ]
    tables = {
        "export_lines": make_standard_table(
            "export_lines", make_export_records({"a.csv": lines})
        )
    }
    features_df = train_on_open_schema(spark, write_data_dir(tmp_path, tables))
    assert values(features_df.filter("is_extra"), "feature", "role", "n_levels") == [
        ("", "numeric", None),
        ("Revenue", "numeric", None),
        ("page", "categorical", 3),
    ]


def test_one_hot_indicators_precede_numeric_features(any_spark, tmp_path):
    schema = "row_id int, market string, device string, cost double"
    records = [(1, "b", None, 2.5), (2, "a", "x", math.nan), (3, "z", "x", -1.0)]
    df = make_df(any_spark, schema, records)
    one_hot_index = one_hot.fit_one_hot_index(
        df.filter("row_id < 3"), ["market", "device"]
    )
    encoded_df = one_hot.with_one_hot_indices(df, one_hot_index)
    one_hot.write_model_input(encoded_df, ["cost"], ["row_id"], str(tmp_path))
    vectors = values(read_table(any_spark, str(tmp_path)), "features", by="row_id")
    assert [list(vector.toArray()) for vector in vectors] == [
        [0, 1, 0, 1, 2.5],
        [1, 0, 1, 0, 0],
        [0, 0, 1, 0, -1],
    ]
