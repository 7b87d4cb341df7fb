"""Gradient-boosted tree regression on target-encoded categorical features and numeric features.

Each categorical column becomes a single feature, with its levels ordered by mean training label.
Under squared loss, the optimal binary split of the levels is a threshold in that order. The feature
vector therefore stays a few dozen values wide regardless of the number of campaigns, whereas MLlib
would expand one-hot input to a dense row of bins.

A level is encoded as its smoothed mean minus the global mean, so unseen levels are encoded as 0.
Training rows use out-of-fold encodings to prevent target leakage, which would make the trees
overfit rare levels.
"""

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError, NoTrainingRowsError
from bidwright.functions.columns import column
from bidwright.functions.numeric import nan_to_null, total, zero_if_missing
from bidwright.model.batches import Unpacker, from_uncoded
from bidwright.model.histograms import Sampler, is_large_dataset, sample_by_position
from bidwright.model.levels import CODES_COL, LevelCodes, per_level
from bidwright.model.roles import FeatureRoles
from bidwright.model.scoring import batch_prediction
from bidwright.model.trees import fit_with_training_errors
from bidwright.schema import require_columns
from bidwright.session import configure_codegen_limit, run_concurrently
from bidwright.sources import files
from bidwright.sources.scratch import checkpoint, materialize

_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"
_TARGET, _FOLD, _KEY = "_target", "_fold", "_key"

_N_FOLDS = 5
# Prior weight, in rows, used to shrink each level's mean towards the global mean.
_TARGET_ENCODING_SMOOTHING = 20
# Each tree level runs a Spark job over cached rows, where every task has a per-row cost plus a
# fixed cost for its histograms. Rows per task therefore scale with the square root of the row
# count, capped to keep cached blocks a manageable size.
_ROWS_PER_TASK_FACTOR = 65
_MAX_ROWS_PER_TASK = 1_000_000
# Labels are rescaled so their variance is just below this value, which makes the rounding
# tolerance independent of the label scale.
_MAX_VARIANCE = 0.01
# Size of the prefilter bitmap in 64-bit words. A typical sample sets about 3% of the bits.
_BITMAP_WORDS = 1 << 15


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Training stops early, before `n_rounds`, at the first tree that would explain less than
    `min_gain` of the label variance. The criterion is the same for every dataset size and needs no
    holdout set: it uses the training error, which decreases steadily, whereas one noisy tree could
    trigger early stopping on a small holdout. Set `min_gain` to None to fit all rounds.
    """

    n_rounds: int = 400
    max_depth: int = 6
    learning_rate: float = 0.08
    max_bins: int = 255
    min_leaf_rows: int = 20
    min_gain: float | None = 0.0002
    seed: int = 0


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class Encoder:
    """Converts rows to feature vectors using statistics fitted on the training data."""

    label: str
    roles: FeatureRoles
    levels: LevelCodes
    n_train: int
    label_mean: float
    label_deviation: float

    @property
    def unit(self) -> float:
        """The label scale factor. It is a power of two, so dividing by it is exact."""
        return 2.0 ** math.ceil(
            math.log2((self.label_deviation or 1) / math.sqrt(_MAX_VARIANCE))
        )

    @classmethod
    def fit(cls, train_df: DataFrame, label: str, roles: FeatureRoles) -> "Encoder":
        """Compute the global label statistics and the target encoding of each category level."""
        require_columns(train_df, [label, *roles.by_name()], "the training rows")
        configure_codegen_limit(train_df.sparkSession)
        train_df = train_df.withColumn(label, nan_to_null(label))
        train_df = train_df.withColumn(
            _FOLD, F.pmod(_row_key(train_df, roles), F.lit(_N_FOLDS))
        )
        oof_labels = [
            F.when(F.col(_FOLD) != fold, F.col(label)) for fold in range(_N_FOLDS + 1)
        ]
        summary = train_df.agg(
            F.count(label), F.stddev_pop(label), *map(F.avg, oof_labels)
        )
        n_train, stddev, *means = summary.first()
        if n_train == 0:
            raise NoTrainingRowsError(f"No training row has a value for {label}")

        # Aggregate once by level and fold, then derive all encodings from the partial sums.
        centered_df = train_df.withColumn(label, F.col(label) - means[-1])
        aggs = F.count(label).alias("n_known"), F.sum(label).alias("excess")
        fold_stats = per_level(centered_df, roles.categorical, *aggs, within=[_FOLD])

        def encode_out_of_fold(fold: int) -> Column:
            n_labeled, centered_sum = (
                total(F.when(F.col(_FOLD) != fold, F.col(name)))
                for name in ("n_known", "excess")
            )
            shift = (means[fold] or 0.0) - means[-1]
            return (centered_sum - n_labeled * shift) / (
                n_labeled + _TARGET_ENCODING_SMOOTHING
            )

        # One out-of-fold encoding per fold, followed by the encoding computed from all rows.
        encodings = F.array(*map(encode_out_of_fold, range(_N_FOLDS + 1))).cast(
            "array<float>"
        )
        encodings_df = (
            fold_stats.groupBy("column_no", "level", "column_name")
            .agg(total("n_rows").alias("n_rows"), encodings.alias("code"))
            .select("column_no", "level", "n_rows", "code", "column_name")
        )
        levels = LevelCodes.of(encodings_df, roles.categorical)
        return cls(label, roles, levels, n_train, means[-1], stddev)

    def with_features(self, df: DataFrame, in_training: bool = False) -> DataFrame:
        """Add the feature array. Missing numbers become 0, as do unseen levels (the mean)."""
        self._prepare(df)
        fold = self._fold(df, in_training)

        def assemble_features(*codes: Column) -> Column:
            values = [F.coalesce(code[fold], F.lit(0.0)) for code in codes]
            values += map(zero_if_missing, self.roles.numeric)
            # `transform` keeps this wide projection out of whole-stage code generation, where it
            # would become one method too large for the JVM to compile. Its input is evaluated in
            # interpreted mode, so pass it only one value.
            last = F.transform(F.array(*values[-1:]), lambda value: value)
            return F.concat(F.array(*values[:-1]), last)

        return (
            self.levels.encode(df, assemble_features)
            .withColumn(_FEATURES_COL, F.col(CODES_COL))
            .drop(CODES_COL)
        )

    @property
    def unpacker(self) -> Unpacker | None:
        """The vectorized function that converts `uncoded` rows to features on the executors.

        None if the training set is small or the levels require a join; use `with_features` instead.
        """
        levels = self.levels.broadcast if is_large_dataset(self.n_train) else None
        return None if levels is None else partial(from_uncoded, levels)

    def uncoded(self, df: DataFrame, in_training: bool = False) -> Column:
        """Build the struct of raw feature values that `unpacker` expects."""
        self._prepare(df)
        categorical_cols = [
            column(name).cast("string") for name in self.roles.categorical
        ]
        numeric_cols = [column(name).try_cast("double") for name in self.roles.numeric]
        return F.struct(
            F.array(*categorical_cols).cast("array<string>").alias("categories"),
            F.array(*numeric_cols).cast("array<double>").alias("numbers"),
            self._fold(df, in_training).alias("fold"),
        )

    def uncoded_examples(self, train_df: DataFrame) -> DataFrame:
        """Return the `uncoded` features and the target of every labeled training row."""
        target, _ = self._target_and_key(train_df)
        features = self.uncoded(train_df, in_training=True).alias(_FEATURES_COL)
        return self._labelled(train_df).select(features, target)

    def examples(self, df: DataFrame, in_training: bool = False) -> DataFrame:
        """Return the features and label of every labeled row, checkpointed for reuse.

        Bin edges come from a positional sample, so training rows are partitioned and sorted
        deterministically. Any cluster then fits the same trees, up to rounding error.
        """
        keyed_df = self.keyed_examples(df, in_training)
        return checkpoint(
            (self._laid_out(keyed_df) if in_training else keyed_df).drop(_KEY)
        )

    def keyed_examples(self, df: DataFrame, in_training: bool) -> DataFrame:
        """Return `examples` with row keys, without repartitioning, sorting or checkpointing."""
        labeled_df = self.with_features(self._labelled(df), in_training)
        return labeled_df.select(_FEATURES_COL, self.label, *self._target_and_key(df))

    def sample(self, train_df: DataFrame, fraction: float, seed: int) -> DataFrame:
        """Return the features that a positional sample of the training `examples` would contain.

        Only keys and labels are shuffled and sorted, and few rows outside the sample are encoded.
        """
        keys_df = self._laid_out(
            self._labelled(train_df).select(*self._target_and_key(train_df))
        )
        sampled = sample_by_position(keys_df, fraction, seed).groupBy(_KEY, _TARGET)
        sampled = F.broadcast(materialize(sampled.agg(F.count("*").alias("_copies"))))
        candidates = train_df.filter(
            _sample_prefilter(_row_key(train_df, self.roles), sampled.select(_KEY))
        )
        key_window = Window.partitionBy(_KEY, _TARGET).orderBy(
            F.xxhash64(_FEATURES_COL)
        )
        return (
            self.keyed_examples(candidates, in_training=True)
            .join(sampled, [_KEY, _TARGET])
            .withColumn("_copy", F.row_number().over(key_window))
            .filter(F.col("_copy") <= F.col("_copies"))
            .select(_FEATURES_COL)
        )

    def _prepare(self, df: DataFrame) -> None:
        require_columns(df, self.roles.by_name(), "the rows to score")
        configure_codegen_limit(df.sparkSession)

    def _fold(self, df: DataFrame, in_training: bool) -> Column:
        """Return each row's encoding index: its fold in training, otherwise the full-data index."""
        n_folds = F.lit(_N_FOLDS)
        return (
            F.pmod(_row_key(df, self.roles), n_folds).cast("int")
            if in_training
            else n_folds
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.filter(nan_to_null(self.label).isNotNull())

    def _target_and_key(self, df: DataFrame) -> tuple[Column, Column]:
        target = F.col(self.label) / self.unit
        return target.alias(_TARGET), _row_key(df, self.roles).alias(_KEY)

    def _laid_out(self, keyed_df: DataFrame) -> DataFrame:
        rows_per_task = min(
            _ROWS_PER_TASK_FACTOR * math.sqrt(self.n_train), _MAX_ROWS_PER_TASK
        )
        keyed_df = keyed_df.repartition(math.ceil(self.n_train / rows_per_task), _KEY)
        return keyed_df.sortWithinPartitions(_KEY, _TARGET)


@dataclass(frozen=True)
class ValueModel:
    """A fitted model together with its encoder, so it can score cleaned rows directly."""

    encoder: Encoder
    settings: BoostingSettings
    trees: GBTRegressionModel
    # Training MSE after each round, on the scaled label. Not persisted by `save`.
    train_errors: tuple[float, ...] = ()

    def predict(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Add a prediction column (default `<label>_pred`). It is never null or clipped."""
        encoder = self.encoder
        if encoder.unpacker is None:
            return self.predict_encoded(encoder.with_features(df), name)
        prediction = batch_prediction(self.trees, encoder.uncoded(df), encoder.unpacker)
        return df.withColumn(name or f"{encoder.label}_pred", prediction * encoder.unit)

    def predict_encoded(
        self, examples: DataFrame, name: str | None = None
    ) -> DataFrame:
        """Add a prediction column to rows that already have a feature array."""
        prediction = F.col(_PREDICTION_COL) * self.encoder.unit
        return (
            self.trees.transform(as_vectors(examples))
            .withColumn(name or f"{self.encoder.label}_pred", prediction)
            .drop(_FEATURES_COL, _PREDICTION_COL)
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing one. `model.json` is committed last."""
        encoder = self.encoder
        spark = encoder.levels.table.sparkSession
        files.write_json(spark, f"{path}/model.json", None)
        run_concurrently(
            spark,
            [
                lambda: self.trees.write()
                .session(spark)
                .overwrite()
                .save(f"{path}/trees"),
                lambda: encoder.levels.save(f"{path}/levels"),
            ],
        )
        metadata = {
            "label": encoder.label,
            "n_train": encoder.n_train,
            "label_mean": encoder.label_mean,
            "label_deviation": encoder.label_deviation,
            "features": asdict(encoder.roles),
            "settings": asdict(self.settings),
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValueModel":
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise MissingInputError(f"Cannot find a finished model at {path}")
        roles = FeatureRoles(
            **{role: tuple(names) for role, names in metadata["features"].items()}
        )
        levels = LevelCodes.load(spark, f"{path}/levels")
        label_stats = (
            metadata[name] for name in ("n_train", "label_mean", "label_deviation")
        )
        return cls(
            Encoder(metadata["label"], roles, levels, *label_stats),
            BoostingSettings(**metadata["settings"]),
            GBTRegressionModel.read().session(spark).load(f"{path}/trees"),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused across fits.

    Small datasets are checkpointed. Large ones are encoded on the fly as each fit packs them: the
    feature arrays are several times larger than the packed rows, so sorting and storing them would
    cost more than recomputing them.
    """

    encoder: Encoder
    examples: DataFrame
    sampler: Sampler | None = None
    # The examples in the input format of the encoder's `unpacker`, if it has one.
    uncoded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        label: str = "value_per_click",
        roles: FeatureRoles | None = None,
    ) -> "TrainingSet":
        """Encode the labeled rows of `train_df`, using all features if `roles` is omitted."""
        encoder = Encoder.fit(
            train_df, label, roles or FeatureRoles.of(train_df, exclude=[label])
        )
        if not is_large_dataset(encoder.n_train):
            return cls(encoder, encoder.examples(train_df, in_training=True))
        examples = encoder.keyed_examples(train_df, in_training=True).drop(_KEY)
        raw_examples = encoder.uncoded_examples(train_df) if encoder.unpacker else None
        return cls(encoder, examples, partial(encoder.sample, train_df), raw_examples)

    def fit(self, settings: BoostingSettings = DEFAULT_SETTINGS) -> ValueModel:
        """Fit gradient-boosted trees with squared loss."""
        regressor = GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=_TARGET,
            predictionCol=_PREDICTION_COL,
            lossType="squared",
            maxIter=settings.n_rounds,
            maxDepth=settings.max_depth,
            # Each tree is fitted to twice the residual, so the step size is half the learning rate.
            stepSize=settings.learning_rate / 2,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        )
        encoder = self.encoder
        variance = (encoder.label_deviation / encoder.unit) ** 2 or _MAX_VARIANCE
        min_abs_gain = (
            None if settings.min_gain is None else settings.min_gain * variance
        )
        shape = encoder.n_train, len(encoder.roles.by_name())
        source = None if self.uncoded is None else (self.uncoded, encoder.unpacker)
        fit_result = fit_with_training_errors(
            self.examples, shape, regressor, min_abs_gain, self.sampler, source
        )
        return ValueModel(encoder, settings, *fit_result)

    def fit_at_least(self, n_rounds: int, settings: BoostingSettings) -> ValueModel:
        """Fit at least `n_rounds` trees, even past convergence, capped at `settings.n_rounds`."""
        model = self.fit(settings)
        n_rounds = min(n_rounds, settings.n_rounds)
        if model.trees.getNumTrees >= n_rounds:
            return model
        return self.fit(replace(settings, n_rounds=n_rounds, min_gain=None))


def as_vectors(examples: DataFrame) -> DataFrame:
    """Convert feature arrays to MLlib vectors for scoring.

    Vectors are slow to build, so training uses arrays.
    """
    return examples.withColumn(_FEATURES_COL, array_to_vector(F.col(_FEATURES_COL)))


def _sample_prefilter(key: Column, sampled_keys: DataFrame) -> Column:
    """Build a bitmap filter that matches every sampled key, with few false positives.

    Unlike a join, this predicate can be pushed down to the scan.
    """
    bits = np.zeros(64 * _BITMAP_WORDS, bool)
    bits[sampled_keys.toArrow()[0].to_numpy() % len(bits)] = True
    words = np.packbits(bits, bitorder="little").view("<i8").tolist()
    bit_index = F.pmod(key, F.lit(len(bits))).cast("int")
    word = F.from_json(F.lit(json.dumps(words)), "array<bigint>")[
        F.shiftright(bit_index, 6)
    ]
    return F.getbit(word, bit_index % 64) == 1


def _row_key(df: DataFrame, roles: FeatureRoles) -> Column:
    """Hash `row_id` if the column exists, otherwise the feature columns."""
    return F.xxhash64(
        *map(column, ["row_id"] if "row_id" in df.columns else roles.by_name())
    )
