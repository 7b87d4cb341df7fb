"""Gradient-boosted trees with squared loss, grown level-wise from histograms of all training rows.

Follows the algorithm of MLlib's `GBTRegressor` and returns an MLlib model. MLlib caches several
objects per row and aggregates every row at every level. This implementation packs rows and uses
histogram subtraction for large siblings: it aggregates the smaller and derives the larger.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from bidwright.model.batches import Unpacker, from_arrays
from bidwright.model.histograms import BinnedRows, Fork, Sampler, compute_bin_edges
from bidwright.sources.scratch import create_scratch_dir, scratch_scope

# Histogram subtraction loses precision and gives no speedup below this row count.
_MIN_ROWS_FOR_HISTOGRAM_SUBTRACTION = 10_000
# Histograms for a very deep or wide level are computed in multiple passes.
_MAX_BINS_PER_PASS = 500_000

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(eq=False)
class _Node:
    # Count, sum and sum of squares of the targets in this node.
    sums: np.ndarray
    children: tuple["_Node", ...] = ()
    feature: int = -1
    last_bin: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()


def fit_trees(*args, **options) -> GBTRegressionModel:
    """Call `fit_with_training_errors` and return only the model."""
    return fit_with_training_errors(*args, **options)[0]


def fit_with_training_errors(
    examples: DataFrame,
    shape: tuple[int, int],
    regressor: GBTRegressor,
    min_gain: float | None = None,
    sampler: Sampler | None = None,
    source: tuple[DataFrame, Unpacker] | None = None,
) -> tuple[GBTRegressionModel, tuple[float, ...]]:
    """Fit trees using the columns and hyperparameters of `regressor`. `shape` is (rows, features).

    Returns the model and its training mean squared error (MSE) after each tree.

    Features are arrays of doubles or vectors. If `min_gain` is set, training stops early before any
    tree after the first that reduces MSE by less than that, or not at all. For `sampler`, see
    `compute_bin_edges`. `source` optionally supplies the same features and labels in a cheaper
    format, along with its unpacker.
    """
    n_rows, n_features = shape
    # Trigger MLlib's parameter validation to reject out-of-range values.
    regressor._transfer_params_to_java()
    features_col = regressor.getFeaturesCol()
    step_size = regressor.getStepSize()
    if isinstance(examples.schema[features_col].dataType, VectorUDT):
        examples = examples.withColumn(
            features_col, vector_to_array(examples[features_col])
        )
    features_df = examples.select(features_col)
    edges_by_feature = compute_bin_edges(
        features_df, n_rows, regressor.getMaxBins(), regressor.getSeed(), sampler
    )
    edges = [edges_by_feature.get(feature, []) for feature in range(n_features)]
    trees: dict[_Node, float] = {}
    errors: list[float] = []
    labelled_df, unpack = source or (
        examples.select(features_col, regressor.getLabelCol()),
        from_arrays,
    )
    with closing(BinnedRows(labelled_df, n_rows, edges, unpack)) as rows:
        while len(trees) < regressor.getMaxIter():
            # The first tree fits the label; subsequent trees fit twice the residual.
            scale, weight = (2.0, step_size) if trees else (1.0, 1.0)
            root = _grow_tree(
                rows, scale, regressor.getMaxDepth(), regressor.getMinInstancesPerNode()
            )
            if errors:
                # The new root measures the previous MSE directly, with less rounding error.
                errors[-1] = float(root.sums[2]) / scale**2 / n_rows
            leaves = [node for node in root.walk() if not node.children]
            gain = (
                step_size
                * (1 - step_size)
                * sum(leaf.sums[1] * leaf.mean for leaf in leaves)
                / n_rows
            )
            if trees and min_gain is not None and (gain < min_gain or gain == 0):
                break
            trees[root] = weight
            errors.append(
                _compute_squared_error(root, leaves, scale * weight) / scale**2 / n_rows
            )
            rows.add_tree(
                _build_routing_tree(root, leaves),
                weight * np.array([leaf.mean for leaf in leaves]),
            )
    return _to_mllib_model(examples.sparkSession, trees, edges, regressor), tuple(
        errors
    )


def _compute_squared_error(root: _Node, leaves: Sequence[_Node], share: float) -> float:
    """Return the sum of squared errors when predicting `share` times each leaf's mean."""
    explained = sum(leaf.sums[1] * leaf.mean for leaf in leaves)
    return max(float(root.sums[2] - share * (2 - share) * explained), 0.0)


def _grow_tree(
    rows: BinnedRows, scale: float, max_depth: int, min_leaf_rows: int
) -> _Node:
    bin_mask = np.arange(max(rows.n_bins)) < np.array(rows.n_bins)[:, None]
    nodes_per_pass = max(_MAX_BINS_PER_PASS // sum(rows.n_bins), 1)

    def cumsum_by_feature(histogram: np.ndarray) -> np.ndarray:
        by_feature = np.zeros((len(histogram), *bin_mask.shape))
        by_feature[:, bin_mask] = histogram
        return by_feature.cumsum(axis=-1)

    (root_histogram,) = rows.histograms(0, 1, scale)
    # Any split covers all rows. Using the first one also matches MLlib's floating-point rounding.
    cum_stats = cumsum_by_feature(root_histogram)[
        :, np.argmax(np.array(rows.n_bins) > 1)
    ]
    root = _Node(cum_stats[:, 0] + (cum_stats[:, -1] - cum_stats[:, 0]))
    frontier = {root: root_histogram}
    for depth in range(1, max_depth + 1):
        to_aggregate, subtractions = [], []
        for node, histogram in frontier.items():
            _split_node(node, cumsum_by_feature(histogram), min_leaf_rows)
            if depth == max_depth or not node.children:
                continue
            smaller, larger = sorted(node.children, key=lambda child: child.sums[0])
            candidates = [
                child for child in node.children if _can_split(child, min_leaf_rows)
            ]
            if (
                larger in candidates
                and larger.sums[0] >= _MIN_ROWS_FOR_HISTOGRAM_SUBTRACTION
            ):
                subtractions.append((larger, histogram, smaller))
                candidates = [smaller]
            to_aggregate += candidates
        frontier = {}
        for start in range(0, len(to_aggregate), nodes_per_pass):
            nodes = to_aggregate[start : start + nodes_per_pass]
            frontier.update(
                zip(
                    nodes,
                    rows.histograms(
                        _build_routing_tree(root, nodes), len(nodes), scale
                    ),
                )
            )
        frontier |= {
            larger: histogram - frontier[smaller]
            for larger, histogram, smaller in subtractions
        }
        frontier = {
            node: stats
            for node, stats in frontier.items()
            if _can_split(node, min_leaf_rows)
        }
    return _prune_tree(root)


def _variance(stats: np.ndarray) -> np.ndarray:
    count, total, sum_squares = stats
    return (sum_squares - total * total / count) / count


def _can_split(node: _Node, min_leaf_rows: int) -> bool:
    return (
        node.sums[0] >= 2 * min_leaf_rows
        and abs(_variance(node.sums)) >= np.finfo(float).eps
    )


def _split_node(node: _Node, cum_stats: np.ndarray, min_leaf_rows: int) -> None:
    """Apply the split with the largest positive variance reduction, if any; ties use the first."""
    n_rows = node.sums[0]
    features, bins = np.nonzero(
        np.minimum(cum_stats[0], n_rows - cum_stats[0]) >= min_leaf_rows
    )
    left = cum_stats[:, features, bins]
    right = cum_stats[:, features, -1] - left
    gains = _variance(node.sums) - left[0] / n_rows * _variance(left)
    gains -= right[0] / n_rows * _variance(right)
    if gains.max(initial=0) > 0:
        best = gains.argmax()
        node.feature, node.last_bin = int(features[best]), int(bins[best])
        node.gain = float(gains[best])
        node.children = _Node(left[:, best].copy()), _Node(right[:, best].copy())


def _prune_tree(node: _Node) -> _Node:
    """Prune splits whose gain was due only to rounding error."""
    node.children = tuple(map(_prune_tree, node.children))
    means = [child.mean for child in node.children if not child.children]
    return _Node(node.sums) if len(means) == 2 and means[0] == means[1] else node


def _build_routing_tree(root: _Node, target_nodes: Sequence[_Node]) -> Fork | int:
    """Build a tree routing rows to their index in `target_nodes`, or else `len(target_nodes)`."""
    node_indices = {node: i for i, node in enumerate(target_nodes)}

    def build_subtree(node: _Node) -> Fork | int:
        if not node.children:
            return node_indices.get(node, len(target_nodes))
        left, right = map(build_subtree, node.children)
        return left if left == right else Fork(node.feature, node.last_bin, left, right)

    return build_subtree(root)


def _to_mllib_model(
    spark: SparkSession,
    trees: Mapping[_Node, float],
    edges: Sequence[Sequence[float]],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Convert the weighted trees via MLlib's saved-model format, the only form it accepts."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": params,
                "defaultParamMap": {},
                **sizes,
            }
        )

    def iter_node_records(root: _Node) -> Iterator[tuple]:
        node_ids = {node: node_id for node_id, node in enumerate(root.walk())}
        for node, node_id in node_ids.items():
            child_ids = [node_ids[child] for child in node.children] or [-1, -1]
            threshold = [edges[node.feature][node.last_bin]] if node.children else []
            stats = (
                node.mean,
                float(_variance(node.sums)),
                node.sums.tolist(),
                int(node.sums[0]),
            )
            yield node_id, *stats, node.gain, *child_ids, (node.feature, threshold, -1)

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(trees)
    )
    trees_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(trees.values())
    ]
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(trees)
        for node in iter_node_records(root)
    ]
    with scratch_scope(spark):
        model_dir = create_scratch_dir(spark)
        create_df([(model_metadata,)], "value string").write.text(
            f"{model_dir}/metadata"
        )
        create_df(trees_metadata, "_1 int, _2 string, _3 double").write.parquet(
            f"{model_dir}/treesMetadata"
        )
        create_df(nodes, _NODE_SCHEMA).write.parquet(f"{model_dir}/data")
        return GBTRegressionModel.read().session(spark).load(model_dir)
