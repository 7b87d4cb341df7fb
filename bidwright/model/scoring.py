"""Vectorised scoring of Arrow batches, avoiding MLlib's per-row vectors and tree traversal."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.model.batches import Unpacker
from bidwright.model.histograms import Fork, traverse_tree

# MLlib's debug string lists a tree's nodes in pre-order, with values at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# Spark converts these to Arrow faster as separate columns than as a struct.
_INPUT_FIELDS = ["categories", "numbers", "fold"]


def batch_prediction(
    model: GBTRegressionModel, raw_features: Column, unpack: Unpacker
) -> Column:
    """Return `model`'s predictions for the features that `unpack` builds from `Encoder.uncoded`."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        leaf_values: list[float] = []
        root = _parse_subtree(
            iter(_NODE_PATTERN.findall(tree.toDebugString)), leaf_values
        )
        trees.append((root, weight * np.array(leaf_values)))

    @F.arrow_udf("double")
    def predict(categories: pa.Array, numbers: pa.Array, fold: pa.Array) -> pa.Array:
        batch = pa.StructArray.from_arrays([categories, numbers, fold], _INPUT_FIELDS)
        columns = unpack(batch)
        predictions = np.zeros(len(batch))
        for root, weighted_values in trees:
            leaves = traverse_tree(
                root, columns.__getitem__, np.min_scalar_type(len(weighted_values)).type
            )
            predictions += weighted_values.take(leaves)
        return pa.array(predictions)

    return predict(*[raw_features[name] for name in _INPUT_FIELDS])


def _parse_subtree(
    nodes: Iterator[tuple[str, str, str]], leaf_values: list[float]
) -> Fork | int:
    """Parse the next subtree. Each leaf is the index of its value, appended to `leaf_values`."""
    feature, threshold, prediction = next(nodes)
    if prediction:
        leaf_values.append(float(prediction))
        return len(leaf_values) - 1
    return Fork(
        int(feature),
        float(threshold),
        _parse_subtree(nodes, leaf_values),
        _parse_subtree(nodes, leaf_values),
    )
