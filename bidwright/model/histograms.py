"""Binned training data stored in blocks, and distributed histogram aggregation over them.

Each row takes about one byte per feature and is stored once. Running predictions are stored
separately because they are the only thing a new tree changes. Rows stay on the executors: only
histograms, whose size is independent of the row count, are collected to the driver.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.model.batches import Unpacker, from_arrays
from bidwright.model.blocks import Block, MappedBlock, pack
from bidwright.model.bundles import Bundles
from bidwright.session import batches_by_row_count
from bidwright.sources import files
from bidwright.sources.package import ship_package
from bidwright.sources.scratch import checkpoint, new_shared_path, get_shared_dir

_MIN_EDGE_SAMPLE_SIZE = 10_000
# Each tree extends the RDD lineage, so checkpoint periodically to truncate it.
_TREES_PER_CHECKPOINT = 16
# Above this many tasks, histograms are partially aggregated on the executors first.
_MAX_COLLECTED_HISTOGRAMS = 32
# Compact rows are summed in a different order than in MLlib, and give no speedup below this size.
_MIN_ROWS_TO_COMPACT = 200_000
# Limit the codes per bundle so that its histograms fit in the CPU cache.
_MAX_BUNDLE_CODES = 2048

# Samples the feature arrays, given a fraction and a seed.
Sampler = Callable[[float, int], DataFrame]


class Fork(NamedTuple):
    """An executor-side split node. Bins or values <= `limit` go left; leaves are int indices."""

    feature: int
    limit: float
    left: "Fork | int"
    right: "Fork | int"


def sample_by_position(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees, based only on position within each partition."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def compute_bin_edges(
    features_df: DataFrame,
    n_rows: int,
    max_bins: int,
    seed: int,
    sampler: Sampler | None = None,
) -> dict[int, list[float]]:
    """Compute approximately equal-frequency bin edges for each feature in an array column.

    The edges match those of MLlib's trees and use the same sample of `max_bins` squared rows,
    unless a custom `sampler` is given. Features that are always 0 are omitted.
    """
    ship_package(features_df.sparkSession)
    fraction = min(max(max_bins**2, _MIN_EDGE_SAMPLE_SIZE) / n_rows, 1.0)
    if fraction < 1:
        features_df = (
            sampler(fraction, seed)
            if sampler
            else sample_by_position(features_df, fraction, seed)
        )

    def compute_feature_edges(sample):
        edges = _edges(
            sample["value"].to_numpy(), fraction * n_rows, min(max_bins, n_rows)
        )
        edges_array = pa.array([edges], pa.list_(pa.float64()))
        return pa.table({"feature": sample["feature"][:1], "edges": edges_array})

    values = F.posexplode(features_df[0]).alias("feature", "value")
    by_feature = (
        features_df.select(values).filter(F.col("value") != 0).groupBy("feature")
    )
    return dict(
        by_feature.applyInArrow(
            compute_feature_edges, "feature int, edges array<double>"
        ).collect()
    )


def _edges(nonzero: np.ndarray, sample_size: float, n_bins: int) -> list[float]:
    values, counts = np.unique(nonzero, return_counts=True)
    if (n_zeros := sample_size - len(nonzero)) > 0.5:
        zero_idx = values.searchsorted(0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    edges, cum_counts = [], counts.cumsum().tolist()
    target = stride = sample_size / n_bins
    for midpoint, prev_count, next_count in zip(midpoints, cum_counts, cum_counts[1:]):
        if abs(prev_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return edges


def is_large_dataset(n_rows: int) -> bool:
    """Return whether `BinnedRows` compacts this many rows, reading them once and in any order."""
    return n_rows >= _MIN_ROWS_TO_COMPACT


class BinnedRows:
    """Binned features and labels, with each row's running ensemble prediction.

    Every tree level scans all rows, so large datasets use a compact layout: features with few bins
    are bundled, and only the difference between label and prediction is needed and stored.
    """

    def __init__(
        self,
        examples: DataFrame,
        n_rows: int,
        edges: Sequence[Sequence[float]],
        unpack: Unpacker = from_arrays,
    ):
        self._spark = spark = examples.sparkSession
        get_shared_dir(spark)
        ship_package(spark)
        compact = is_large_dataset(n_rows)
        self.n_bins = [len(feature_edges) + 1 for feature_edges in edges]
        self._bundles = Bundles.of(self.n_bins, _MAX_BUNDLE_CODES if compact else 0)
        self._folder = new_shared_path(spark, "blocks")
        mounted_dir = files.make_if_mounted(spark, self._folder) if compact else None
        to_blocks = partial(
            pack, edges=edges, bundles=self._bundles, folder=mounted_dir, unpack=unpack
        )
        # Each task returns a set of histograms per tree level, so one task per core is enough.
        n_tasks = spark.sparkContext.defaultParallelism
        examples = examples if compact else examples.coalesce(n_tasks)
        blocks = examples.mapInArrow(to_blocks, "block binary, n_rows bigint")
        with batches_by_row_count(spark):
            if mounted_dir:
                blocks = _balance_block_files(blocks, n_tasks)
            else:
                # Blocks reloaded after a lost partition must stay aligned with their predictions.
                blocks = (
                    checkpoint(blocks.repartition(n_tasks)) if compact else blocks
                ).rdd
        packed_rdd = _persist_blocks(blocks.map(lambda row: pickle.loads(row.block)))
        self._blocks, self._outdated = packed_rdd, []
        self._checkpoints: list[str] = []
        self._n_trees = 0
        self._all_counts: np.ndarray | None = None
        if compact:
            self._blocks = _persist_blocks(
                packed_rdd.map(lambda block: block.without_labels())
            )
            self._predictions = _persist_blocks(
                packed_rdd.map(lambda block: -block.labels)
            )
            self._outdated.append(packed_rdd)
        else:
            self._predictions = _persist_blocks(
                packed_rdd.map(lambda block: np.zeros_like(block.labels))
            )

    def histograms(self, route: Fork | int, n_leaves: int, scale: float) -> np.ndarray:
        """Compute count, sum and sum of squares of `scale` times the residuals, per leaf and bin.

        The bins of all features are concatenated. Rows routed to leaf `n_leaves` are excluded.
        """
        # Root counts are the same for every tree, so they can be cached.
        is_root = (route, n_leaves) == (0, 1)
        has_cached_counts = is_root and self._all_counts is not None
        aggregate = partial(
            _compute_histograms,
            self._bundles,
            route,
            n_leaves,
            scale,
            not has_cached_counts,
        )
        depth = 1 if self._blocks.getNumPartitions() <= _MAX_COLLECTED_HISTOGRAMS else 2
        stats = (
            self._blocks.zip(self._predictions)
            .mapPartitions(aggregate)
            .treeReduce(np.add, depth)
        )
        if has_cached_counts:
            stats[:, 0] = self._all_counts
        elif is_root:
            self._all_counts = stats[:, 0].copy()
        if self._outdated:
            if checkpoint_path := self._predictions.getCheckpointFile():
                self._checkpoints.append(checkpoint_path)
            self._release(n_checkpoints_kept=1)
        return stats

    def add_tree(self, route: Fork | int, steps: np.ndarray) -> None:
        """Increment each row's prediction by its leaf's value in `steps`."""
        update = partial(_update_predictions, self._bundles, route, steps)
        self._outdated.append(self._predictions)
        self._predictions = _persist_blocks(
            self._blocks.zip(self._predictions).mapPartitions(update)
        )
        self._n_trees += 1
        if self._n_trees % _TREES_PER_CHECKPOINT == 0:
            self._predictions.checkpoint()

    def close(self) -> None:
        """Unpersist the cached RDDs and delete their block and checkpoint files."""
        self._outdated += [self._blocks, self._predictions]
        self._checkpoints.append(self._folder)
        self._release(n_checkpoints_kept=0)

    def _release(self, n_checkpoints_kept: int) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()
        while len(self._checkpoints) > n_checkpoints_kept:
            file_system, path = files.resolve_path(
                self._spark, self._checkpoints.pop(0)
            )
            file_system.delete(path, True)


def _balance_block_files(manifest_df: DataFrame, n_tasks: int) -> RDD:
    """Assign block files to `n_tasks` partitions with roughly equal row counts."""
    partitions = [[] for _ in range(n_tasks)]
    row_counts = np.zeros(n_tasks)
    for entry in sorted(manifest_df.collect(), key=lambda entry: -entry.n_rows):
        smallest_idx = row_counts.argmin()
        partitions[smallest_idx].append(entry)
        row_counts[smallest_idx] += entry.n_rows
    return manifest_df.sparkSession.sparkContext.parallelize(
        partitions, n_tasks
    ).flatMap(iter)


def _persist_blocks(blocks: RDD) -> RDD:
    # `zip` copies both RDDs on every pass unless they use an unbatched serializer.
    # A serialised storage level would require decompressing the blocks on every pass.
    return blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection that runs after every Python task.

    A fit runs thousands of short tasks, and scanning those objects adds latency to each one.
    """
    gc.collect()
    gc.freeze()


def _assign_leaves(
    bundles: Bundles, codes: Sequence[np.ndarray], route: Fork | int, highest: int
) -> np.ndarray:
    """Return each row's leaf index. Comparing whole columns is faster than selecting rows."""
    get_bins = cache(partial(bundles.decode, codes))
    leaves = traverse_tree(route, get_bins, np.min_scalar_type(highest).type)
    return np.broadcast_to(leaves, len(codes[0]))


def traverse_tree(
    node: Fork | int, get_values: Callable[[int], np.ndarray], dtype: type
) -> np.ndarray:
    """Return each row's leaf index as `dtype`, or a scalar if `node` is itself a leaf."""
    if not isinstance(node, Fork):
        return dtype(node)
    left = traverse_tree(node.left, get_values, dtype)
    right = traverse_tree(node.right, get_values, dtype)
    return left ^ (
        (left ^ right) * (get_values(node.feature) > node.limit).view(np.uint8)
    )


def _update_predictions(
    bundles: Bundles,
    route: Fork | int,
    steps: np.ndarray,
    blocks: Iterable[tuple[Block | MappedBlock, np.ndarray]],
) -> Iterator[np.ndarray]:
    _freeze_worker_gc()
    for block, predictions in blocks:
        yield predictions + steps.take(
            _assign_leaves(bundles, block.codes, route, len(steps))
        )


def _compute_histograms(
    bundles: Bundles,
    route: Fork | int,
    n_leaves: int,
    scale: float,
    with_counts: bool,
    blocks: Iterable[tuple[Block | MappedBlock, np.ndarray]],
) -> Iterator[np.ndarray]:
    _freeze_worker_gc()
    widths = bundles.widths
    counts = [np.zeros(n_leaves * width) for width in widths]
    # Pack sum and sum of squares into a complex number to accumulate both in a single pass.
    moments = [np.zeros(n_leaves * width, complex) for width in widths]
    index_dtype = np.min_scalar_type(n_leaves * max(widths))
    for block, predictions in blocks:
        codes, residuals = block.codes, block.labels - predictions
        leaves = _assign_leaves(bundles, codes, route, n_leaves)
        if isinstance(route, Fork):
            row_indices = np.flatnonzero(leaves < n_leaves)
            leaves, residuals, *codes = (
                array.take(row_indices) for array in (leaves, residuals, *codes)
            )
        leaves, targets = leaves.astype(index_dtype), scale * residuals
        terms = np.column_stack([targets, targets * targets]).view(complex).ravel()
        for bundle, width in enumerate(widths):
            flat_indices = (
                leaves * width + codes[bundle] if n_leaves > 1 else codes[bundle]
            )
            flat_indices = flat_indices.astype(np.intp)
            np.add.at(moments[bundle], flat_indices, terms)
            if with_counts:
                np.add.at(counts[bundle], flat_indices, 1.0)
    counts = bundles.by_feature(counts)
    moments = bundles.by_feature(moments)
    yield np.stack([counts, moments.real, moments.imag], axis=1)
