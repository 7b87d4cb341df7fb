"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that contains it. Items are
therefore partitioned by size, and for each partition documents are split into windows no longer
than its largest item. The sizes give a lower bound on the probability that a contained item shares
a MinHash value with some window, and each partition uses enough permutations to make false
negatives negligible. Every candidate pair is verified against the words of the full document.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from bidwright.llm.runtime import (
    MEGABYTE,
    unique_column_name,
    sanitized_text,
    with_text_columns,
)
from bidwright.llm.words import Words
from bidwright.schema import require_columns
from bidwright.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id bigint, n_shingles bigint, n_shared bigint, containment double>>"
_FILTER_MASK = (1 << 20) - 1
# Estimated index overhead per item, excluding its text.
_INDEX_BYTES_PER_ITEM = 1024


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    A document leaks an item if it contains at least a `threshold` fraction of the item's distinct
    word shingles. The probability of missing such a pair is below `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-9


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    index_bytes: int = 64 * MEGABYTE,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) in each document.

    Words are runs of letters and digits, and matching ignores case and punctuation. An item shorter
    than one shingle must appear in full. Documents and items that are null or have no words match
    nothing, and duplicate items count once. All document rows are preserved, and an existing
    `leaks` column is replaced.

    Documents are never shuffled. The benchmark's size is estimated and it is broadcast in chunks of
    about `index_bytes`, with one pass over the documents per chunk.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items = benchmark.select(F.col("item_id").cast("bigint"), sanitized_text())
    estimated_bytes = items.agg(
        F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)
    ).first()[0]
    n_chunks = math.ceil((estimated_bytes or 1) / index_bytes)
    docs = docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    matches_col = unique_column_name(docs, "found")
    for chunk_idx in range(n_chunks):
        chunk_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_idx
        )
        index = _ItemIndex(chunk_items.distinct().toArrow(), settings)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        docs = with_text_columns(
            materialize(docs) if chunk_idx else docs,
            lambda texts, broadcast_index=broadcast_index: [
                broadcast_index.value.search(texts)
            ],
            f"{matches_col} {_LEAKS_SCHEMA}",
        )
        docs = docs.withColumn(
            "leaks", F.sort_array(F.concat("leaks", matches_col))
        ).drop(matches_col)
    return docs


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair, with its containment metrics."""
    docs_with_leaks = with_leaks(docs.select("doc_id", "text"), benchmark, settings)
    return docs_with_leaks.select("doc_id", F.inline("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all input columns."""
    backup_col = unique_column_name(docs, "own_leaks")
    docs_with_leaks = with_leaks(
        docs.withColumnRenamed("leaks", backup_col), benchmark, settings
    )
    return (
        docs_with_leaks.filter(F.size("leaks") == 0).drop("leaks").toDF(*docs.columns)
    )


class _ItemIndex:
    def __init__(self, items: pa.Table, settings: ContainmentSettings):
        self._ids = items["item_id"].to_pylist()
        self._threshold = settings.threshold
        self._words = Words.of_letters(items["text"].combine_chunks())
        widths = np.minimum(np.diff(self._words.offsets), settings.shingle_words)
        self._partitions = {}
        for width in np.unique(widths[widths > 0]).tolist():
            hashes, offsets = self._words.shingle_hashes(width)
            size_buckets = defaultdict(dict)
            for item_idx in np.flatnonzero(widths == width):
                shingles = np.unique(
                    hashes[offsets[item_idx] : offsets[item_idx + 1]].astype(np.uint32)
                )
                size_buckets[(len(shingles) - 1).bit_length()][item_idx] = shingles
            self._partitions[width] = [
                _SizePartition(bucket, settings) for bucket in size_buckets.values()
            ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.of_letters(texts)
        leaks = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            hashes, offsets = words.shingle_hashes(width)
            candidates = defaultdict(list)
            for partition in partitions:
                for text_idx, item_idx in partition.collisions(
                    hashes.astype(np.uint32), offsets
                ):
                    candidates[text_idx].append(item_idx)
            for text_idx, item_indices in candidates.items():
                text_shingles = _build_shingle_set(words, text_idx, width)
                for item_idx in item_indices:
                    item_shingles = _build_shingle_set(self._words, item_idx, width)
                    n_shared = len(item_shingles & text_shingles)
                    if (
                        containment := n_shared / len(item_shingles)
                    ) >= self._threshold:
                        leaks[text_idx].append(
                            (
                                self._ids[item_idx],
                                len(item_shingles),
                                n_shared,
                                containment,
                            )
                        )
        return leaks


class _SizePartition:
    """MinHash signatures for items whose shingle counts are within a factor of two."""

    def __init__(
        self, shingles_by_item: dict[int, np.ndarray], settings: ContainmentSettings
    ):
        sizes = np.array([len(shingles) for shingles in shingles_by_item.values()])
        self._window = int(sizes.max())
        # To collide, an item's min-hash shingle must be in the document and be its window's minimum.
        min_collision_prob = (
            settings.threshold * sizes.min() / (sizes.min() + self._window)
        )
        n_permutations = math.ceil(
            math.log(settings.miss_probability) / math.log1p(-min_collision_prob)
        )
        self._factors = (
            splitmix64(np.arange(1, n_permutations + 1)).astype(np.uint32) | 1
        )
        shingles = np.concatenate(list(shingles_by_item.values()))
        starts = lengths_to_offsets(sizes)[:-1]
        minhashes = np.array(
            [np.minimum.reduceat(shingles * f, starts) for f in self._factors]
        )
        self._items = np.array(list(shingles_by_item), np.int32)[
            minhashes.argsort(axis=1)
        ]
        self._minima = np.sort(minhashes, axis=1)
        self._may_occur = np.zeros(_FILTER_MASK + 1, bool)
        self._may_occur[minhashes & _FILTER_MASK] = True

    def collisions(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (text index, item index) pairs that share a MinHash value in any window."""
        n_windows = -(-np.diff(offsets) // self._window)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        window_starts = (
            offsets[text_idx] + concat_ranges(0 * n_windows, n_windows) * self._window
        )
        positions = np.minimum(
            window_starts + np.arange(self._window)[:, None], offsets[text_idx + 1] - 1
        )
        windows = shingles[positions]
        permuted, pairs = np.empty_like(windows), []
        for factor, item_minhashes, item_indices in zip(
            self._factors, self._minima, self._items
        ):
            minhashes = np.multiply(windows, factor, permuted).min(axis=0)
            candidates = self._may_occur.take(minhashes & _FILTER_MASK).nonzero()[0]
            starts = item_minhashes.searchsorted(minhashes[candidates])
            counts = (
                item_minhashes.searchsorted(minhashes[candidates], "right") - starts
            )
            pairs.append(
                text_idx[candidates].repeat(counts) << 32
                | item_indices[concat_ranges(starts, counts)]
            )
        return [
            divmod(pair, 1 << 32) for pair in np.unique(np.concatenate(pairs)).tolist()
        ]


def _build_shingle_set(
    words: Words, text_idx: int, width: int
) -> set[tuple[bytes, ...]]:
    word_slice = slice(*words.offsets[text_idx : text_idx + 2])
    data = words.data.data
    bounds = zip(words.starts[word_slice].tolist(), words.ends[word_slice].tolist())
    word_bytes = [data[start:end].tobytes() for start, end in bounds]
    return set(zip(*(word_bytes[shift:] for shift in range(width))))
