"""Exact substring deduplication using suffix arrays.

A window is `length` consecutive bytes of one text. A single suffix array over the corpus would not
fit in memory, so windows are first partitioned such that identical ones are co-located:

1. Each window selects an anchor (a minimizer), a substring determined only by the window's content.
   Adjacent windows usually select the same anchor, and together they form a segment.
2. A segment with a unique anchor cannot repeat, so only the other segments' bytes are shuffled.
3. An anchor shared by many distinct segments is extended until its group is small. Exact duplicates
   of a segment are resolved immediately and count as one. Only groups too large for one task are
   split before the shuffle; the rest are shuffled whole and split within the receiving task.
4. A suffix array over each group makes identical windows adjacent; all but the first are removed.

Hashes are used only for partitioning. Bytes are always compared before anything is removed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.llm import arrays
from bidwright.llm.runtime import (
    MEGABYTE,
    Columns,
    select_texts_by_id,
    map_batches,
    materialize_for_join,
    workspace,
)
from bidwright.llm.suffix_array import build_suffix_arrays
from bidwright.session import get_shuffle_partitions
from bidwright.sources.scratch import materialize

# Maximum candidate anchor positions per window, and the factor by which each refinement cuts them.
_MAX_CHOICES, _NARROWING = 64, 8
# Maximum distinct segments sharing an anchor, per task and per suffix array respectively.
_MAX_SEGMENTS_PER_KEY = 4096
_MAX_SEGMENTS_PER_GROUP = 16
_WINDOWS_AT_ONCE = 1 << 15
_SUFFIXES_AT_ONCE = 1 << 19
_SLICE_BYTES = 8 * MEGABYTE
_REFINE_BATCH_SIZE = MEGABYTE // _NARROWING

_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap, never span documents, and are matched against the original input.

    The result has one row per document: `doc_id`, `n_bytes`, `removed` (the maximal removed spans,
    as `start` and exclusive `end` in UTF-8 bytes) and `kept`. `kept` is binary because a removal may
    split a multi-byte character. Null texts are treated as empty. Rows with a null id are dropped,
    duplicate ids are resolved by keeping the greatest text, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = select_texts_by_id(docs)
    with workspace(docs.sparkSession) as materialize_result:
        spans = materialize_result(
            _find_repeated_spans(texts, length)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    return map_batches(
        texts.join(spans, "doc_id", "left"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start long, end long>>, kept binary",
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return byte ranges, possibly overlapping, whose union is exactly the repeated windows."""
    choices = min(_MAX_CHOICES, 1 << max(1, 2 * length // 3).bit_length() - 1)
    # Keys depend on batch contents, so sort to ensure that a retried task sees the same batches.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_find_anchors, length=length, choices=choices),
        "doc_id bigint, segment bigint, key bigint, is_shared boolean",
    )
    is_shared = F.col("is_shared") | (F.count("*").over(Window.partitionBy("key")) > 1)
    candidates = (
        anchors.withColumn("is_shared", is_shared).where("is_shared").groupBy("doc_id")
    )
    candidates = materialize(
        candidates.agg(F.sort_array(F.collect_list("segment")).alias("segments"))
    )
    segments = materialize(
        map_batches(
            texts.join(candidates, "doc_id"),
            partial(_extract_segments, length=length),
            f"{_SPAN_SCHEMA}, anchor int, content binary",
        )
    )
    keyed_segments = _split_skewed_groups(
        segments.where("content is not null"), length, choices
    )
    dedup_window = Window.partitionBy("key", "content").orderBy("doc_id", "start")
    sorted_segments = (
        keyed_segments.repartition(get_shuffle_partitions(texts.sparkSession), "key")
        .withColumn("is_copy", F.row_number().over(dedup_window) > 1)
        .sortWithinPartitions("key")
    )
    spans = map_batches(
        sorted_segments, partial(_search_groups, length=length), _SPAN_SCHEMA
    )
    return spans.unionByName(segments.where("content is null").select(*spans.columns))


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, choices: int
) -> Iterator[Columns]:
    """Yield one row per segment, packing its start, window count and anchor offset into a bigint.

    Within a batch, only an anchor's first occurrence keeps its key, to match other batches. The rest
    are already known to be shared, so their keys are salted to keep frequent anchors from becoming
    hot keys.
    """
    anchor_length = length - choices + 1
    for batch in arrays.split_batches_by_bytes(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.byte_view(batch["text"])
        if len(data) < length:
            continue
        column_chunks = zip(*_split_by_anchor(data, offsets, length, choices))
        starts, n_windows, anchors = map(np.concatenate, column_chunks)
        keys = arrays.hash_spans(
            data, anchors, np.full(len(anchors), anchor_length)
        ).view(np.int64)
        is_shared = pd.Index(keys).duplicated(keep=False)
        keys += pd.Index(keys).duplicated() * starts
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        segments = (
            (starts - offsets[doc_indices]) << 16 | n_windows << 8 | anchors - starts
        )
        yield batch["doc_id"].take(doc_indices), segments, keys, is_shared


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Segment windows by anchor, the lowest-hashing of each window's first `choices` positions."""
    uint64_view = arrays.sliding_uint64(data)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    crosses_doc_end = np.zeros(len(data), bool)
    crosses_doc_end[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )
    for start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        end = min(start + _WINDOWS_AT_ONCE, len(data) - length + 1)
        hashes = arrays.mask_leading_bytes(
            uint64_view[start : end + choices - 1], length - choices + 1
        )
        hashes *= 0x9E3779B97F4A7C15
        hashes &= 0xFFFFFFFF00000000
        hashes |= np.arange(start, end + choices - 1, dtype=np.uint64)
        for level in range(choices.bit_length() - 1):
            hashes = np.minimum(hashes[: -(1 << level)], hashes[1 << level :])
        anchors = (hashes & 0xFFFFFFFF).view(np.int64)
        anchors[crosses_doc_end[start:end]] = -1
        run_offsets = arrays.find_run_offsets(anchors)
        is_valid = anchors[run_offsets[:-1]] >= 0
        yield start + run_offsets[:-1][is_valid], np.diff(run_offsets)[
            is_valid
        ], anchors[run_offsets[:-1]][is_valid]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Yield candidate segments with their bytes. Later duplicates become spans with null content."""
    for batch in arrays.split_batches_by_bytes(batches, "text", 4 * _SLICE_BYTES):
        batch = batch.sort_by("doc_id")
        data, offsets = arrays.byte_view(batch["text"])
        all_segments = batch["segments"].flatten().to_numpy()
        all_doc_indices = np.repeat(
            np.arange(len(batch)), batch["segments"].value_lengths()
        )
        all_sizes = (all_segments >> 8 & 0xFF) + length - 1
        for chunk in arrays.iter_bounded_slices(
            arrays.lengths_to_offsets(all_sizes), _SLICE_BYTES // 2
        ):
            segments = all_segments[chunk]
            doc_indices = all_doc_indices[chunk]
            sizes = all_sizes[chunk]
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            starts = segments >> 16
            content = data[arrays.concat_ranges(offsets[doc_indices] + starts, sizes)]
            encoded = arrays.binary_array(
                content, arrays.lengths_to_offsets(sizes)
            ).dictionary_encode()
            is_duplicate = pd.Index(encoded.indices.to_numpy()).duplicated()
            spans = np.stack([doc_ids, starts, starts + sizes])
            yield *spans[:, ~is_duplicate], segments[
                ~is_duplicate
            ] & 0xFF, encoded.dictionary
            duplicate_spans = _merge_spans(*spans[:, is_duplicate])
            yield *duplicate_spans, pa.nulls(len(duplicate_spans[0])), pa.nulls(
                len(duplicate_spans[0])
            )


def _split_skewed_groups(segments: DataFrame, length: int, choices: int) -> DataFrame:
    """Key segments by anchor, extending the anchors of hot keys until each group fits in one task.

    In the limit, an anchor covers its whole window, so all segments that share it are duplicates.
    """
    finalized_dfs = []
    while True:
        anchor = F.substring(
            "content", F.col("anchor") + 1, F.lit(length - choices + 1)
        )
        segments = segments.withColumns(
            {"key": F.xxhash64(anchor), "choices": F.lit(choices)}
        )
        hot_keys, n_hot_keys = _find_hot_keys(segments) if choices > 1 else (None, 0)
        if not n_hot_keys:
            return reduce(DataFrame.unionByName, finalized_dfs, segments).drop("end")
        finalized_dfs.append(segments.join(hot_keys, "key", "left_anti"))
        choices = max(1, choices // _NARROWING)
        segments = materialize(
            _refine_segment_keys(
                segments.join(hot_keys, "key", "left_semi"), length, choices
            )
        )


def _find_hot_keys(segments: DataFrame) -> tuple[DataFrame, int]:
    group_sizes = segments.groupBy("key").agg(
        F.count_distinct(F.xxhash64("content")).alias("size")
    )
    return materialize_for_join(
        group_sizes.where(F.col("size") > _MAX_SEGMENTS_PER_KEY).select("key")
    )


def _refine_segment_keys(segments: DataFrame, length: int, choices: int) -> DataFrame:
    """Split segments by the anchor's offset within each window, in buckets of width `choices`.

    The offset depends only on the window's content. The bytes common to all windows in a bucket
    become their new anchor. Each window belongs to exactly one subsegment, and none is empty.
    """
    last_window = F.octet_length("content") - length
    max_anchor = F.least(F.col("anchor"), last_window + choices - 1)
    new_anchors = F.sequence(F.col("anchor") % choices, max_anchor, F.lit(choices))
    first_start = F.greatest(F.lit(0), F.col("anchor") - choices + 1)
    last_start = F.least(last_window, F.col("anchor"))
    return segments.select(
        "doc_id", "start", "content", F.explode(new_anchors).alias("anchor")
    ).select(
        "doc_id",
        (F.col("start") + first_start).alias("start"),
        (F.col("start") + last_start + length).alias("end"),
        (F.col("anchor") - first_start).alias("anchor"),
        F.substring(
            "content", first_start + 1, last_start - first_start + length
        ).alias("content"),
    )


def _search_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    pending = None
    for batch in batches:
        yield _segments_to_spans(batch.filter(batch["is_copy"]))
        distinct = batch.filter(pc.invert(batch["is_copy"])).drop_columns("is_copy")
        *complete_batches, pending = list(
            arrays.align_batches_to_groups([pending or [], distinct], "key")
        ) or [None]
        for segments in complete_batches:
            yield from _search_complete_groups(segments, length)
    if pending:
        yield from _search_complete_groups(pending, length)


def _search_complete_groups(segments: pa.RecordBatch, length: int) -> Iterator[Columns]:
    stack, small_groups = [segments], []
    while stack:
        segments = stack.pop()
        group_sizes = np.diff(arrays.find_run_offsets(segments["key"].to_numpy()))
        group_sizes = np.repeat(group_sizes, group_sizes)
        is_oversized = (group_sizes > _MAX_SEGMENTS_PER_GROUP) & (
            segments["choices"].to_numpy() > 1
        )
        small_groups.append(segments.filter(~is_oversized & (group_sizes > 1)))
        if not (oversized := segments.filter(is_oversized)):
            continue
        row_offsets = arrays.find_run_offsets(oversized["key"].to_numpy())
        byte_offsets = arrays.byte_view(oversized["content"])[1][row_offsets]
        for chunk in arrays.iter_bounded_slices(byte_offsets, _REFINE_BATCH_SIZE):
            subsegments = _refine_batch_keys(
                oversized[row_offsets[chunk.start] : row_offsets[chunk.stop]], length
            )
            content_ids = subsegments["content"].dictionary_encode().indices.to_numpy()
            is_duplicate = pd.Index(content_ids).duplicated()
            yield _merge_spans(
                *map(np.asarray, _segments_to_spans(subsegments.filter(is_duplicate)))
            )
            stack.append(subsegments.filter(~is_duplicate).sort_by("key"))
    if segments := pa.concat_batches(small_groups):
        yield from _search_small_groups(segments, length)


def _refine_batch_keys(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """In-task version of `_refine_segment_keys`. Return rekeyed subsegments in corpus order."""
    data, offsets = arrays.byte_view(segments["content"])
    choices = np.maximum(1, segments["choices"].to_numpy() // _NARROWING)
    anchors = segments["anchor"].to_numpy()
    last_window = np.diff(offsets) - length
    min_anchor = anchors % choices
    n_subsegments = (
        np.minimum(anchors, last_window + choices - 1) - min_anchor
    ) // choices + 1
    parent_indices = np.repeat(np.arange(len(segments)), n_subsegments)
    choices = choices[parent_indices].astype(np.int64)
    new_anchors = min_anchor[parent_indices] + choices * arrays.concat_ranges(
        np.zeros_like(n_subsegments), n_subsegments
    )
    first_start = np.maximum(0, new_anchors - choices + 1)
    sizes = np.minimum(last_window[parent_indices], new_anchors) - first_start + length
    content = data[arrays.concat_ranges(offsets[parent_indices] + first_start, sizes)]
    keys = arrays.hash_spans(
        data, offsets[parent_indices] + new_anchors, length - choices + 1
    )
    columns = {
        "doc_id": segments["doc_id"].take(parent_indices),
        "start": segments["start"].to_numpy()[parent_indices] + first_start,
        "anchor": new_anchors - first_start,
        "content": arrays.binary_array(content, arrays.lengths_to_offsets(sizes)),
        "key": keys.view(np.int64),
        "choices": choices,
    }
    batch = pa.record_batch(columns).select(segments.schema.names).cast(segments.schema)
    return batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _segments_to_spans(segments: pa.RecordBatch) -> Columns:
    ends = pc.add(segments["start"], pc.binary_length(segments["content"]))
    return segments["doc_id"], segments["start"], ends


def _search_small_groups(segments: pa.RecordBatch, length: int) -> Iterator[Columns]:
    row_offsets = arrays.find_run_offsets(segments["key"].to_numpy())
    n_segments = np.diff(row_offsets)
    n_bytes = np.diff(arrays.byte_view(segments["content"])[1][row_offsets])
    # Batch groups of similar size together, since the longest one dominates each suffix sort step.
    segments = (
        segments.append_column("n_bytes", pa.array(np.repeat(n_bytes, n_segments)))
        .filter(np.repeat(n_segments > 1, n_segments))
        .sort_by(
            [(name, "ascending") for name in ("n_bytes", "key", "doc_id", "start")]
        )
    )
    row_offsets = arrays.find_run_offsets(segments["key"].to_numpy())
    byte_offsets = arrays.byte_view(segments["content"])[1][row_offsets]
    for chunk in arrays.iter_bounded_slices(byte_offsets, _SUFFIXES_AT_ONCE):
        yield _find_duplicate_windows(
            segments[row_offsets[chunk.start] : row_offsets[chunk.stop]], length
        )


def _find_duplicate_windows(segments: pa.RecordBatch, length: int) -> Columns:
    """Return spans covering every occurrence of a window except the first.

    Each group's segments must be in corpus order, so that the lowest offset is the first occurrence.
    """
    data, offsets = arrays.byte_view(segments["content"])
    byte_to_segment = arrays.offsets_to_parent_indices(offsets)
    suffixes = build_suffix_arrays(
        data, offsets[arrays.find_run_offsets(segments["key"].to_numpy())]
    )
    windows = suffixes[suffixes + length <= offsets[byte_to_segment[suffixes] + 1]]

    uint64_view = arrays.sliding_uint64(data)
    match_indices = np.arange(1, len(windows))
    for n_compared in range(0, length, 8):
        difference = (
            uint64_view[windows[match_indices] + n_compared]
            ^ uint64_view[windows[match_indices - 1] + n_compared]
        )
        match_indices = match_indices[
            arrays.mask_leading_bytes(difference, length - n_compared) == 0
        ]
    run_offsets = np.delete(np.arange(len(windows) + 1), match_indices)
    first_occurrences = np.minimum.reduceat(windows, run_offsets[:-1]).repeat(
        np.diff(run_offsets)
    )

    duplicates = np.sort(windows[windows != first_occurrences])
    segment_indices = byte_to_segment[duplicates]
    starts = (
        segments["start"].to_numpy()[segment_indices]
        + duplicates
        - offsets[segment_indices]
    )
    segment_indices, starts, ends = _merge_spans(
        segment_indices, starts, starts + length
    )
    return segments["doc_id"].take(segment_indices), starts, ends


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge adjacent or overlapping spans per group. Input must be sorted by group, then start."""
    group_bases = (
        arrays.offsets_to_parent_indices(arrays.find_run_offsets(group_ids)) << 32
    )
    running_max_end = np.maximum.accumulate(group_bases + ends)
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (group_bases + starts)[1:] > running_max_end[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return (
        group_ids[boundaries[:-1]],
        starts[boundaries[:-1]],
        (running_max_end - group_bases)[boundaries[1:] - 1],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in arrays.split_batches_by_bytes(batches, "text", MEGABYTE):
        data, offsets = arrays.byte_view(batch["text"])
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts, ends = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        order = np.lexsort((starts, doc_indices))
        doc_indices, starts, ends = _merge_spans(
            doc_indices[order], starts[order], ends[order]
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

        boundaries = np.column_stack(
            [offsets[doc_indices] + starts, offsets[doc_indices] + ends]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield (
            batch["doc_id"],
            np.diff(offsets),
            arrays.list_array(removed_spans, span_offsets),
            arrays.binary_array(kept_bytes, kept_offsets),
        )
