"""Detect near-duplicate documents with an inverted-index join on MinHash signatures.

Each document is added to one posting list per (coordinate, value) pair in its signature. Two
documents with enough collisions must share a list in their prefixes (their shortest lists). Most
documents share none and are filtered out; the rest are candidates.

Candidate pairs are never materialized. Instead, candidates are packed into blocks of bounded size,
and each task counts collisions and verifies matches within one or two blocks, in two passes:

1. Documents in each block are compared with each other and with the block's hub, the most central
   document on their posting lists. This connects clusters of any size in linear time.
2. A posting list is unresolved (`is_open`) if it still spans multiple components and blocks. Each
   block with an outlier (`is_stray`), a document outside the component of the list's hub, is
   compared with every block on that list.

After both passes, any two documents that share a prefix list are connected or have been compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm import arrays, runtime
from bidwright.llm.components import connected_components
from bidwright.llm.minhash import SimilaritySettings
from bidwright.llm.runtime import MEGABYTE, Columns
from bidwright.llm.words import Words
from bidwright.session import get_shuffle_partitions
from bidwright.sources.scratch import materialize, materialize_with_metrics

_BLOCK_BYTES = 2 * MEGABYTE


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = 256,
) -> DataFrame:
    """Group near-duplicates into connected components, verifying matches on the full shingle sets.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size forms a single shingle; a null text or one without words matches nothing.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    component) and `kept` (whether `doc_id` equals `component_id`). Rows with a null id are dropped,
    duplicate ids resolve to the maximum text value, and other input columns are ignored.
    `block_size`, the approximate maximum number of documents per block, affects only performance.
    """
    return _find_duplicate_components(
        runtime.select_texts_by_id(docs), similarity, block_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = 256,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Duplicate ids resolve to one row with the maximum text value. All rows with a null id are kept.
    """
    unique_docs = runtime.deduplicate_by_id(docs, "doc_id", "text")
    texts = unique_docs.select(F.col("doc_id").cast("bigint"), runtime.sanitized_text())
    duplicate_ids = (
        _find_duplicate_components(texts, similarity, block_size)
        .filter("not kept")
        .select("doc_id")
    )
    duplicate_ids, _ = runtime.materialize_for_join(duplicate_ids)
    deduplicated = unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return deduplicated.union(docs.filter("doc_id is null"))


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilaritySettings, block_size: int
) -> DataFrame:
    with runtime.workspace(texts.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, similarity))
        exact_duplicates = _find_exact_duplicates(sketches)
        postings = _build_prefix_postings(
            sketches, exact_duplicates, similarity.min_collisions
        )
        parents = _link_similar_documents(texts, postings, similarity, block_size)
        component_id = F.coalesce("parent", "node")
        return persist_result(
            sketches.join(exact_duplicates, "doc_id", "left")
            .withColumn("node", F.coalesce("node", "doc_id"))
            .join(parents, "node", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.split_batches_by_bytes(batches, "text", MEGABYTE // 2):
            sizes, signatures = similarity.sketch(Words.between_spaces(batch["text"]))
            offsets = arrays.lengths_to_offsets(sizes > 0) * similarity.n_coordinates
            signatures = arrays.list_array(signatures.ravel(), offsets)
            yield batch["doc_id"], batch["digest"], sizes, signatures

    return runtime.map_batches(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        sketch_batches,
        "doc_id bigint, digest binary, n_shingles bigint, signature array<bigint>",
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its canonical `node`, the smallest id with the same text."""
    canonical = sketches.filter("n_shingles > 0").groupBy("digest")
    canonical = canonical.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    ).filter("n > 1")
    duplicates = sketches.join(materialize(canonical), "digest").filter(
        "doc_id != node"
    )
    return materialize(duplicates.select("doc_id", "node"))


def _build_prefix_postings(
    sketches: DataFrame, exact_duplicates: DataFrame, min_collisions: int
) -> DataFrame:
    """Return the shared posting lists in each distinct text's prefix, with its centrality score."""
    postings = sketches.select("doc_id", F.explode("signature").alias("list"))
    shared_lists = postings.groupBy("list").count().filter("count > 1")
    prefix = F.slice("lists", 1, F.size("lists") - min_collisions + 1)
    prefixes = (
        postings.join(materialize(shared_lists), "list")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("count", "list")).alias("lists"))
        .filter(F.size("lists") >= min_collisions)
        .join(exact_duplicates, "doc_id", "left_anti")
        .withColumn("lists", F.sort_array("lists"))
        .select("doc_id", prefix.alias("prefix"))
    )
    collisions = F.aggregate(
        "prefix.count", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    prefixes = prefixes.select(
        "doc_id",
        F.struct(collisions.alias("collisions"), "doc_id").alias("centrality"),
        F.col("prefix.list").alias("lists"),
    )
    return materialize(prefixes).select(
        "doc_id", "centrality", F.explode("lists").alias("list")
    )


def _link_similar_documents(
    texts: DataFrame,
    postings: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Return the component id (`parent`) of each matched document (`node`)."""
    hubs = postings.groupBy("list").agg(
        F.max("centrality").alias("hub"), F.count("*").alias("n")
    )
    hubs = postings.join(materialize(hubs.filter("n > 1")), "list").groupBy("doc_id")
    hubs, _ = runtime.materialize_for_join(
        hubs.agg(F.max("hub")["doc_id"].alias("hub"))
    )
    load = F.greatest(F.octet_length("text") / _BLOCK_BYTES, F.lit(1 / block_size))
    candidates = materialize(texts.join(hubs, "doc_id").withColumn("load", load))
    blocks = materialize(_assign_blocks(candidates.drop("text"), "hub"))
    task_docs = blocks.select(
        "block", F.explode(F.array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    task_docs = task_docs.toDF("task", "doc_id").withColumn(
        "component", F.col("doc_id")
    )
    parents = connected_components(
        _verify_candidates(task_docs, candidates, similarity, block_size)
    )

    doc_components = blocks.join(
        parents, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id", "load", "block", F.coalesce("parent", "doc_id").alias("component")
    )
    postings = postings.join(doc_components, "doc_id")
    unresolved_lists, metrics = materialize_with_metrics(
        postings.groupBy("list")
        .agg(
            (_varies("component") & _varies("block")).alias("is_open"),
            F.max_by("component", "centrality.collisions").alias("main"),
            F.min("component").alias("area"),
        )
        .filter("is_open"),
        n_lists=F.count("*"),
    )
    if not metrics["n_lists"]:
        return parents
    postings = postings.join(unresolved_lists, "list").selectExpr(
        "list", "doc_id", "load", "component", "area", "component != main as is_stray"
    )
    task_docs = _plan_cross_block_tasks(materialize(postings))
    cross_block_edges = _verify_candidates(
        task_docs, candidates, similarity, block_size
    )
    return connected_components(parents.unionByName(cross_block_edges))


def _varies(column_name: str) -> Column:
    return F.min(column_name) != F.max(column_name)


def _assign_blocks(docs: DataFrame, *keys: str) -> DataFrame:
    """Add a `block` column, salting each key group into blocks with a total `load` of about 1."""
    block_counts = docs.groupBy(*keys).agg(F.ceil(F.sum("load")).alias("n_blocks"))
    block_id = F.xxhash64(*keys, F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")))
    return docs.join(materialize(block_counts), list(keys)).withColumn(
        "block", block_id
    )


def _plan_cross_block_tasks(postings: DataFrame) -> DataFrame:
    """Create a task for each pair of blocks on an unresolved list where either has an outlier.

    Documents are regrouped into blocks by `area`, the smallest component id on their unresolved
    lists. Most of a cluster shares this key, which gives a few full blocks rather than many small
    ones.
    """
    docs = postings.groupBy("doc_id", "load", "component")
    docs = docs.agg(F.min("area").alias("area"), F.max("is_stray").alias("ever_strays"))
    docs = _assign_blocks(docs, "area", "ever_strays")
    docs = materialize(docs.select("doc_id", "component", "block"))
    list_blocks = postings.join(docs.select("doc_id", "block"), "doc_id").groupBy(
        "list", "block"
    )
    list_blocks = materialize(list_blocks.agg(F.max("is_stray").alias("has_stray")))
    outlier_blocks = list_blocks.filter("has_stray").select(
        "list", F.col("block").alias("stray_block")
    )
    block_pair = F.array_distinct(F.sort_array(F.array("block", "stray_block"))).alias(
        "blocks"
    )
    tasks = list_blocks.join(outlier_blocks, "list").select(block_pair).distinct()
    tasks = tasks.select(
        F.xxhash64("blocks").alias("task"), F.explode("blocks").alias("block")
    )
    return tasks.join(docs, "block").drop("block")


def _verify_candidates(
    task_docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Compare documents within each `task` and materialize edges between matching components."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.align_batches_to_groups(batches, "task"):
            task_offsets = arrays.find_run_offsets(batch["task"].to_numpy())
            load = np.diff(arrays.byte_view(batch["text"])[1]).clip(
                _BLOCK_BYTES // block_size
            )
            # Process small tasks together. Matches found across tasks are still valid edges.
            for task_slice in arrays.iter_bounded_slices(
                arrays.lengths_to_offsets(load)[task_offsets], _BLOCK_BYTES
            ):
                chunk = batch[
                    task_offsets[task_slice.start] : task_offsets[task_slice.stop]
                ]
                old_ids = chunk["component"].to_numpy()
                new_ids = similarity.merge_components(chunk["text"], old_ids)
                yield np.unique(
                    np.stack([old_ids, new_ids])[:, old_ids != new_ids], axis=1
                )

    texts = task_docs.join(candidates.select("doc_id", "text"), "doc_id")
    texts = texts.repartition(get_shuffle_partitions(texts.sparkSession), "task")
    edges = runtime.map_batches(
        texts.sortWithinPartitions("task"), find_edges, "node long, parent long"
    )
    return materialize(edges)
