"""Exact top-k search by inner product, implemented as a Voronoi k-nearest-neighbour join.

Vectors are projected onto the unit sphere so that a larger inner product means a smaller distance,
and each is assigned to the cell of its nearest pivot. Per-cell statistics bound the distance from
any query in a cell to its k-th neighbour, so a vector is replicated only to the cell groups where
it could be in the top k (Lu, Shen, Chen and Ooi, VLDB 2012). Tighter clusters mean less shuffled
data; on unclustered vectors, the join degrades to a blocked cross join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bidwright.llm.runtime import Columns, map_batches, map_cogroups, deduplicate_by_id
from bidwright.operators.ranking import get_top_n_per_group
from bidwright.sources.scratch import materialize

_SAMPLE_PER_PIVOT, _CENTRING_STEPS = 16, 8
# Well above the floating-point error of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 256


def top_k_join(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    max_pivots: int = 512,
    group_size: int = 4096,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to `k` vectors with the largest inner product for each query.

    Both inputs need `vec_id` and `embedding`. A query never matches the vector with its own id.
    The result has `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id` and `score`.
    Scores of integer vectors are exact integers, clamped to the bigint range.

    Rows are dropped if their id or vector is null, or if any component is null or not finite.
    Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded, and
    other columns are ignored.

    At most `max_pivots` pivots are fitted, on 16 sampled vectors each; they affect performance but
    never the result. Each task compares about `group_size` queries with `block_size` vectors.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_tasks, vector_tasks = replicate_to_tasks(
        _prepare_vectors(queries, numeric_type),
        _prepare_vectors(vectors, numeric_type),
        k,
        max_pivots,
        group_size,
        block_size,
    )
    task_keys = ("group", "part", "block")
    candidates = map_cogroups(
        query_tasks.groupBy(*task_keys),
        vector_tasks.groupBy(*task_keys),
        partial(_search_top_k, k=k),
        f"query_id bigint, vec_id bigint, score {numeric_type}",
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def is_finite_vector(column_name: str) -> Column:
    """Return whether the column holds a vector whose components are all finite."""
    return F.forall(
        column_name, lambda x: F.abs(x.cast("double")) < math.inf
    ).eqNullSafe(True)


def replicate_to_tasks(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    max_pivots: int,
    group_size: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query and vector to every task (`group`, `part`, `block`) that needs it.

    A group's queries are split into parts and its vectors into blocks, which spreads a skewed cell
    over many tasks. The cell statistics and routing table have at most one row per pair of pivots.
    """
    spark = vectors.sparkSession
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    combined = vectors.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    n_rows, width, radius = combined.agg(
        F.count("*"),
        F.max(F.size("embedding")),
        F.max(F.when(~F.col("is_query"), F.sqrt(squared_norm))),
    ).first()
    project = partial(_project_to_unit_sphere, width=width or 0, radius=radius or 1.0)
    n_pivots = min(max_pivots, math.isqrt(n_rows) + 1)
    sample = combined.orderBy(F.xxhash64("vec_id"), "is_query").limit(
        n_pivots * _SAMPLE_PER_PIVOT
    )
    pivots = _fit_pivots(project(sample.toArrow()), n_pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = _pairwise_distances(project(pa.table(batch)), pivots)
            yield *batch.columns, distances.argmin(axis=1), distances.min(axis=1)

    schema = ", ".join(map(" ".join, combined.dtypes))
    assigned = materialize(
        map_batches(combined, assign_cells, f"{schema}, cell int, distance double")
    )
    # toDF gives the queries new column references, so the cogroup with the vectors is unambiguous.
    queries = assigned.filter("is_query").toDF(*assigned.columns)
    vectors = assigned.filter("not is_query")
    cell_stats = (
        assigned.groupBy("is_query", "cell")
        .agg(F.count("*"), F.max("distance"))
        .collect()
    )
    # Take k + 1 per cell, since one of them may be the query itself.
    nearest_to_pivot = get_top_n_per_group(
        vectors.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).toArrow()
    groups, routes = _plan_replication(
        _pairwise_distances(pivots, pivots),
        cell_stats,
        nearest_to_pivot,
        k,
        group_size,
        block_size,
    )

    def hash_bucket(count_column: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count_column))

    def explode_buckets(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    queries = queries.join(F.broadcast(spark.createDataFrame(groups)), "cell")
    vectors = vectors.join(F.broadcast(spark.createDataFrame(routes)), "cell")
    vectors = vectors.filter("distance >= least_distance")
    columns = ("vec_id", "embedding", "group")
    return (
        queries.select(
            *columns,
            hash_bucket("n_parts").alias("part"),
            explode_buckets("n_blocks").alias("block"),
        ),
        vectors.select(
            *columns,
            explode_buckets("n_parts").alias("part"),
            hash_bucket("n_blocks").alias("block"),
        ),
    )


def _prepare_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    rows = deduplicate_by_id(
        rows.filter(is_finite_vector("embedding")), "vec_id", "embedding"
    )
    return rows.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    embeddings = rows["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), width), values.dtype)
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _project_to_unit_sphere(rows: pa.Table, width: int, radius: float) -> np.ndarray:
    """Normalise queries; divide vectors by `radius` and add a dimension to reach unit norm."""
    points = _to_matrix(rows, width + 1).astype(float)
    is_query = np.asarray(rows["is_query"], bool)
    norms = np.linalg.norm(points, axis=1)
    points /= np.where(is_query & (norms > 0), norms, radius)[:, None]
    points[~is_query, -1] = np.sqrt(
        np.maximum(0, 1 - (points[~is_query] ** 2).sum(axis=1))
    )
    return points


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = sample[:n_pivots].copy()
    for _ in range(_CENTRING_STEPS if len(sample) else 0):
        cells = _pairwise_distances(sample, pivots).argmin(axis=1)
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    return pivots


def _plan_replication(
    pivot_distances: np.ndarray,
    cell_stats: list,
    nearest_to_pivot: pa.Table,
    k: int,
    group_size: int,
    block_size: int,
) -> tuple[pa.Table, pa.Table]:
    """Map each cell's queries to a group, and its vectors to the groups that may need them."""
    counts = np.zeros((2, len(pivot_distances)), np.int64)
    radii = np.zeros((2, len(pivot_distances)))
    for is_query, cell, count, radius in cell_stats:
        counts[int(is_query), cell], radii[int(is_query), cell] = count, radius
    (n_vectors, n_queries), (vector_radii, query_radii) = counts, radii
    nearest_cells = nearest_to_pivot["cell"].to_numpy()
    nearest_distances = nearest_to_pivot["distance"].to_numpy()

    def compute_pruning_bounds(cell: int) -> np.ndarray:
        """Return per-pivot distances below which a vector is in no top k of `cell`'s queries."""
        upper_bounds = (
            query_radii[cell] + pivot_distances[cell, nearest_cells] + nearest_distances
        )
        knn_radius = (
            np.partition(upper_bounds, k)[k] if len(upper_bounds) > k else np.inf
        )
        return (
            pivot_distances[cell] - query_radii[cell] - knn_radius - _DISTANCE_TOLERANCE
        )

    groups, routes = [], []
    for group, cells in enumerate(
        _group_nearby_cells(pivot_distances, n_queries, group_size)
    ):
        lower_bounds = np.min([compute_pruning_bounds(cell) for cell in cells], axis=0)
        candidate_cells = np.flatnonzero(
            (n_vectors > 0) & (vector_radii >= lower_bounds)
        )
        group_plan = {
            "group": group,
            "n_parts": math.ceil(n_queries[cells].sum() / group_size),
            "n_blocks": max(
                1, math.ceil(n_vectors[candidate_cells].sum() / block_size)
            ),
        }
        groups += [{"cell": cell, **group_plan} for cell in cells]
        routes += [
            {"cell": cell, **group_plan, "least_distance": lower_bounds[cell]}
            for cell in candidate_cells
        ]
    schema = pa.schema(
        dict.fromkeys(("cell", "group", "n_parts", "n_blocks"), pa.int64())
    )
    return (
        pa.Table.from_pylist(groups, schema),
        pa.Table.from_pylist(
            routes, schema.append(pa.field("least_distance", pa.float64()))
        ),
    )


def _group_nearby_cells(
    pivot_distances: np.ndarray, n_queries: np.ndarray, group_size: int
) -> Iterator[np.ndarray]:
    """Group nearby cells, which need mostly the same vectors, up to `group_size` queries."""
    remaining = np.flatnonzero(n_queries)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        n_cells = max(
            1, np.searchsorted(np.cumsum(n_queries[remaining]), group_size, "right")
        )
        yield remaining[:n_cells]
        remaining = remaining[n_cells:]


def _search_top_k(queries: pa.Table, vectors: pa.Table, k: int) -> Columns:
    vectors = vectors.sort_by("vec_id")
    width = max(
        table["embedding"].combine_chunks().value_lengths().to_numpy().max()
        for table in (queries, vectors)
    )
    vec_ids = vectors["vec_id"].to_numpy()
    matrix = _to_matrix(vectors, width)
    n_candidates = min(k + 1, len(vec_ids))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = query_batch["vec_id"].to_numpy()
        scores = _inner_products(_to_matrix(query_batch, width), matrix)
        cutoff = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates, None]
        is_above = scores > cutoff
        is_tied = scores == cutoff
        is_tied &= is_tied.cumsum(axis=1) <= n_candidates - is_above.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero(
            (is_above | is_tied) & (query_ids[:, None] != vec_ids)
        )
        results.append((query_ids[rows], vec_ids[columns], scores[rows, columns]))
    return [np.concatenate(column) for column in zip(*results)]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    left = queries.astype(float)
    right = vectors.astype(float)
    float_scores = left @ right.T
    if queries.dtype.kind == "f":
        return float_scores
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return float_scores.astype(np.int64)
    int_scores = queries @ vectors.T
    limits = np.iinfo(np.int64)
    int_scores[float_scores >= limits.max], int_scores[float_scores <= limits.min] = (
        limits.max,
        limits.min,
    )
    return int_scores
