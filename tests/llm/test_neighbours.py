"""Test the Voronoi top-k join against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from bidwright.llm.neighbours import replicate_to_tasks, top_k_join
from tests.llm.support import with_conflicting_columns
from tests.support import values


def table(spark, rows, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def found(result):
    return values(result, "query_id", "rank", "vec_id", "score")


def brute_force_knn(queries, vectors, k):
    rows = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, -s)
            for rank, (s, n) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def make_clustered_vectors(n_rows: int):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.eye(12, dtype=int)[rng.integers(0, 12, n_rows)]
    return list(enumerate((centroids + rng.integers(-9, 10, centroids.shape)).tolist()))


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(900),
        list(enumerate(np.random.default_rng(1).integers(-2, 3, (500, 3)).tolist())),
        [(n, [7, -7] if n % 3 else [n - 150, n * n % 11]) for n in range(300)],
        [
            (0, [0, 0]),
            (1, []),
            (2, [5]),
            (10, [2**31, 1, 1]),
            (11, [2**31 + 1, 1]),
            (-10, [1, 1]),
        ],
    ],
    ids=["clusters", "ties", "copies", "odd sizes"],
)
def test_top_k_join_matches_brute_force(any_spark, vectors):
    queries = [row for row in vectors if row[0] % 10 == 0]
    df = with_conflicting_columns(
        table(any_spark, vectors), "cell", "score", "is_query"
    )
    result = top_k_join(
        df.filter("vec_id % 10 = 0"), df, 5, group_size=8, block_size=64
    )
    assert found(result) == brute_force_knn(queries, vectors, 5)


def test_vectors_are_replicated_only_to_nearby_groups(spark):
    vectors = table(spark, make_clustered_vectors(2400))
    queries = vectors.filter("vec_id % 10 = 0")
    query_tasks, vector_tasks = replicate_to_tasks(
        queries, vectors, 5, 64, group_size=16, block_size=4096
    )
    n_groups = query_tasks.select("group", "part").distinct().count()
    assert vector_tasks.count() < 2400 * n_groups / 4


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, [2.0, 2.0]),
        (1, [2.0, 2.0]),
        (1, [1.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(2, None), (3, [9.0, None]), (4, [math.nan, 9.0]), (5, [math.inf, 9.0])]
    vectors = table(spark, rows, pa.float32())
    assert found(top_k_join(vectors, vectors, 5)) == [(0, 1, 1, 3.0), (1, 1, 0, 3.0)]


def test_empty_queries_or_vectors_return_no_rows(spark):
    nonempty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for queries, vectors in (
        (nonempty_df, empty_df),
        (empty_df, nonempty_df),
        (empty_df, empty_df),
    ):
        assert top_k_join(queries, vectors, 5).count() == 0
