"""Tests for operators that distribute skewed groups across tasks, against brute-force results."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.errors import TooManyValuesError
from bidwright.operators import ranking
from bidwright.operators.frames import collect_at_most
from bidwright.operators.groups import split_by_group_size
from bidwright.operators.lookup import Lookup
from bidwright.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
)
from tests.support import make_df, get_query_plan, session_settings, values

PROBABILITIES = (0.0, 0.01, 0.5, 0.99, 1.0)


def make_samples() -> dict[str | None, list[float]]:
    rng = random.Random(3)
    return {
        "long tail": [rng.lognormvariate(0, 4) for _ in range(3000)],
        "both signs": [rng.gauss(0, 1) for _ in range(1000)] + [0.0, -0.0] * 400,
        "crowded": [1 + rng.randrange(50_000) * 2**-52 for _ in range(3000)],
        "extremes": [5e-324, 1e-323, 1.5e-323, -1e-300, 1e300, -1e300, 1e307],
        "constant": [4.25] * 50,
        None: [3.0],
    }


def make_skewed_df(spark):
    """Return a DataFrame and its records, where a third share a hot key and some keys are null."""
    rng = random.Random(5)
    keys = (
        ["hot"] * 200 + [None] * 20 + [f"key {rng.randrange(150)}" for _ in range(380)]
    )
    records = [(key, row_id, rng.randrange(-5, 9)) for row_id, key in enumerate(keys)]
    rng.shuffle(records)
    return make_df(spark, "key string, id int, amount int", records), records


def test_exact_quantiles_match_numpy(any_spark):
    columns = {f"x{i}": sample for i, sample in enumerate(make_samples().values())}
    schema = ", ".join(f"{name} double" for name in columns)
    df = make_df(
        any_spark, schema, itertools.zip_longest(*columns.values(), fillvalue=math.nan)
    )
    for name, actual in compute_exact_quantiles(
        df, list(columns), PROBABILITIES
    ).items():
        np.testing.assert_allclose(
            actual, np.quantile(columns[name], PROBABILITIES), rtol=1e-13
        )


def test_grouped_quantiles_match_numpy(any_spark):
    groups = make_samples()
    records = [
        (name, value) for name, sample in groups.items() for value in (*sample, None)
    ]
    df = make_df(
        any_spark, "name string, x double", [*records, ("no values", math.nan)]
    )
    actual = dict(
        compute_grouped_quantiles(df, ["name"], ["x"], PROBABILITIES).collect()
    )
    assert actual.keys() == groups.keys()
    for name, sample in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(sample, PROBABILITIES), rtol=1e-13
        )


def test_cumulative_sum_continues_across_range_partitions(any_spark):
    df, records = make_skewed_df(any_spark)
    totals_df = ranking.with_cumulative_sum(
        df, ["key"], [F.desc("id")], F.col("amount"), "so_far"
    )
    assert dict(values(totals_df, "id", "so_far")) == {
        current_id: sum(
            amount
            for key, row_id, amount in records
            if key == current_key and row_id >= current_id
        )
        for current_key, current_id, _ in records
    }


def test_global_row_numbers_have_no_gaps(any_spark):
    df, records = make_skewed_df(any_spark)
    numbered_df = ranking.with_global_row_number(df, [F.desc("amount"), "id"], "number")
    sorted_records = sorted(records, key=lambda record: (-record[2], record[1]))
    assert values(numbered_df, "number", "id") == [
        (n, r[1]) for n, r in enumerate(sorted_records, start=1)
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df, _ = make_skewed_df(spark)
    top_df = ranking.get_top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert values(top_df.filter("key = 'hot'"), "place", "id") == [(1, 199), (2, 198)]


def test_split_by_group_size_preserves_all_rows(any_spark):
    df, records = make_skewed_df(any_spark)
    groups = split_by_group_size(df, ["key"], limit=19)
    assert (set(values(groups.large, "key")), groups.largest) == ({"hot", None}, 200)
    assert values(groups.small.union(groups.large), "id") == list(range(len(records)))
    assert split_by_group_size(df, ["key"], limit=200).large is None


def test_lookup_join_is_null_safe_and_preserves_all_rows(any_spark):
    df, records = make_skewed_df(any_spark)
    codes = {"hot": 1, None: 2, "key 7": 3, "unused": 4}
    lookup = Lookup.of(
        make_df(any_spark, "key string, code int", codes.items()), ["key"]
    )
    expected = sorted((row_id, codes.get(key)) for key, row_id, _ in records)
    assert values(lookup.join(df), "id", "code") == expected


def test_non_broadcast_lookup_distributes_duplicate_rows_across_partitions(
    crowded_spark,
):
    keys_df = make_skewed_df(crowded_spark)[0].repartition(16, "id").select("key")
    joined_df = Lookup.of(keys_df.distinct(), ["key"]).join(keys_df, "inner")
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) >= 4
    )


def test_lookup_broadcast_decision_uses_in_memory_size(spark):
    compressible_df = spark.range(200, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("x"), 5000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        large_lookup, small_lookup = (
            Lookup.of(df, ["id"]) for df in (compressible_df, compressible_df.limit(5))
        )
        assert "SortMergeJoin" in get_query_plan(large_lookup.join(spark.range(1000)))
        assert "SortMergeJoin" not in get_query_plan(
            small_lookup.join(spark.range(1000))
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyValuesError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
