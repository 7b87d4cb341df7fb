"""Exact, linearly interpolated quantiles without a global sort or single-task aggregation.

Spark's `percentile` merges every distinct value of a group into one buffer. This module instead
builds a log-scale histogram to find the few bins containing the target ranks, then revisits only
the values in those bins. Null and NaN are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.numeric import as_double, total
from bidwright.operators.lookup import Lookup, estimate_row_bytes
from bidwright.operators.ranking import with_cumulative_sum
from bidwright.operators.selection import (
    Bracket,
    bin_summary_aggs,
    find_bins_at_ranks,
    select_order_statistics,
    with_bin_start_ranks,
)
from bidwright.sources.scratch import materialize_with_metrics

# Doubles span about 2,100 powers of two, so a column never has more than about 135,000 bins.
_BINS_PER_DOUBLING = 32
_EXPONENT_RANGE = 1075


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float] | None]:
    """Return each column's quantiles in the order of `probabilities`, or None if it has no values."""
    histogram = (
        _values(df, columns).groupBy("measure", "cell").agg(*bin_summary_aggs("value"))
    )
    target_bins = find_bins_at_ranks(
        histogram, ["measure"], "cell", F.array(*_neighbour_ranks(probabilities))
    )
    brackets = [Bracket.of(bin_row.measure, bin_row) for bin_row in target_bins]
    values = select_order_statistics(
        df, [as_double(name) for name in columns], brackets
    )

    quantiles = {name: [] for name in columns}
    for bin_row, lower, upper in zip(target_bins[::2], values[::2], values[1::2]):
        position = (bin_row.n_values - 1) * probabilities[bin_row.target // 2]
        quantiles[columns[bin_row.measure]].append(_interpolate(lower, upper, position))
    return {
        name: column_quantiles or None for name, column_quantiles in quantiles.items()
    }


def compute_grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return one row per group that has values, with an array of quantiles for each column.

    The number of groups is unbounded, so the target bins stay in a DataFrame and are joined back
    to the values instead of being collected.
    """
    series_keys = [*by, "measure"]
    values = _values(df, columns, by)
    start, size = F.col("start"), F.col("size")
    contains_rank = [
        rank.between(start, start + size - 1)
        for rank in _neighbour_ranks(probabilities)
    ]
    histogram = values.groupBy(*series_keys, "cell").agg(F.count("*").alias("size"))
    target_bins = with_bin_start_ranks(histogram, series_keys, "cell").filter(
        reduce(or_, contains_rank)
    )
    target_bins, metrics = materialize_with_metrics(
        target_bins,
        n_bytes=total(estimate_row_bytes(target_bins)),
        largest=F.coalesce(F.max(size), F.lit(0)),
    )

    bin_keys = [*series_keys, "cell"]
    candidates = (
        Lookup(target_bins, bin_keys, metrics["n_bytes"])
        .join(values, "inner")
        .groupBy(*bin_keys, "start", "n_values", "value")
        .count()
    )
    frequency = F.col("count")
    ranked = with_cumulative_sum(
        candidates, bin_keys, ["value"], frequency, "so_far", metrics["largest"]
    )

    def value_at(rank: Column) -> Column:
        end = start + F.col("so_far")
        return F.max(F.when(rank.between(end - frequency, end - 1), F.col("value")))

    quantiles = [
        _interpolate(value_at(F.floor(position)), value_at(F.ceil(position)), position)
        for position in _quantile_positions(probabilities)
    ]
    pivot_aggs = [
        F.max(F.when(F.col("measure") == index, F.col("quantiles"))).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        ranked.groupBy(*series_keys, "n_values")
        .agg(F.array(*quantiles).alias("quantiles"))
        .groupBy(*by)
        .agg(*pivot_aggs)
    )


def _values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per value, with its column index (`measure`) and bin index (`cell`).

    The bin index increases monotonically with the value.
    """
    value = F.col("value")
    magnitude = F.least(F.log2(F.abs(value)), F.lit(_EXPONENT_RANGE)) + _EXPONENT_RANGE
    return (
        df.select(
            *by,
            F.posexplode(F.array(*map(as_double, columns))).alias("measure", "value")
        )
        .filter(value.isNotNull())
        .withColumn(
            "cell", (F.signum(value) * magnitude * _BINS_PER_DOUBLING).cast("int")
        )
    )


def _quantile_positions(probabilities: Sequence[float]) -> list[Column]:
    return [(F.col("n_values") - 1) * probability for probability in probabilities]


def _neighbour_ranks(probabilities: Sequence[float]) -> list[Column]:
    """Return the floor and ceiling ranks of each quantile position, in order."""
    return [
        round_func(position)
        for position in _quantile_positions(probabilities)
        for round_func in (F.floor, F.ceil)
    ]


def _interpolate(lower, upper, position):
    """Interpolate linearly by the fractional part of `position`. Accepts numbers or Columns."""
    return lower + (upper - lower) * (position % 1)
