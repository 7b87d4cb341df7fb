"""Compute a few exact order statistics without sorting or shuffling the input rows.

A histogram identifies the bin that contains each target rank. That bin is then split into finer
bins until one distinct value remains. Each pass is a filtered scan that shuffles only bin
summaries, and three passes narrow a trillion rows to one.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bidwright.session import get_max_group_rows

_FAN_OUT = 4096


class Bracket(NamedTuple):
    """A search interval [`low`, `high`] with `size` values of a series and a 0-based target `rank`."""

    series: int
    low: float
    high: float
    size: int
    rank: int

    @classmethod
    def of(cls, series_index: int, bin_row: Row) -> "Bracket":
        """Build a bracket from a row returned by `find_bins_at_ranks`."""
        return cls(series_index, bin_row.low, bin_row.high, bin_row.size, bin_row.rank)


def bin_summary_aggs(value: Column | str) -> list[Column]:
    """Return aggregates for a bin's row count (`size`), minimum (`low`) and maximum (`high`)."""
    return [
        F.count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def with_bin_start_ranks(
    bins_df: DataFrame, by: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add `start`, the rank of a bin's first value, and `n_values`, the size of its series."""
    running_window = Window.partitionBy(*by).orderBy(order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("size")
    return bins_df.withColumns(
        {
            "start": F.sum(size).over(running_window) - size,
            "n_values": F.sum(size).over(full_window),
        }
    )


def find_bins_at_ranks(
    bins_df: DataFrame, by: Sequence[str], order_by: Column | str, ranks: Column
) -> list[Row]:
    """Collect the bin containing each rank, ordered by series and position in the `ranks` array.

    `ranks` may reference `n_values`. In the result, `rank` is relative to the start of the bin.
    """
    matched_bins = (
        with_bin_start_ranks(bins_df, by, order_by)
        .select("*", F.posexplode(ranks).alias("target", "overall_rank"))
        .withColumn("rank", F.col("overall_rank") - F.col("start"))
        .filter(F.col("rank").between(0, F.col("size") - 1))
        .collect()
    )
    return sorted(
        matched_bins, key=lambda bin_row: [bin_row[name] for name in (*by, "target")]
    )


def select_order_statistics(
    df: DataFrame, series_cols: Sequence[Column], brackets: Sequence[Bracket]
) -> list:
    """Return the value at each bracket's rank. All `series_cols` must share one numeric type."""
    brackets = list(brackets)
    while unresolved := sorted(
        {bracket for bracket in brackets if bracket.low < bracket.high}
    ):
        narrowed = dict(
            zip(unresolved, _narrow_brackets(df, series_cols, unresolved), strict=True)
        )
        brackets = [narrowed.get(bracket, bracket) for bracket in brackets]
    return [bracket.low for bracket in brackets]


def _narrow_brackets(
    df: DataFrame, series_cols: Sequence[Column], brackets: Sequence[Bracket]
) -> list[Bracket]:
    """Narrow sorted brackets in one pass. Brackets that differ only in rank share a histogram."""
    row_limit = get_max_group_rows(df.sparkSession)
    ranks_by_span = {
        span: [bracket.rank for bracket in group]
        for span, group in groupby(
            brackets, key=lambda bracket: bracket._replace(rank=0)
        )
    }
    spans = list(ranks_by_span)
    span_filters = [
        series_cols[span.series].between(span.low, span.high) for span in spans
    ]

    def assign_bin(span: Bracket) -> Column:
        value = series_cols[span.series]
        bin_width = (float(span.high) - float(span.low)) / _FAN_OUT
        # A span has few distinct values if it has few rows or is too narrow to split using doubles.
        bin_by_value = span.size <= row_limit or bin_width == 0
        bin_key = (
            value if bin_by_value else F.floor((value - float(span.low)) / bin_width)
        )
        return F.struct(value.alias("value"), bin_key.alias("cell"))

    binned_values = F.array(
        *[
            F.when(in_span, assign_bin(span))
            for in_span, span in zip(span_filters, spans)
        ]
    )
    bins_df = (
        df.filter(reduce(or_, span_filters))
        .select(F.posexplode(binned_values).alias("span", "hit"))
        .filter(F.col("hit").isNotNull())
        .groupBy("span", "hit.cell")
        .agg(*bin_summary_aggs("hit.value"))
    )
    ranks = F.lit(list(ranks_by_span.values()))[F.col("span")]
    matched_bins = find_bins_at_ranks(bins_df, ["span"], "cell", ranks)
    return [Bracket.of(spans[bin_row.span].series, bin_row) for bin_row in matched_bins]
