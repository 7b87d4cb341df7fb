"""Split rows chronologically into train, validation and test sets.

The table is neither sorted nor shuffled. Daily row counts locate the two split boundaries, and
each row is assigned by comparing it with them.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.columns import date_literal
from bidwright.operators.frames import create_literal_df
from bidwright.operators.selection import (
    Bracket,
    bin_summary_aggs,
    find_bins_at_ranks,
    select_order_statistics,
)
from bidwright.schema import SPLITS

# The cumulative fractions of rows at which the validation and test splits start.
SPLIT_CUTOFFS = (0.70, 0.85)


@dataclass(frozen=True)
class SplitConditions:
    """Predicates matching rows at or after the start of the validation and test splits."""

    from_valid: Column
    from_test: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `split` column."""
        train, valid, test = SPLITS
        split_name = (
            F.when(self.from_test, test).when(self.from_valid, valid).otherwise(train)
        )
        return df.withColumn("split", split_name)

    def select(self, df: DataFrame, *split_names: str) -> DataFrame:
        """Filter to the named splits and add the `split` column.

        Unlike a filter on `split`, this predicate is pushed down, so the scan skips other dates.
        """
        conditions = (
            ~self.from_valid,
            self.from_valid & ~self.from_test,
            self.from_test,
        )
        split_filters = dict(zip(SPLITS, conditions))
        return self.assign(
            df.filter(reduce(or_, [split_filters[name] for name in split_names]))
        )


def cutoff_row_count(n_rows: Column, share: float) -> Column:
    """Return `floor(n_rows * share)`. This uses floating-point math, so 70% of 90 gives 62."""
    return F.floor(n_rows * float(share))


def split_by_row(
    df: DataFrame, shares: tuple[float, float] = SPLIT_CUTOFFS
) -> SplitConditions:
    """Build conditions that split the rows at exactly the cumulative fractions in `shares`.

    Rows are ordered by date, nulls last, then by `row_id`. A single date may therefore span
    two splits.
    """
    boundary_days = _find_boundary_days(
        df.groupBy("date").agg(*bin_summary_aggs("row_id")), shares
    )
    if not boundary_days:
        return _empty_split_conditions()
    row_id = F.col("row_id")
    start_ids = select_order_statistics(
        df.filter(_is_on_day(boundary_days[0]) | _is_on_day(boundary_days[1])),
        [F.when(_is_on_day(day), row_id) for day in boundary_days],
        [Bracket.of(index, day) for index, day in enumerate(boundary_days)],
    )
    return SplitConditions(
        *[
            _after(day) | (_is_on_day(day) & (row_id >= start_id))
            for day, start_id in zip(boundary_days, start_ids)
        ]
    )


def split_by_date(
    df: DataFrame, shares: tuple[float, float] = SPLIT_CUTOFFS
) -> SplitConditions:
    """Build conditions that split on whole dates. A boundary date goes to the later split."""
    boundary_days = _find_boundary_days(
        df.groupBy("date").agg(F.count("*").alias("size")), shares
    )
    if not boundary_days:
        return _empty_split_conditions()
    return SplitConditions(*[_is_on_day(day) | _after(day) for day in boundary_days])


def with_split(df: DataFrame) -> DataFrame:
    """Add the `split` column using the default row-based 70/15/15 split."""
    return split_by_row(df).assign(df)


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    """Filter to the named splits using an existing `split` column."""
    return df.filter(F.col("split").isin(*split_names))


def create_split_names_df(spark: SparkSession) -> DataFrame:
    """Create one row per split name, for reports that must include empty splits."""
    return create_literal_df(spark, ({"split": name} for name in SPLITS))


def _find_boundary_days(
    daily_counts_df: DataFrame, shares: tuple[float, float]
) -> list[Row]:
    """Return the days on which the validation and test splits start, or `[]` for empty input."""
    if not 0 <= shares[0] <= shares[1] < 1:
        raise ValueError(f"Split shares must ascend from 0 to below 1, not {shares}")
    ranks = F.array(*[cutoff_row_count(F.col("n_values"), share) for share in shares])
    return find_bins_at_ranks(daily_counts_df, [], F.asc_nulls_last("date"), ranks)


def _is_on_day(day: Row) -> Column:
    return F.col("date").eqNullSafe(date_literal(day.date))


def _after(day: Row) -> Column:
    """Return a predicate matching rows after `day`. Null dates sort last."""
    if day.date is None:
        return F.lit(False)
    return F.col("date").isNull() | (F.col("date") > date_literal(day.date))


def _empty_split_conditions() -> SplitConditions:
    """Build conditions for empty input. A literal would cause nested loop joins on `split`."""
    always_true = F.coalesce(F.month("date"), F.lit(1)) > 0
    return SplitConditions(always_true, always_true)
