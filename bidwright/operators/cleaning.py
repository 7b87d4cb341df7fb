"""Turning raw campaign snapshots into the cleaned, feature-engineered table."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.marketing import (
    calendar_features,
    ratio_features,
    rounded_value_per_click,
)
from bidwright.functions.numeric import nan_to_null
from bidwright.operators.clipping import ClipBounds, clip, fit_bounds
from bidwright.schema import REQUIRED_COLUMNS, MEASURE_COLUMNS, SEGMENT_COLUMNS

CLEANING_INPUTS = ("date", *SEGMENT_COLUMNS, *MEASURE_COLUMNS)


def all_not_null(names: Iterable[str]) -> Column:
    """Whether none of the columns is null. Unlike `dropna`, this reaches the Parquet scan."""
    return reduce(and_, [F.col(name).isNotNull() for name in names])


def is_complete() -> Column:
    """Whether a snapshot has all the essential columns."""
    return all_not_null(REQUIRED_COLUMNS)


def clicks_exceed_impressions() -> Column:
    """Whether an ad was clicked more often than it was shown; null if either count is unknown."""
    return F.col("clicks") > F.col("impressions")


def replace_nans_with_nulls(rows: DataFrame) -> DataFrame:
    """Leave one way of saying "missing" in every floating-point column."""
    floating = [name for name, kind in rows.dtypes if kind in ("double", "float")]
    return rows.withColumns({name: nan_to_null(name) for name in floating})


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """The complete snapshots, with NaN as null and clicks lowered to impressions where above."""
    complete = replace_nans_with_nulls(raw).filter(is_complete())
    return complete.withColumn("clicks", F.least("clicks", "impressions"))


def with_value_per_click(rows: DataFrame) -> DataFrame:
    """Add the one derived column that bidding needs."""
    return rows.withColumn("value_per_click", rounded_value_per_click())


def add_features(rows: DataFrame) -> DataFrame:
    """Add the marketing ratios, the value per click and the calendar columns."""
    return rows.withColumns({**ratio_features(), **calendar_features(F.col("date"))})


def clean(raw: DataFrame, bounds: ClipBounds | None = None) -> DataFrame:
    """Filter and repair the rows, add features, then clip outliers. Unknown columns pass through.

    Clipping comes last, so the ratios describe what really happened. Without `bounds` they are
    fitted on the rows themselves; with them this runs no job and also works on a stream.
    """
    usable = clean_snapshots(raw)
    return clip(add_features(usable), fit_bounds(usable) if bounds is None else bounds)
