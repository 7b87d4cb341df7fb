"""Winsorization: clipping long-tailed measures to lower and upper percentile bounds.

Fitting bounds and applying them are separate steps, so that bounds from the training period or
from history can be applied to later rows and to streams.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.columns import explode_records
from bidwright.functions.numeric import as_double, clamp, total
from bidwright.operators.groups import split_by_group_size
from bidwright.operators.lookup import Lookup
from bidwright.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
)
from bidwright.session import get_max_group_rows

CLIPPED_COLUMNS = ("impressions", "clicks", "cost", "revenue")
CLIP_PERCENTILES = (0.01, 0.99)

# Each column's lower and upper bound; None for a column that had no values to fit them on.
ClipBounds = Mapping[str, Sequence[float] | None]

# A value must be out of bounds by more than this to be reported as clipped.
_REPORTING_MARGIN = 1e-6


def fit_bounds(
    rows: DataFrame,
    columns: Sequence[str] = CLIPPED_COLUMNS,
    percentiles: tuple[float, float] = CLIP_PERCENTILES,
) -> ClipBounds:
    """Compute exact percentile bounds for the `columns` present in `rows`."""
    existing_columns = [name for name in columns if name in rows.columns]
    return (
        compute_exact_quantiles(rows, existing_columns, percentiles)
        if existing_columns
        else {}
    )


def fit_approximate_bounds(
    rows: DataFrame,
    columns: Sequence[str] = CLIPPED_COLUMNS,
    percentiles: tuple[float, float] = CLIP_PERCENTILES,
    rank_error: float = 0.0002,
) -> ClipBounds:
    """Approximate percentile bounds to within `rank_error`, in one scan with a mergeable sketch."""
    percentile_exprs = [
        F.percentile_approx(as_double(name), percentiles, round(1 / rank_error)).alias(
            name
        )
        for name in columns
        if name in rows.columns
    ]
    return rows.agg(*percentile_exprs).first().asDict() if percentile_exprs else {}


def clip(rows: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Clip each column to its bounds, casting to double and preserving nulls."""
    return rows.withColumns(
        {name: _clip_column(name, limits) for name, limits in bounds.items()}
    )


def with_clip_bounds(rows: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Add each column's bounds as `<column>_lo` and `<column>_hi`."""
    return rows.withColumns(
        {
            f"{name}_{suffix}": bound
            for name, limits in bounds.items()
            for suffix, bound in zip(("lo", "hi"), _bounds_to_literals(limits))
        }
    )


def winsorize_by_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str] = CLIPPED_COLUMNS,
    percentiles: tuple[float, float] = CLIP_PERCENTILES,
) -> DataFrame:
    """Clip each group of rows to its own exact percentiles. Null keys form one group.

    Groups that fit in one task use a window function. Larger groups are never shuffled into a
    single partition: their bounds are computed from counts and joined back to their rows.
    """
    bounds_columns = {name: f"_{name}_bounds" for name in columns}
    groups = split_by_group_size(
        rows, group_keys, get_max_group_rows(rows.sparkSession)
    )
    rows_with_bounds = groups.small.withColumns(
        {
            bounds_col: F.percentile(as_double(name), percentiles).over(
                Window.partitionBy(*group_keys)
            )
            for name, bounds_col in bounds_columns.items()
        }
    )
    if groups.large is not None:
        bounds = compute_grouped_quantiles(
            groups.large, group_keys, columns, percentiles
        ).withColumnsRenamed(bounds_columns)
        rows_with_bounds = rows_with_bounds.unionByName(
            Lookup.of(bounds, group_keys).join(groups.large)
        )
    clip_exprs = {
        name: clamp(as_double(name), F.col(bounds_col)[0], F.col(bounds_col)[1])
        for name, bounds_col in bounds_columns.items()
    }
    return rows_with_bounds.withColumns(clip_exprs).drop(*bounds_columns.values())


def summarize_clipping(rows: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Return each measure's bounds, out-of-bounds counts and totals before and after clipping."""

    def build_stats(name: str):
        value = as_double(name)
        lower_bound, upper_bound = _bounds_to_literals(bounds[name])
        return {
            "measure": name,
            "n_values": F.count(value),
            "lower_bound": lower_bound,
            "upper_bound": upper_bound,
            "n_below": F.count_if(value < lower_bound - _REPORTING_MARGIN),
            "n_above": F.count_if(value > upper_bound + _REPORTING_MARGIN),
            "total_before": total(value),
            "total_after": total(_clip_column(name, bounds[name])),
        }

    return rows.select(explode_records(map(build_stats, bounds)))


def _clip_column(name: str, limits: Sequence[float] | None) -> Column:
    return as_double(name) if limits is None else clamp(as_double(name), *limits)


def _bounds_to_literals(limits: Sequence[float] | None) -> list[Column]:
    return [F.lit(bound).cast("double") for bound in limits or (None, None)]
