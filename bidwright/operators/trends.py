"""Rolling means and running totals for daily time series.

These windows run over daily totals, so a partition holds at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLLING_WINDOW_ROWS = 7


def with_rolling_means(
    daily_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    window_size: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Add `<column>_roll`, the mean of the last `window_size` rows. Missing dates do not count."""
    window = Window.partitionBy(*by).orderBy("date").rowsBetween(1 - window_size, 0)
    return daily_df.withColumns(
        {f"{name}_roll": F.avg(name).over(window) for name in columns}
    )


def with_running_totals(
    daily_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_cum`, the sum up to and including the row's date."""
    window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_df.withColumns(
        {f"{name}_cum": F.sum(name).over(window) for name in columns}
    )
