"""Resolve restated snapshots to their latest version and find the affected rows and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import explode_records
from bidwright.functions.numeric import total, zero_if_missing
from bidwright.operators.cleaning import replace_nans_with_nulls, clean_snapshots
from bidwright.operators.ranking import get_first_per_group
from bidwright.operators.whatif import OUTCOME_COLUMNS
from bidwright.schema import REQUIRED_COLUMNS

# The current version of a snapshot is the one that sorts highest by these columns.
VERSION_COLUMNS = ("reported_at", "update_id")
DAILY_TOTAL_INPUTS = ("row_id", "date", *REQUIRED_COLUMNS, *OUTCOME_COLUMNS)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Partial sums are stored as exact decimals, in bands that each span ten orders of magnitude.
_BAND_DIGITS = 10
_LOWEST_BAND = -30
_BAND_AMOUNT = "decimal(38, 16)"


def current_versions(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a batch of updates, keeping the latest version of each snapshot."""
    return get_first_per_group(
        updates_df, ["row_id"], [F.desc(name) for name in VERSION_COLUMNS]
    )


def with_initial_version(snapshots_df: DataFrame) -> DataFrame:
    """Prepare snapshots for upserts: replace NaNs and initialize the action and version columns."""
    return replace_nans_with_nulls(snapshots_df).withColumns(
        {
            "action": F.lit(KEPT),
            "reported_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
        }
    )


def filter_newer_versions(updates_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return updates that are unmatched or newer than their target row, each with its `action`."""
    version = F.struct(*VERSION_COLUMNS)
    target_versions_df = target_df.select(
        "row_id",
        version.alias("_stored"),
        (F.col("action") != INSERTED).alias("_was_loaded"),
    )
    action = F.when(F.col("_was_loaded"), UPDATED).otherwise(INSERTED)
    # Force a sort-merge join: based on compressed file sizes, Spark would broadcast millions of rows.
    return (
        replace_nans_with_nulls(current_versions(updates_df))
        .join(target_versions_df.hint("merge"), "row_id", "left")
        .filter(F.col("_stored.update_id").isNull() | (version > F.col("_stored")))
        .withColumn("action", action)
        .select(*target_df.columns)
    )


def aggregate_daily_market_totals(snapshots_df: DataFrame) -> DataFrame:
    """Count complete, dated rows and sum cost, conversions and revenue by date and market."""
    sums = [total(name).alias(name) for name in OUTCOME_COLUMNS]
    return (
        _filter_usable_dated_rows(snapshots_df)
        .groupBy("date", "market")
        .agg(F.count("*").alias("n_rows"), *sums)
    )


def update_totals_incrementally(
    totals_df: DataFrame | None, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Incrementally maintain `aggregate_daily_market_totals` as snapshots are removed and added.

    Each total is recomputed from its `parts`, one exact partial sum per magnitude band. Removing a
    row therefore leaves no rounding error, and no finite amount overflows the decimal type.
    """

    def build_deltas(snapshots_df: DataFrame, sign: int) -> DataFrame:
        amounts = {
            "n_rows": 1.0,
            **{name: zero_if_missing(name) for name in OUTCOME_COLUMNS},
        }
        measures = explode_records(
            {"measure": name, "amount": amounts[name]} for name in amounts
        )
        band = F.greatest(
            F.floor(F.log10(F.abs("amount")) / _BAND_DIGITS), F.lit(_LOWEST_BAND)
        )
        return (
            _filter_usable_dated_rows(snapshots_df)
            .select("date", "market", measures)
            .withColumn("band", band)
            .withColumn(
                "amount", (sign * F.col("amount") / band_scale).cast(_BAND_AMOUNT)
            )
        )

    def sum_measure(name: str) -> Column:
        return total(
            F.when(
                F.col("measure") == name, F.col("amount").cast("double") * band_scale
            )
        )

    band_scale = F.pow(10.0, F.col("band") * _BAND_DIGITS)
    parts_df = build_deltas(removed_df, -1).unionByName(build_deltas(added_df, 1))
    if totals_df is not None:
        parts_df = parts_df.unionByName(
            totals_df.select("date", "market", F.inline("parts"))
        )
    return (
        parts_df.groupBy("date", "market", "measure", "band")
        .agg(F.sum("amount").alias("amount"))
        .filter(F.col("amount") != 0)
        .groupBy("date", "market")
        .agg(
            sum_measure("n_rows").cast("bigint").alias("n_rows"),
            *[sum_measure(name).alias(name) for name in OUTCOME_COLUMNS],
            F.collect_list(F.struct("measure", "band", "amount")).alias("parts"),
        )
    )


def get_affected_dates(replaced_df: DataFrame, replacements_df: DataFrame) -> DataFrame:
    """Return the distinct dates whose totals may change when rows are replaced."""
    dates_df = replaced_df.select("date").union(replacements_df.select("date"))
    return dates_df.filter(F.col("date").isNotNull()).distinct()


def _filter_usable_dated_rows(snapshots_df: DataFrame) -> DataFrame:
    return clean_snapshots(snapshots_df).filter(F.col("date").isNotNull())
