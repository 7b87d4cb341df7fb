"""Reports on the revenue effect of bid changes, built from `whatif.project_plans` output."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import make_unique_column_names
from bidwright.functions.numeric import clamp_non_null
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.frames import create_literal_df
from bidwright.operators.ranking import rank_totals, get_top_n_per_group
from bidwright.schema import SEGMENT_COLUMNS
from bidwright.session import get_shuffle_partitions

# Bid increase buckets: (label, inclusive upper bound as a fraction).
RAISE_BUCKETS = (
    ("0–5%", 0.05),
    ("5–10%", 0.10),
    ("10–20%", 0.20),
    ("20–35%", 0.35),
    ("35–50%", 0.50),
    ("50%+", 1.00),
)
# Bubble chart marker area per plan, and the minimum and maximum marker area.
BUBBLE_SCALE, BUBBLE_LIMITS = 2, (30, 400)
# Density grid axes: (bin width, number of bins on either side of zero).
BID_AXIS, REVENUE_AXIS = (5.0, 20), (50.0, 40)

_GROUP_KEYS = ("market", "channel")
_LIFT_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_PERCENTILE_ACCURACY = 1000


def filter_raised_bids(projected_df: DataFrame) -> DataFrame:
    """Return the plans that raise their bid."""
    return projected_df.filter(F.col("bid_ratio") > 1)


def change_points(projected_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the bid change in percent and the revenue change for each plan with a projection."""
    return projected_df.filter(F.col("bid_ratio") >= 0).select(
        *extra_columns,
        (F.col("bid_change_pct") * 100.0).alias("bid_change_percent"),
        "rev_change_abs",
    )


def compute_change_density(projected_df: DataFrame) -> DataFrame:
    """Bin `change_points` into a fixed 2D histogram, with out-of-range values in the edge bins."""

    def get_bin_index(name: str, bin_width: float, bins_per_side: int):
        return F.floor(
            clamp_non_null(F.col(name) / bin_width, -bins_per_side, bins_per_side)
        ).cast("int")

    return (
        change_points(projected_df)
        .groupBy(
            get_bin_index("bid_change_percent", *BID_AXIS).alias("x_cell"),
            get_bin_index("rev_change_abs", *REVENUE_AXIS).alias("y_cell"),
        )
        .agg(F.count("*").alias("n_plans"), F.sum("rev_change_abs").alias("rev_change"))
    )


def sample_points(
    projected_df: DataFrame, per_market: int = 200, seed: int = 0
) -> DataFrame:
    """Return a sample of `change_points` stratified by market and weighted to each market's size.

    Selects the plans with the lowest hashed IDs, so storage layout and row order have no effect.
    """
    points = change_points(projected_df, "plan_id", "market").filter(
        F.col("market").isNotNull()
    )
    hash_order = [F.xxhash64(F.lit(seed), "plan_id"), "plan_id"]
    sample_df = get_top_n_per_group(points, ["market"], hash_order, per_market)
    weight = F.greatest(F.col("count") / per_market, F.lit(1.0))
    sample_with_counts = sample_df.join(points.groupBy("market").count(), "market")
    return sample_with_counts.select(*points.columns, weight.alias("weight"))


def compute_lift_percentiles(projected_df: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of per-plan lift by market and channel."""
    percentiles = F.percentile_approx(
        "rev_change_abs", list(_LIFT_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        change_points(projected_df, *_GROUP_KEYS)
        .filter(all_not_null(_GROUP_KEYS))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_plans"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_LIFT_PERCENTILES)
            ],
        )
    )


def aggregate_lift_by_bucket(
    projected_df: DataFrame, buckets=RAISE_BUCKETS
) -> DataFrame:
    """Compute plan count, total and mean lift per bucket, excluding raises above the last one."""
    numbered_buckets = list(enumerate(buckets, start=1))
    bucket_no = F.coalesce(
        *[
            F.when(F.col("bid_change_pct") <= upper_bound, number)
            for number, (_, upper_bound) in numbered_buckets
        ]
    )
    lifts = (
        filter_raised_bids(projected_df)
        .groupBy(bucket_no.alias("bucket_no"))
        .agg(
            F.count("*").alias("n_plans"),
            F.sum("rev_change_abs").alias("rev_lift"),
            F.avg("rev_change_abs").alias("avg_lift"),
        )
    )
    bucket_labels = create_literal_df(
        projected_df.sparkSession,
        (
            {"bucket_no": number, "bid_bucket": label}
            for number, (label, _) in numbered_buckets
        ),
    )
    return bucket_labels.join(lifts, "bucket_no", "left").fillna(
        0, ["n_plans", "rev_lift"]
    )


def raised_bid_profile(projected_df: DataFrame) -> DataFrame:
    """Compute mean increase (percent), mean lift and count of raised bids by market and channel."""
    bubble_size = clamp_non_null(F.count("*") * BUBBLE_SCALE, *BUBBLE_LIMITS)
    return (
        filter_raised_bids(projected_df)
        .filter(all_not_null(_GROUP_KEYS))
        .groupBy(*_GROUP_KEYS)
        .agg(
            (100.0 * F.avg("bid_change_pct")).alias("avg_bid_change_pct"),
            F.avg("rev_change_abs").alias("avg_rev_lift"),
            F.count("*").alias("n_plans"),
            bubble_size.cast("int").alias("bubble_size"),
        )
    )


def build_lift_grid(profile: DataFrame) -> DataFrame:
    """Return mean lift from a `raised_bid_profile` for every market-channel pair, 0 if missing.

    Markets are ranked by the sum of their mean lifts. To parallelize the cross join, channels are
    hashed into blocks and each market is replicated to every block.
    """
    n_blocks = get_shuffle_partitions(profile.sparkSession)
    channels = profile.select(
        "channel", F.pmod(F.hash("channel"), F.lit(n_blocks)).alias("block")
    )
    markets = _rank_markets(profile).drop("lifts")
    return (
        markets.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        .join(channels.distinct(), "block")
        .join(profile, list(_GROUP_KEYS), "left")
        .select(
            *_GROUP_KEYS,
            F.coalesce("avg_rev_lift", F.lit(0.0)).alias("avg_rev_lift"),
            "market_rank",
        )
    )


def pivot_lift_by_channel(profile: DataFrame) -> DataFrame:
    """Return the `build_lift_grid` values with one column per channel, ordered by market rank."""
    channels = sorted(
        row.channel for row in profile.select("channel").distinct().collect()
    )
    channel_array = F.from_json(F.lit(json.dumps(channels)), "array<string>")
    lifts = F.transform(
        channel_array, lambda c: F.coalesce(F.try_element_at("lifts", c), F.lit(0.0))
    )
    return (
        _rank_markets(profile)
        .select("market", "market_rank", lifts.alias("lifts"))
        .orderBy("market_rank")
        .selectExpr(
            "market", *(f"get(lifts, {index})" for index in range(len(channels)))
        )
        .toDF("market", *make_unique_column_names(channels, ["market"]).values())
    )


def _rank_markets(profile: DataFrame) -> DataFrame:
    lifts = F.map_from_entries(F.collect_list(F.struct("channel", "avg_rev_lift")))
    totals = profile.groupBy("market").agg(
        lifts.alias("lifts"), F.sum("avg_rev_lift").alias("sum")
    )
    return rank_totals(totals, [], [F.desc("sum"), "market"], "market_rank")


def top_gaining_segments(projected_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the market, channel and device segments that gain most revenue from raised bids."""
    gains = (
        filter_raised_bids(projected_df)
        .filter(all_not_null(SEGMENT_COLUMNS))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.count("*").alias("n_plans"), F.sum("rev_change_abs").alias("rev_lift"))
        .filter(F.col("rev_lift") > 0)
    )
    top_segments = get_top_n_per_group(
        gains, [], [F.desc("rev_lift"), *SEGMENT_COLUMNS], limit
    )
    return top_segments.select("place", *gains.columns)
