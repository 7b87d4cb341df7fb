"""Simulation of bid paths when the policy is applied daily to its previous recommendation.

A step maps a bid to `min(max(bid * ratio, low), high)`. Steps are closed under composition, so a
path of any length can be computed with a parallel prefix scan: compose each block into one step,
scan the composed steps to find each block's starting bid, then scan within each block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.numeric import clamp_non_null
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.groups import split_by_group_size
from bidwright.operators.ranking import with_group_row_number
from bidwright.schema import BID_COLUMNS, PLACEMENT_COLUMNS
from bidwright.sources.scratch import materialize

BLOCK_STEPS = 512
_CHUNK_STEPS = 24

# Prevents overflow and underflow in long products of ratios; the bid caps bind well before this.
_RATIO_RANGE = (1e-300, 1e300)


def compound_bids(
    recommendations: DataFrame, block_size: int = BLOCK_STEPS
) -> DataFrame:
    """Compound each placement's bid from its first `bid_old` through all its `ratio_capped` steps.

    Returns `row_id`, `step`, `ratio_capped`, `bid_before` and `bid_after` for every row that has
    all inputs. No task holds more than `block_size` rows of a placement at once.
    """
    if block_size < 2:
        raise ValueError("A block must have at least two steps")
    required_columns = [*PLACEMENT_COLUMNS, "date", "ratio_capped", *BID_COLUMNS]
    steps = materialize(
        recommendations.filter(all_not_null(required_columns)).select(
            *PLACEMENT_COLUMNS,
            F.struct("date", "row_id").alias("at"),
            F.col("ratio_capped").alias("ratio"),
            F.col("bid_cap_min").alias("low"),
            F.col("bid_cap_max").alias("high"),
            F.col("bid_old").alias("start"),
        )
    )
    return _compute_bid_paths(steps, block_size).select(
        "at.row_id",
        "step",
        F.col("ratio").alias("ratio_capped"),
        "bid_before",
        "bid_after",
    )


def _compute_bid_paths(steps: DataFrame, block_size: int) -> DataFrame:
    """Number each placement's steps in `at` order and add the bid before and after each."""
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("at", "ratio", "low", "high", "start"))
    )
    initial_bid = F.col("steps")[0]["start"]
    groups = split_by_group_size(steps, PLACEMENT_COLUMNS, block_size)
    small_group_steps = groups.small.groupBy(*PLACEMENT_COLUMNS).agg(
        sorted_steps.alias("steps")
    )
    small_group_paths = _expand_blocks(small_group_steps, initial_bid, F.lit(0))
    if groups.large is None:
        return small_group_paths

    numbered_steps = with_group_row_number(
        groups.large, PLACEMENT_COLUMNS, ["at"], "step", groups.largest
    )
    block_no = F.floor((F.col("step") - 1) / block_size).alias("block_no")
    blocks = materialize(
        numbered_steps.groupBy(*PLACEMENT_COLUMNS, block_no).agg(
            sorted_steps.alias("steps")
        )
    )
    composed_steps = blocks.withColumn("leap", _compose_steps(F.col("steps"))).select(
        *PLACEMENT_COLUMNS,
        F.col("block_no").alias("at"),
        "leap.*",
        initial_bid.alias("start"),
    )
    block_start_bids = _compute_bid_paths(
        materialize(composed_steps), block_size
    ).select(
        *PLACEMENT_COLUMNS,
        F.col("at").alias("block_no"),
        F.col("bid_before").alias("entry"),
    )
    blocks_with_bids = blocks.join(block_start_bids, [*PLACEMENT_COLUMNS, "block_no"])
    return small_group_paths.unionByName(
        _expand_blocks(blocks_with_bids, F.col("entry"), F.col("block_no") * block_size)
    )


def _apply_step(bid: Column, step: Column) -> Column:
    return clamp_non_null(bid * step["ratio"], step["low"], step["high"])


def _compose_steps(steps: Column) -> Column:
    """Compose `steps` into a single step equivalent to applying them in order."""

    def build_step(ratio: Column, low: Column, high: Column) -> Column:
        return F.struct(ratio.alias("ratio"), low.alias("low"), high.alias("high"))

    return F.aggregate(
        steps,
        build_step(F.lit(1.0), F.lit(float("-inf")), F.lit(float("inf"))),
        lambda acc, step: build_step(
            clamp_non_null(acc["ratio"] * step["ratio"], *_RATIO_RANGE),
            _apply_step(acc["low"], step),
            _apply_step(acc["high"], step),
        ),
    )


def _accumulate_bids(steps: Column, initial_bid: Column) -> Column:
    """Return an array of `initial_bid` followed by the bid after each step.

    Appending to an array copies it, so bids are accumulated in small chunks and then concatenated.
    """

    def append_bid(bids: Column, step: Column) -> Column:
        return F.array_append(bids, _apply_step(F.element_at(bids, -1), step))

    def append_chunk(path: Column, chunk_start: Column) -> Column:
        chunk = F.aggregate(
            F.slice(steps, chunk_start, _CHUNK_STEPS), F.slice(path, -1, 1), append_bid
        )
        return F.concat(path, F.slice(chunk, 2, _CHUNK_STEPS))

    chunk_starts = F.sequence(F.lit(1), F.size(steps), F.lit(_CHUNK_STEPS))
    return F.aggregate(chunk_starts, F.array(initial_bid), append_chunk)


def _expand_blocks(
    blocks: DataFrame, initial_bid: Column, step_offset: Column
) -> DataFrame:
    n_steps = F.size("steps")
    transitions = F.arrays_zip(
        "steps",
        F.slice("bids", 1, n_steps).alias("bid_before"),
        F.slice("bids", 2, n_steps).alias("bid_after"),
    )
    return (
        blocks.withColumn("bids", _accumulate_bids(F.col("steps"), initial_bid))
        .select("*", F.posexplode(transitions).alias("position", "move"))
        .select(
            *PLACEMENT_COLUMNS,
            (step_offset + F.col("position") + 1).cast("bigint").alias("step"),
            "move.steps.at",
            "move.steps.ratio",
            "move.bid_before",
            "move.bid_after",
        )
    )
