"""Column names and declared schemas of the campaign tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from bidwright.errors import MissingColumnsError

SEGMENT_COLUMNS = ("market", "channel", "device")
# A placement is the grain at which bids are set.
PLACEMENT_COLUMNS = (*SEGMENT_COLUMNS, "campaign", "ad_group", "match_type")
TARGETING_COLUMNS = (*PLACEMENT_COLUMNS, "query_theme", "product_category")
TEXT_COLUMNS = (*TARGETING_COLUMNS, "season_flag", "experiment_group")

COUNT_COLUMNS = ("impressions", "clicks")
MEASURE_COLUMNS = (*COUNT_COLUMNS, "cost", "conversions", "revenue")
BID_COLUMNS = ("bid_old", "bid_cap_min", "bid_cap_max")
NUMERIC_COLUMNS = (
    *MEASURE_COLUMNS,
    "quality_score",
    *BID_COLUMNS,
    "target_cpa",
    "target_roas",
)

# The standard columns of a daily campaign snapshot.
SNAPSHOT_COLUMNS = ("date", *TEXT_COLUMNS, *NUMERIC_COLUMNS)
# A snapshot missing any of these cannot be attributed or measured.
REQUIRED_COLUMNS = (*SEGMENT_COLUMNS, *COUNT_COLUMNS)

LABEL_COLUMNS = ("value_per_click", "roas_calc")
# Row identifier and lineage columns. These are never used as model features.
METADATA_COLUMNS = (
    "row_id",
    "source_row_id",
    "file_name",
    "line_no",
    "update_id",
    "reported_at",
    "split",
)

SPLITS = ("train", "valid", "test")


def _to_ddl(*column_names: str) -> str:
    def get_sql_type(name: str) -> str:
        if name == "date":
            return "date"
        if name in TEXT_COLUMNS:
            return "string"
        return "bigint" if name in COUNT_COLUMNS else "double"

    return ", ".join(f"{name} {get_sql_type(name)}" for name in column_names)


TABLE_SCHEMAS = {
    "ad_snapshots": f"row_id bigint, {_to_ddl(*SNAPSHOT_COLUMNS)}",
    "snapshot_updates": (
        f"update_id bigint, reported_at timestamp, row_id bigint, {_to_ddl(*SNAPSHOT_COLUMNS)}"
    ),
    "vpc_estimates": (
        "estimate_id bigint, row_id bigint, scored_at timestamp, value_per_click_pred double"
    ),
    "bid_plans": (
        f"plan_id bigint, {_to_ddl('date', *TARGETING_COLUMNS, *MEASURE_COLUMNS)}, "
        f"{_to_ddl('value_per_click_pred', *BID_COLUMNS, 'bid_new')}"
    ),
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "bid_scenarios": "scenario string, elasticity double, vpc_bonus double, cvr_bonus double",
    "header_aliases": "header_name string, standard_name string, divisor double",
}


def require_columns(
    df: DataFrame, column_names: Iterable[str], description: str
) -> None:
    """Fail fast with an error listing all of the `column_names` missing from `df`."""
    present = set(df.columns)
    missing = [name for name in column_names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {description}: {', '.join(missing)}"
        )
