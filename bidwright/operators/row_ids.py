"""Validate row IDs and distinguish source IDs from synthetic ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.errors import InvalidRowIdsError

_SYNTHETIC_ID_KEY = "invented"


def mark_synthetic_id(id_col: Column) -> Column:
    """Alias `id_col` as `row_id` and flag it as synthetic in metadata that persists on write."""
    return id_col.alias("row_id", metadata={_SYNTHETIC_ID_KEY: True})


def find_id_violation(df: DataFrame, id_col: Column | str = "row_id") -> str | None:
    """Return an error message if any ID is null or duplicated, otherwise None."""
    counts_df = df.select(id_col).toDF("id").groupBy("id").count()
    duplicate_id = F.min(F.when(F.col("count") > 1, F.col("id")))
    has_null, duplicate_id = counts_df.agg(
        F.bool_or(F.isnull("id")), duplicate_id
    ).first()
    if has_null:
        return "a row_id is null or not a whole number"
    return None if duplicate_id is None else f"the row_id {duplicate_id} repeats"


def require_unique_ids(df: DataFrame, description: str) -> None:
    """Raise unless every `row_id` is non-null and unique."""
    if violation := find_id_violation(df):
        raise InvalidRowIdsError(f"Cannot use {description}: {violation}")


def require_source_ids(df: DataFrame, description: str) -> None:
    """Raise if the IDs are synthetic, since external predictions would join to the wrong rows."""
    if df.schema["row_id"].metadata.get(_SYNTHETIC_ID_KEY):
        raise InvalidRowIdsError(
            f"Cannot pair outside predictions with {description}: "
            "its rows did not come with a unique row_id each"
        )
