"""One-hot encoding for estimators that support no other categorical input."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bidwright.functions.numeric import zero_if_missing
from bidwright.model.levels import CODES_COL, LevelCodes, per_level
from bidwright.operators.ranking import with_group_row_number
from bidwright.sources.tables import write_table

# The type tag that marks a serialised MLlib vector as sparse.
_SPARSE_VECTOR_TYPE = 0


def fit_one_hot_index(train_df: DataFrame, columns: Sequence[str]) -> LevelCodes:
    """Index all training levels from 0, ordered by column, then by code point with nulls last."""
    levels_df = per_level(train_df, columns)
    indexed_df = with_group_row_number(
        levels_df, [], ["column_no", F.asc_nulls_last("level")], "code"
    )
    return LevelCodes.of(
        indexed_df.withColumn("code", (F.col("code") - 1).cast("int")), columns
    )


def with_one_hot_indices(df: DataFrame, level_codes: LevelCodes) -> DataFrame:
    """Add `hot_slots` (indices of the row's known levels) and `n_slots` (total level count)."""
    return (
        level_codes.encode(df)
        .withColumn("hot_slots", F.array_compact(CODES_COL))
        .withColumn("n_slots", F.lit(level_codes.table.count()))
        .drop(CODES_COL)
    )


def write_model_input(
    encoded_df: DataFrame,
    numeric_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    path: str,
) -> None:
    """Write `passthrough_cols` and `features`: one-hot values, then numerics with missing as 0.

    The vector is written in MLlib's sparse layout and reads back as an MLlib vector. Unlike
    `VectorAssembler`, this needs no per-slot metadata in the schema.
    """
    n_slots = F.col("n_slots")
    numeric_indices = F.array(
        *[n_slots + offset for offset in range(len(numeric_cols))]
    )
    ones = F.array_repeat(F.lit(1.0), F.size("hot_slots"))
    features = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        (n_slots + len(numeric_cols)).alias("size"),
        F.concat("hot_slots", numeric_indices).alias("indices"),
        F.concat(ones, F.array(*map(zero_if_missing, numeric_cols))).alias("values"),
    )
    output_df = encoded_df.select(*passthrough_cols, features.alias("features"))
    vector_schema = StructType(
        [*output_df.schema[:-1], StructField("features", VectorUDT())]
    )
    write_table(output_df, path, read_as=vector_schema)
