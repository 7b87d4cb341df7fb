"""Category levels learnt from the training period.

Campaign and ad group cardinality grows with the data, so levels are stored in a lookup table and
joined to the input. MLlib's `StringIndexer` would collect them all to the driver instead. Values
are matched exactly, and null is treated as its own level.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.columns import column, map_literal, explode_records
from bidwright.functions.numeric import total
from bidwright.operators.frames import create_literal_df
from bidwright.operators.lookup import Lookup, estimate_row_bytes
from bidwright.schema import SPLITS
from bidwright.session import get_broadcast_threshold
from bidwright.sources import files
from bidwright.sources.package import ship_package
from bidwright.sources.scratch import materialize_with_metrics
from bidwright.sources.tables import read_table, write_table

CODES_COL = "_codes"
_MAX_INLINE_BYTES = 8192
# A non-broadcast join would shuffle and sort the full, wide rows once per categorical column.
_BROADCAST_BYTES = 16 << 20


def per_level(
    rows: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each level of each categorical column in one pass, also grouping by `within`.

    The result has `column_no`, `column_name`, `level` and `n_rows` in addition to the aggregates.
    """
    values = F.array(*[column(name).cast("string") for name in columns]).cast(
        "array<string>"
    )
    names = F.lit(list(columns)).cast("array<string>")
    return (
        rows.select("*", F.posexplode(values).alias("_column_no", "_level"))
        .groupBy(
            F.col("_column_no").alias("column_no"),
            F.col("_level").alias("level"),
            *within,
        )
        .agg(F.count("*").alias("n_rows"), *aggregates)
        .withColumn("column_name", names[F.col("column_no")])
    )


@dataclass(frozen=True)
class LevelCodes:
    """A materialized `per_level` table with a `code`, and each column's lookup size in bytes."""

    table: DataFrame
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> "LevelCodes":
        """Materialize the table and estimate the lookup size of each categorical column."""
        row_bytes = estimate_row_bytes(table.select("level", "code"))
        size_exprs = {
            f"size_{i}": total(F.when(F.col("column_name") == name, row_bytes))
            for i, name in enumerate(columns)
        }
        materialized_df, metrics = materialize_with_metrics(table, **size_exprs)
        return cls(
            materialized_df,
            {name: metrics[key] for name, key in zip(columns, size_exprs)},
        )

    def encode(
        self, rows: DataFrame, combine: Callable[..., Column] = F.array
    ) -> DataFrame:
        """Add `_codes`: the code for each categorical column in order, null for unseen values.

        `combine` merges the codes into a single column.
        """
        encoded_df, codes = rows, []
        for i, (name, n_bytes) in enumerate(self.n_bytes.items()):
            if name in self._inline_codes:
                codes.append(self._inline_codes[name])
                continue
            join_key = column(name).cast("string").alias("_level")
            code_col = f"_code_{i}"
            levels_df = (
                self._coded(name).select("level", "code").toDF("_level", code_col)
            )
            lookup = Lookup(levels_df, ["_level"], n_bytes, _BROADCAST_BYTES)
            encoded_df = lookup.join(
                encoded_df.select("*", join_key), key_source=rows.select(join_key)
            )
            encoded_df = encoded_df.drop("_level")
            codes.append(F.col(code_col))
        return encoded_df.select(
            *map(column, rows.columns), combine(*codes).alias(CODES_COL)
        )

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """Broadcast each column's levels and code matrix (one row per level, then a zero row).

        Returns None if any column exceeds the size limit or broadcasting is disabled.
        """
        spark = self.table.sparkSession
        if (
            get_broadcast_threshold(spark) < 0
            or max(self.n_bytes.values(), default=0) > _BROADCAST_BYTES
        ):
            return None
        ship_package(spark)
        table = self.table.select("column_name", "level", "code").toArrow()
        lookups = []
        for name in self.n_bytes:
            levels = table.filter(pc.field("column_name") == name)
            codes = (
                pc.list_flatten(levels["code"])
                .to_numpy()
                .astype(float)
                .reshape(len(levels), -1)
            )
            lookups.append(
                (levels["level"].combine_chunks(), np.pad(codes, [(0, 1), (0, 0)]))
            )
        return spark.sparkContext.broadcast(lookups)

    def _coded(self, *names: str) -> DataFrame:
        return self.table.filter(F.col("column_name").isin(*names))

    @cached_property
    def _inline_codes(self) -> dict[str, Column]:
        """Encode low-cardinality columns with a map literal to avoid a join."""
        code_maps = {
            name: {}
            for name, n_bytes in self.n_bytes.items()
            if n_bytes <= _MAX_INLINE_BYTES
        }
        # Spark map lookups are linear scans, so put the most frequent levels first.
        for row in sorted(
            self._coded(*code_maps).collect(), key=lambda row: -row.n_rows
        ):
            code_maps[row.column_name][row.level] = row.code
        code_type = dict(self.table.dtypes)["code"]

        def build_code_expr(name: str, codes: dict) -> Column:
            null_code = F.lit(codes.pop(None, None)).cast(code_type)
            value = column(name).cast("string")
            mapped_code = F.try_element_at(map_literal(codes, code_type), value)
            return F.when(value.isNull(), null_code).otherwise(mapped_code)

        return {name: build_code_expr(name, codes) for name, codes in code_maps.items()}

    def save(self, path: str) -> None:
        """Write the levels to `path`, overwriting any existing ones."""
        write_table(self.table, f"{path}/codes")
        files.write_json(
            self.table.sparkSession, f"{path}/sizes.json", dict(self.n_bytes)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelCodes":
        """Load the levels written by `save`."""
        table = read_table(spark, f"{path}/codes", "the category levels")
        return cls(table, files.read_json(spark, f"{path}/sizes.json"))


def find_unseen_categories(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the levels unseen in training, and their rows, per holdout split and column."""
    train_split, *holdout_splits = SPLITS
    counts_df = per_level(
        split_df,
        columns,
        *[F.count_if(F.col("split") == name).alias(name) for name in SPLITS],
    )
    column_names_df = create_literal_df(
        split_df.sparkSession, ({"column_name": c} for c in columns)
    )
    is_unseen = F.col(train_split) == 0
    split_metrics = (
        {
            "split": name,
            "n_train_levels": F.count_if(~is_unseen),
            "n_rows": total(name),
            "n_unseen_levels": F.count_if(is_unseen & (F.col(name) > 0)),
            "n_unseen_rows": total(F.when(is_unseen, F.col(name))),
        }
        for name in holdout_splits
    )
    report_df = (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(explode_records(split_metrics))
    )
    return report_df.select("split", *report_df.drop("split").columns)
