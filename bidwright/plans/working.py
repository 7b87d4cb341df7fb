"""The cleaned table as the later stages use it: parsed once, with its periods found once."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators.splitting import SplitConditions, split_by_row
from bidwright.plans.load import read_stage_input
from bidwright.schema import require_columns
from bidwright.sources import files
from bidwright.sources.scratch import create_scratch_dir, scratch_scope

CLEANED_TABLE_DESCRIPTION = "the cleaned table"


class CleanedTable:
    """A stored cleaned table that several stages can share within one `scratch_scope`.

    CSV must be parsed whole to read any part of it, so on first use it is copied to Parquet, in
    date order within each file. Every later scan reads only its own columns and period.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._copy_path = f"{create_scratch_dir(spark)}/cleaned"

    @cached_property
    def rows(self) -> DataFrame:
        """The full table as a Parquet-backed DataFrame."""
        with scratch_scope(self.spark):
            df = read_stage_input(self.spark, self.path, CLEANED_TABLE_DESCRIPTION)
            if files.is_parquet(self.spark, self.path):
                return df
            sorted_df = df.sortWithinPartitions("date") if "date" in df.columns else df
            sorted_df.write.mode("overwrite").parquet(self._copy_path)
        return self.spark.read.schema(df.schema).parquet(self._copy_path)

    def for_one_pass(self) -> DataFrame:
        """Return all rows for a single scan, without creating a Parquet copy."""
        if "rows" in vars(self):
            return self.rows
        return read_stage_input(self.spark, self.path, CLEANED_TABLE_DESCRIPTION)

    @cached_property
    def periods(self) -> SplitConditions:
        """The filter conditions for the chronological 70/15/15 split."""
        return split_by_row(self.rows)

    def split(self, name: str) -> DataFrame:
        """Return the rows in the named split, including labels and dates."""
        return self.periods.select(self.rows, name)

    def require(self, *columns: str) -> None:
        """Raise an error if the table or any of the required columns is missing."""
        require_columns(self.rows, columns, CLEANED_TABLE_DESCRIPTION)


@contextmanager
def opened(
    spark: SparkSession, cleaned: "str | CleanedTable"
) -> Iterator[CleanedTable]:
    """The scratch scope of one stage, with its cleaned table given by path or already shared."""
    with scratch_scope(spark):
        yield CleanedTable(spark, cleaned) if isinstance(cleaned, str) else cleaned
