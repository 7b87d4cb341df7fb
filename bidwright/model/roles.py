"""Infer each column's role in the model. The schema is open: unknown columns become features."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from bidwright.functions.marketing import RATIO_FEATURES
from bidwright.schema import (
    METADATA_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
)

CATEGORICAL, NUMERIC = "categorical", "numeric"

# Dimensions treated as categorical even when an export encodes them as numbers.
ALWAYS_CATEGORICAL = tuple(
    name for name in TEXT_COLUMNS if name not in ("campaign", "ad_group")
)
# Same-day outcomes. The labels are derived from them, so they cause target leakage.
OUTCOME_FEATURES = (*MEASURE_COLUMNS, *RATIO_FEATURES)


@dataclass(frozen=True)
class FeatureRoles:
    """The model's input columns."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, exclude: Iterable[str] = ()) -> "FeatureRoles":
        """Infer roles from data types, skipping the date, label, metadata and `exclude` columns."""
        excluded_cols = {"date", *LABEL_COLUMNS, *METADATA_COLUMNS, *exclude}
        dtypes = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in excluded_cols
        }
        numeric_cols = tuple(
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, (NumericType, BooleanType))
            and name not in ALWAYS_CATEGORICAL
        )
        return cls(
            tuple(name for name in dtypes if name not in numeric_cols), numeric_cols
        )

    def by_name(self) -> dict[str, str]:
        """Map each feature name to its role, in feature vector order."""
        return {
            **dict.fromkeys(self.categorical, CATEGORICAL),
            **dict.fromkeys(self.numeric, NUMERIC),
        }


def infer_feature_role(name: Column, is_text: Column) -> Column:
    """Build an expression that applies the `FeatureRoles` rules to rows of column metadata."""
    return (
        F.when(name == "date", "time")
        .when(name.isin(*LABEL_COLUMNS), "label")
        .when(is_text | name.isin(*ALWAYS_CATEGORICAL), CATEGORICAL)
        .otherwise(NUMERIC)
    )
