"""Helpers for column references and literals whose names or values come from data."""

import datetime
import json
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | float


def column(value: Operand) -> Column:
    """Return a column by exact name (dots and backticks included), or a number as a literal."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return F.lit(value)


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal. Plain `lit` uses Java's legacy calendar, which fails on early years."""
    return F.lit(day and day.isoformat()).cast("date")


def map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a small, possibly empty map with string keys from a single literal."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode a row into one row per record. A record maps column names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def make_unique_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a unique column name not in `taken`, adding a numeric suffix on collision.

    Spark column names are case-insensitive, so after `Search`, `search` becomes `search_2`.
    """
    used_names = {"", *(name.lower() for name in taken)}
    unique_names = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names[name] = next(c for c in candidates if c.lower() not in used_names)
        used_names.add(unique_names[name].lower())
    return unique_names
