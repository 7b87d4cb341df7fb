"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import datetime
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bidwright.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Synthetic defaults for a typical snapshot. Each test overrides only the fields it exercises.
DEFAULT_ROW = {
    "date": datetime.date(2025, 4, 9),
    "market": "UK",
    "channel": "search",
    "device": "mobile",
    "campaign": "lamps",
    "ad_group": "desk lamps",
    "match_type": "exact",
    "query_theme": "generic",
    "product_category": "lighting",
    "season_flag": "regular",
    "experiment_group": "control",
    "impressions": 1000,
    "clicks": 100,
    "cost": 50.0,
    "conversions": 10.0,
    "revenue": 201.0,
    "quality_score": 7.0,
    "bid_old": 1.0,
    "bid_cap_min": 0.1,
    "bid_cap_max": 5.0,
    "target_cpa": 10.0,
    "target_roas": 3.0,
    "value_per_click_pred": 2.0,
    "bid_new": 1.0,
    "reported_at": datetime.datetime(2025, 4, 10, tzinfo=datetime.timezone.utc),
    "scored_at": datetime.datetime(2025, 4, 8, tzinfo=datetime.timezone.utc),
}
_ID_COLUMNS = ("row_id", "update_id", "estimate_id", "plan_id", "line_id")


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return datetime.date(2025, 1, 1) + datetime.timedelta(days=day_number - 1)


def hour(offset_hours: float) -> datetime.datetime:
    """Return the timestamp `offset_hours` hours after 2025-01-01 00:00 UTC."""
    start = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    return start + datetime.timedelta(hours=offset_hours)


def make_arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples and a "name type, ..." schema string."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    rows = [
        dict(zip(names, r, strict=True)) if isinstance(r, tuple) else r for r in records
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from the result of `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_standard_table(name: str, overrides: Iterable[Mapping]) -> pa.Table:
    """Build a standard table from default values and per-row overrides, with IDs starting at 1."""
    records = [
        {**DEFAULT_ROW, **dict.fromkeys(_ID_COLUMNS, row_id), **row_overrides}
        for row_id, row_overrides in enumerate(overrides, start=1)
    ]
    return make_arrow_table(TABLE_SCHEMAS[name], records)


def table(spark: SparkSession, name: str, overrides: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from the result of `make_standard_table`."""
    return spark.createDataFrame(make_standard_table(name, overrides))


def make_export_records(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one record per export line from a mapping of file names to lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_data_dir(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to `folder` as Parquet and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    """Write a UTF-8 text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def written_plans(mode: str = "formatted") -> Iterator[list[str]]:
    """Capture the query plan of every write within the context, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_query_plan(df, mode))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def started_together(
    tasks: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run tasks in a thread pool, since running small queries serially leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        yield {key: pool.submit(task) for key, task in tasks.items()}
        pool.shutdown(cancel_futures=True)


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect `columns` as tuples (scalars for one column), sorted by `by` or else `columns`."""
    rows = df.orderBy(by or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match DuckDB's result, ignoring row order and float rounding."""
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_records(actual), _sorted_records(expected)):
        differences = {
            n: (row[n], expected_row[n])
            for n in row
            if not _values_match(row[n], expected_row[n])
        }
        assert not differences, f"{differences} in {row}"


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(getattr(f.type, "value_type", f.type))) for f in arrow_table.schema
    ]


def _sorted_records(arrow_table: pa.Table) -> list[dict]:
    sort_keys = [
        f.name
        for f in arrow_table.schema
        if f.type != pa.float64() and not pa.types.is_list(f.type)
    ]
    return arrow_table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
