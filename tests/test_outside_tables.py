"""Tests for stages that read external tables. All data faults are synthetic."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidwright.errors import MissingColumnsError, MissingInputError, InvalidRowIdsError
from bidwright.plans.clean import clean_stage
from bidwright.plans.load import read_stage_input
from bidwright.plans.recommend import estimates_stage
from bidwright.plans.split import split_stage
from bidwright.queries import stages_sql
from bidwright.sources.datasets import dataset_path
from bidwright.sources.tables import MANIFEST_FILE, read_table, write_csv
from tests.support import assert_matches_sql, make_df, run_sql, values, write_lines


def write_csv_files(table: pa.Table, folder: Path, n_files: int) -> str:
    """Distribute rows round-robin across CSV files, each with a different column order."""
    folder.mkdir()
    for index in range(n_files):
        columns = table.column_names[5 * index :] + table.column_names[: 5 * index]
        with (folder / f"part-{index}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(table.to_pylist()[::-1][index::n_files])
    return str(folder if n_files > 1 else folder / "part-0.csv")


@pytest.fixture(scope="module")
def cleaned(small_data) -> pa.Table:
    return run_sql(stages_sql.CLEANED_SNAPSHOTS, small_data)


@pytest.fixture
def recommend(spark, small_data, tmp_path):
    def run(cleaned_path: str) -> pa.Table:
        estimates_path = dataset_path(small_data, "vpc_estimates")
        estimates_stage(spark, cleaned_path, estimates_path, f"{tmp_path}/bids")
        return read_table(spark, f"{tmp_path}/bids").toArrow()

    return run


@pytest.mark.parametrize("form", ["parquet", "one file", "three files", "raw export"])
def test_recommendations_match_across_input_formats(
    spark, cleaned, recommend, small_data, tmp_path, form
):
    path = f"{tmp_path}/cleaned"
    if form == "parquet":
        pq.write_table(cleaned, path)
    elif form == "raw export":
        raw_table = pq.read_table(dataset_path(small_data, "ad_snapshots"))
        clean_stage(spark, write_csv_files(raw_table, tmp_path / "raw", 2), path)
    else:
        path = write_csv_files(cleaned, Path(path), 1 if form == "one file" else 3)
    assert_matches_sql(
        recommend(path), stages_sql.TEST_PERIOD_RECOMMENDATIONS, small_data
    )


@pytest.mark.parametrize(
    ("ids", "problem"),
    [([7, 7], "7 repeats"), ([7, None], "is null"), (None, "did not come with")],
)
def test_prediction_join_rejects_invalid_row_ids(
    cleaned, recommend, tmp_path, ids, problem
):
    table = cleaned.slice(0, 2).drop_columns("row_id")
    table = table.append_column("row_id", [ids]) if ids else table
    with pytest.raises(InvalidRowIdsError, match=problem):
        recommend(write_csv_files(table, tmp_path / "cleaned", 2))


def test_duplicate_ids_pass_cleaning_but_fail_prediction_join(
    spark, cleaned, recommend, tmp_path
):
    raw_path = write_csv_files(cleaned.take([0, 0]), tmp_path / "raw", 2)
    clean_stage(spark, raw_path, f"{tmp_path}/cleaned")
    assert len(set(values(read_table(spark, f"{tmp_path}/cleaned"), "row_id"))) == 2
    with pytest.raises(InvalidRowIdsError, match="did not come with"):
        recommend(f"{tmp_path}/cleaned")


def test_preserves_strings_and_infers_unknown_column_types(spark, tmp_path):
    names = [
        " a,b ",
        'say "hi"',
        "back\\slash\\",
        "NA",
        "two\r\nlines",
        "Türkiye",
        "#1",
        None,
    ]
    unknown_columns = {"share": [0.5] * 8, "tag": ["1", "x"] * 4}
    table = pa.table({"campaign": names, "row_id": range(8), **unknown_columns})
    actual_df = read_stage_input(
        spark, write_csv_files(table, tmp_path / "in", 2), "the table"
    )
    assert actual_df.orderBy("row_id").toArrow().to_pylist() == table.to_pylist()


def test_reports_columns_missing_from_one_file(spark, cleaned, tmp_path):
    folder = write_csv_files(cleaned.slice(0, 4), tmp_path / "cleaned", 2)
    columns = cleaned.drop_columns(["dow", "cost"]).column_names
    write_lines(Path(folder, "thin.csv"), ",".join(columns))
    with pytest.raises(MissingColumnsError, match="cost, dow"):
        split_stage(spark, folder, f"{tmp_path}/splits")


def test_rejects_extra_fields_and_incomplete_output(spark, tmp_path):
    with pytest.raises(ValueError, match="surplus fields"):
        read_stage_input(
            spark, write_lines(tmp_path / "a.csv", "row_id,cost", "1,2,3"), "it"
        )
    write_csv(make_df(spark, "row_id bigint", [(1,)]), f"{tmp_path}/own")
    (tmp_path / "own" / MANIFEST_FILE).unlink()
    with pytest.raises(MissingInputError, match="did not finish"):
        read_stage_input(spark, f"{tmp_path}/own", "it")
