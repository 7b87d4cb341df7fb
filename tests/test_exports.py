"""Tests for reading CSV exports from disk. The malformed lines are synthetic test data."""

import gzip

import pytest

from bidwright.errors import MissingInputError
from bidwright.operators import exports
from bidwright.plans import load
from bidwright.plans.clean import clean_and_write
from bidwright.sources.export_files import read_export_lines
from bidwright.sources.tables import read_table
from tests.support import (
    make_export_records,
    session_settings,
    table,
    values,
    write_lines,
)

HEADER = "market,channel,device,impressions,clicks"
RECORD = "UK,search,mobile,10,2"


def make_export_lines_df(spark, **files):
    return table(spark, "export_lines", make_export_records(files))


def test_line_numbers_are_preserved_across_file_splits(any_spark, tmp_path):
    lines_by_file = {
        "big.csv": [f"line {i}" * (i % 4) for i in range(2000)],
        "older/big.csv": ["one", "two"],
        "50% + tax.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / name, *lines)
    with session_settings(any_spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_export_lines(any_spark, str(tmp_path))
    expected = sorted(
        tuple(record.values()) for record in make_export_records(lines_by_file)
    )
    assert values(lines, "file_name", "line_no", "line_text") == expected


def test_reads_gzip_file_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "export.csv.gz"
    path.write_bytes(
        gzip.compress("market,cost\r\nNA,1.5\r\nTürkiye,\r\n".encode("utf-8-sig"))
    )
    records_df = load.read_raw(spark, str(path))
    assert values(records_df, "file_name", "market", "cost") == [
        ("export.csv.gz", "NA", 1.5),
        ("export.csv.gz", "Türkiye", None),
    ]


@pytest.mark.parametrize("name", ["", "absent"])
def test_empty_or_missing_directory_raises_error_with_path(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match=tmp_path.name):
        read_export_lines(spark, str(tmp_path / name))


def test_load_maps_columns_by_name_keeps_extras_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines_df = make_export_lines_df(
        spark,
        a=["cost,market,note", '3,"U,K",hello', "4,DE,,surplus", '5,"FR', "n/a"],
        b=["", "market,cost,cost", "SE,6,7"],
    )
    load.load_exports(lines_df, str(tmp_path))
    records_df = read_table(spark, f"{tmp_path}/{load.RECORDS}")
    assert values(
        records_df, "market", "cost", "extras", by=["file_name", "line_no"]
    ) == [
        ("U,K", 3, {"note": "hello"}),
        (None, None, {"note": None}),
        ("SE", 6, {}),
    ]
    quarantine_df = read_table(spark, f"{tmp_path}/{load.QUARANTINE}")
    assert values(quarantine_df, "line_no", "line_text") == [
        (3, "4,DE,,surplus"),
        (4, '5,"FR'),
    ]


def test_preview_skips_long_runs_of_malformed_lines(spark):
    lines_df = make_export_lines_df(
        spark, a=["x", "first", *['"broken'] * 300, *map(str, range(100))]
    )
    preview_df = exports.preview(lines_df)
    assert values(preview_df, "line_text", by="record_no") == [
        "first",
        "0",
        "1",
        "2",
        "3",
    ]
    assert set(values(preview_df, "n_rows")) == {101}


def test_extra_columns_get_inferred_types_and_unique_names(spark):
    lines_df = make_export_lines_df(
        spark,
        a=[
            f"{HEADER},share,Market,row_id,unused",
            f"{RECORD},0.5,1,7,",
            "UK,,,,,text,,,dropped",
        ],
        b=[f"{HEADER},Market", f"{RECORD},north"],
    )
    raw_df = exports.with_row_ids(load.parse_export_snapshots(lines_df))
    extra_dtypes = {
        name: dtype
        for name, dtype in raw_df.dtypes
        if name in exports.get_source_header_names(raw_df)
    }
    assert extra_dtypes == {
        "Market_2": "string",
        "source_row_id": "string",
        "share": "double",
        "unused": "double",
    }
    assert exports.get_empty_extra_columns(raw_df) == ["unused"]
    assert exports.get_source_header_names(raw_df)["Market_2"] == "Market"
    assert values(raw_df, "file_name", "line_no", by="row_id") == [
        ("a", 2),
        ("a", 3),
        ("b", 2),
    ]


def test_preserves_thousands_of_extra_columns(spark, tmp_path):
    extra_headers = ",".join(f"extra {i}" for i in range(2001))
    lines_df = make_export_lines_df(
        spark, a=[f"{HEADER},{extra_headers}", f"{RECORD},4"], b=[HEADER, RECORD]
    )
    clean_and_write(load.parse_export_snapshots(lines_df), str(tmp_path))
    stored_df = read_table(spark, str(tmp_path))
    assert values(stored_df, "extra 0", "extra 2000", by="file_name") == [
        (4, None),
        (None, None),
    ]
