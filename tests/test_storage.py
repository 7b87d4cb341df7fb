"""Tests for table storage, versioning and scratch space."""

import csv
import datetime
import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from bidwright.errors import MissingInputError
from bidwright.sources import files, scratch
from bidwright.sources.ranged import RangePartitionedTable, upsert_rows
from bidwright.sources.tables import MANIFEST_FILE, read_table, write_csv, write_table
from bidwright.sources.versioned import AppendOnlyTable, VersionedTable
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import make_df, hour, values, write_lines


def pairs(spark, **entries):
    return make_df(spark, "key string, value int", entries.items())


def content(df) -> dict:
    return dict(values(df, "key", "value"))


@pytest.mark.parametrize(
    ("kind", "cells"),
    [
        (
            "string",
            [
                *EDGE_CASE_STRINGS,
                '""',
                "\\N",
                "\t",
                "a\r",
                "\r",
                "\N{BYTE ORDER MARK}x",
                "a\0b",
            ],
        ),
        ("double", [None, 0.1 + 0.2, -0.0, 5e-324, 1e23, math.inf, -math.inf]),
        ("bigint", [None, -(2**63), 2**63 - 1]),
        (
            "date",
            [None, datetime.date.min, datetime.date(1582, 10, 10), datetime.date.max],
        ),
        ("timestamp", [None, hour(7) + datetime.timedelta(microseconds=123_456)]),
    ],
)
def test_csv_round_trip_preserves_types_and_values(spark, tmp_path, kind, cells):
    records = [(cell, index, cell) for index, cell in enumerate(cells)]
    df = make_df(spark, f"first {kind}, number int, last {kind}", records)
    write_csv(df, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path))
    assert stored_df.dtypes == df.dtypes
    assert [
        tuple(r.values()) for r in stored_df.orderBy("number").toArrow().to_pylist()
    ] == records


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    texts = [text for text in EDGE_CASE_STRINGS if text is not None]
    write_csv(
        make_df(spark, "number int, text string", enumerate(texts)), str(tmp_path)
    )
    actual = {}
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as file:
            actual.update(
                {int(row["number"]): row["text"] for row in csv.DictReader(file)}
            )
    assert actual == dict(enumerate(texts))


def test_incomplete_table_is_rejected_and_can_be_overwritten(spark, tmp_path):
    write_table(pairs(spark, a=1), str(tmp_path), partition_by=["value"])
    (tmp_path / MANIFEST_FILE).unlink()
    with pytest.raises(MissingInputError, match="did not finish"):
        read_table(spark, str(tmp_path))
    write_csv(pairs(spark, b=2), str(tmp_path))
    assert content(read_table(spark, str(tmp_path))) == {"b": 2}


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_non_table_path(spark, tmp_path, target):
    notes_path = Path(write_lines(tmp_path / "notes.txt", "keep me"))
    with pytest.raises(ValueError, match="something else is there"):
        write_table(pairs(spark, a=1), str(tmp_path / target))
    assert notes_path.read_text() == "keep me\n"


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    files.require_disjoint_paths(spark, f"{tmp_path}/raw", f"{tmp_path}/raw_cleaned")
    for output_path in (
        f"{tmp_path}/raw",
        f"file://{tmp_path}/",
        f"{tmp_path}/raw/cleaned",
    ):
        with pytest.raises(ValueError, match="overlaps the input"):
            files.require_disjoint_paths(spark, f"{tmp_path}/raw", output_path)


def test_all_versions_remain_readable_after_upserts_and_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_pending_changes=2)
    history = [{"a": 1, "b": 1, "c": 1}]
    table.replace(pairs(spark, **history[0]))
    for upserts, deleted in [
        ({"a": 2}, "b"),
        ({"b": 3, "d": 3}, "a"),
        ({"d": 4}, "c"),
        ({}, "d"),
    ]:
        table.upsert(pairs(spark, **upserts), cleared=pairs(spark, **{deleted: 0}))
        history.append({k: v for k, v in history[-1].items() if k != deleted} | upserts)
    assert [content(table.read(version)) for version in range(len(history))] == history


def test_merge_io_stays_bounded_as_history_grows(spark, tmp_path):
    table = RangePartitionedTable(spark, str(tmp_path), "key", file_rows=40)
    expected = {}
    n_files_read = []

    def merge(entries: dict, version: int) -> None:
        batch_df = make_df(spark, "key bigint, value int", entries.items())

        def upsert_batch(stored_df):
            n_files_read.append(len(stored_df.inputFiles()) if stored_df else 0)
            return upsert_rows(
                stored_df, batch_df, batch_df.filter("value is not null"), "key"
            )

        table.merge(batch_df, upsert_batch, version)

    for version in range(40):
        # Insert ten new keys, update an old one, and delete one.
        entries = dict.fromkeys(
            [*range(10 * version, 10 * version + 10), 3 * version], version
        )
        merge(entries | {10 * version - 1: None}, version)
        expected.pop(10 * version - 1, None)
        expected |= entries
        written_files = Path(table.path, f"version-{version:08}").rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in written_files) <= 100
    merge({0: -1}, 39)
    assert content(table.read()) == expected and table.read(0).count() == 10
    assert max(n_files_read) <= 3 and 10 <= len(table.read().inputFiles()) <= 40


@pytest.mark.parametrize("kind", ["versioned", "append-only"])
def test_writes_are_atomic_and_idempotent(spark, tmp_path, kind):
    if kind == "versioned":
        table = VersionedTable(spark, str(tmp_path), ["key"])
        write_batch = table.upsert
    else:
        table = AppendOnlyTable(spark, str(tmp_path))
        write_batch = table.append
    write_batch(pairs(spark, a=1), version=0)
    write_batch(pairs(spark, lost=1), version=1)
    (max(tmp_path.iterdir()) / MANIFEST_FILE).unlink()
    assert content(table.read()) == {"a": 1}

    write_batch(pairs(spark, b=2), version=1)
    write_batch(pairs(spark, b=2), version=1)
    assert values(table.read(), "key", "value") == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="version 0 .* after version 1"):
        write_batch(pairs(spark, c=3), version=0)


def test_scratch_scope_uses_shared_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer = get_first_input_file(scratch.materialize(pairs(spark, a=1)))
    with scratch.scratch_scope(spark):
        inner = get_first_input_file(scratch.materialize(pairs(spark, b=2)))
        assert (
            inner.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner.exists()
        )
    assert outer.exists() and not inner.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
