"""A small synthetic dataset with a high rate of edge-case values.

The keys are skewed: a third of the snapshots share one placement and date, a third of the updates
and estimates share one `row_id`, and a third of the export lines come from one file.
"""

import csv
import io
import math
import random

import pyarrow as pa

from bidwright.schema import (
    COUNT_COLUMNS,
    NUMERIC_COLUMNS,
    PLACEMENT_COLUMNS,
    SNAPSHOT_COLUMNS,
    TEXT_COLUMNS,
)
from tests.support import (
    DEFAULT_ROW,
    day,
    make_export_records,
    hour,
    make_standard_table,
)

N_SNAPSHOTS = 600

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "uk",
    " UK",
    "Search",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "#note",
    "two\nlines",
    "cr\r\nlf",
    "a.b`c",
    "décor",
    "de\N{COMBINING ACUTE ACCENT}cor",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\U0001f6d2",
    "x" * 2000,
)
EDGE_CASE_DOUBLES = (None, math.nan, 0.0, -0.0, -1.0, -7.25, 1e-9, 1e7)
EDGE_CASE_COUNTS = (None, 0, -1, -5, 10**9)
EDGE_CASE_NUMBER_FIELDS = (
    "",
    " 47 ",
    "+3",
    ".5",
    "1e2",
    "-1.5E-1",
    "1d",
    "0x10",
    "1_0",
    "n/a",
    "NaN",
    "inf",
    "-Infinity",
    "12%",
    "1,204.50",
    "99999999999999999999",
    "\N{ARABIC-INDIC DIGIT THREE}",
)
EDGE_CASE_DATE_FIELDS = (
    "",
    "2025-02-30",
    "2025-1-5",
    "0000-01-01",
    "14/03/2025",
    " 2025-01-05",
    "total",
)

ALIASES = (
    ("Day", "date", 1.0),
    ("Region", "market", 1.0),
    ("Spend, cents", "cost", 100.0),
    ("Taps", "clicks", 1.0),
)


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), N_SNAPSHOTS + 48)]
    snapshot_ids = row_ids[:N_SNAPSHOTS]
    orphan_ids = row_ids[N_SNAPSHOTS:]

    def sample_skewed_row_id(candidates: list[int]) -> int:
        return (
            snapshot_ids[5]
            if rng.random() < 1 / 3
            else rng.choice(candidates + orphan_ids)
        )

    updates = [
        {
            **_random_snapshot(rng),
            "update_id": update_id,
            "row_id": sample_skewed_row_id(snapshot_ids[:150]),
            "reported_at": hour(rng.randrange(200) * 11.5),
        }
        for update_id in range(-10, 400)
    ]
    estimates = [
        {
            "estimate_id": estimate_id,
            "row_id": sample_skewed_row_id(snapshot_ids),
            "value_per_click_pred": _maybe_edge_case(
                rng, rng.uniform(0.5, 4), EDGE_CASE_DOUBLES
            ),
        }
        for estimate_id in range(2000)
    ]
    table_records = {
        "ad_snapshots": [
            {**_random_snapshot(rng), "row_id": row_id} for row_id in snapshot_ids
        ],
        "snapshot_updates": updates + rng.choices(updates, k=40),
        "vpc_estimates": estimates + rng.choices(estimates, k=100),
        "bid_plans": [_random_plan(rng) for _ in range(400)],
        "export_lines": make_export_records(_random_export_files(rng)),
        "bid_scenarios": [
            {
                "scenario": name,
                "elasticity": elasticity,
                "vpc_bonus": bonus,
                "cvr_bonus": 1 / bonus,
            }
            for name, elasticity, bonus in (
                ("a", 0.5, 1.0),
                ("A", 0.5, 1.3),
                ("b/c", 1.7, 0.6),
            )
        ],
        "header_aliases": [
            {"header_name": header, "standard_name": standard, "divisor": divisor}
            for header, standard, divisor in ALIASES
        ],
    }
    for records in table_records.values():
        rng.shuffle(records)
    return {
        name: make_standard_table(name, records)
        for name, records in table_records.items()
    }


def _maybe_edge_case(rng: random.Random, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else value


def _random_snapshot(rng: random.Random) -> dict:
    row = {
        "date": _maybe_edge_case(
            rng, day(rng.randrange(1, 120, 3)), (None, day(-200), day(330))
        )
    }
    for name in TEXT_COLUMNS:
        row[name] = _maybe_edge_case(
            rng, rng.choice([DEFAULT_ROW[name], "treatment"]), EDGE_CASE_STRINGS
        )
    if rng.random() < 1 / 3:
        row.update(
            {name: DEFAULT_ROW[name] for name in PLACEMENT_COLUMNS}, date=day(100)
        )
    for name in NUMERIC_COLUMNS:
        value = DEFAULT_ROW[name] * rng.uniform(0.5, 1.5)
        if name in COUNT_COLUMNS:
            row[name] = _maybe_edge_case(rng, round(value), EDGE_CASE_COUNTS)
        else:
            row[name] = _maybe_edge_case(rng, round(value, 2), EDGE_CASE_DOUBLES)
    return row


def _random_plan(rng: random.Random) -> dict:
    row = _random_snapshot(rng)
    bid_ratio = rng.choice(
        [0.5, 0.8, 1.0, 1.05, 1.1, 1.2, 1.35, 1.5, 2.0, 2.5, rng.uniform(0.7, 1.6)]
    )
    row["bid_new"] = _maybe_edge_case(
        rng, (row["bid_old"] or 1.0) * bid_ratio, EDGE_CASE_DOUBLES
    )
    row["value_per_click_pred"] = _maybe_edge_case(
        rng, rng.uniform(0.1, 3), EDGE_CASE_DOUBLES
    )
    if row["date"] and row["date"] < day(40):
        row["date"] = day(rng.randrange(40, 110))
    return row


def _random_export_files(rng: random.Random) -> dict[str, list[str]]:
    alias_to_column = {header: standard for header, standard, _ in ALIASES}

    def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        return buffer.getvalue()

    def make_field(name: str, row: dict) -> str:
        name = alias_to_column.get(name, name)
        if name == "share":
            return rng.choice(["", "0.25", "7"])
        value = "" if row.get(name, "note") is None else str(row.get(name, "note"))
        if name == "date":
            return _maybe_edge_case(rng, value, EDGE_CASE_DATE_FIELDS)
        if name in NUMERIC_COLUMNS:
            return _maybe_edge_case(rng, value, EDGE_CASE_NUMBER_FIELDS)
        return value.replace("\n", " ").replace("\r", " ")

    def make_export(headers, n_records: int, quoting=csv.QUOTE_MINIMAL) -> list[str]:
        lines = [format_csv_line(headers, quoting)]
        for _ in range(n_records):
            row = _random_snapshot(rng)
            record = format_csv_line(
                [make_field(name, row) for name in headers], quoting
            )
            # Inject malformed lines: blank, truncated, extra field, bad quoting, repeated header.
            malformed = (
                "",
                " ",
                ",",
                record[:30],
                record + ",x",
                record + '"',
                '"a"b',
                lines[0],
            )
            lines.append(_maybe_edge_case(rng, record, malformed))
        return lines

    shuffled_headers = rng.sample(
        [*SNAPSHOT_COLUMNS, "share", "Cost", "a.b`c", "", "cost", "month"], 28
    )
    quoted_lines = make_export(SNAPSHOT_COLUMNS, 30, csv.QUOTE_ALL)
    return {
        "big.csv": make_export(SNAPSHOT_COLUMNS, 120),
        "shuffled.csv": make_export(shuffled_headers, 80),
        "marked.csv": ["\N{BYTE ORDER MARK}" + quoted_lines[0], *quoted_lines[1:]],
        "late header.csv": ["", "", *make_export(SNAPSHOT_COLUMNS[:14], 30)],
        "no device.csv": make_export(
            ["date", "market", "channel", "impressions", "clicks"], 20
        ),
        "platform.csv": make_export(
            ["clicks", "Day", "Region", "Spend, cents", "cost", "Taps"], 40
        ),
        "header only.csv": make_export(SNAPSHOT_COLUMNS, 0),
        "bad header.csv": ['date,"market', "2025-01-01,UK"],
        "blank.csv": ["", ""],
    }
