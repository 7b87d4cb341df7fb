"""Test the built-in queries on sample data against SQL or Python reference implementations."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bidwright.llm import queries, queries_sql
from tests.llm import test_decontamination, test_near_duplicates, test_repeats
from tests.llm.test_language_model import ReferenceModel


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pairs(data_dir: str, table: str, *columns: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(*(arrow_table[name].to_pylist() for name in columns)))


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return pairs(small_data, "documents", "doc_id", "text")


@pytest.fixture
def run(spark, small_data):
    return lambda query: sorted(query(spark, small_data).collect())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["archives", "vectors"],
)
def test_queries_match_reference_sql(run, small_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'"
            )
        assert run(query) == sorted(connection.sql(statement).fetchall())


def test_token_digests(run, texts):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encoded = {
        n: reference.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    assert run(queries.bpe_round_trip) == [
        (
            n,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for n, ids in sorted(encoded.items())
    ]


def test_repeated_passages(run, texts):
    assert run(queries.repeated_passages) == [
        (n, n_bytes, n_bytes - len(deduped), len(spans), sha256(deduped))
        for n, (n_bytes, spans, deduped) in test_repeats.brute_force_repeats(
            texts, 100
        ).items()
    ]


def test_near_duplicate_groups(run, texts):
    assert run(
        queries.near_duplicate_groups
    ) == test_near_duplicates.brute_force_near_duplicates(texts, 3, 85)


def test_language_model_scores(run, texts):
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if fold(doc_id, 5) != 1]
    )
    rows = run(queries.language_model_scores)
    assert [row[:2] for row in rows] == [(n, fold(n, 5) == 1) for n in sorted(texts)]
    for row in rows:
        model.check(row, texts[row.doc_id])


def test_toxicity_is_accurate_on_held_out_labels(spark, small_data):
    data_dir = str(Path(small_data).with_name("sf0.1"))
    labels = pairs(data_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > 10 * (false_negatives + false_positives)


def test_secret_findings(spark, small_data):
    data_dir = str(Path(small_data).with_name("sf0.01"))
    texts = pairs(data_dir, "documents", "doc_id", "text")
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        findings = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        spans = [span for _, span in sorted(findings, key=lambda finding: finding[0])]
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind in patterns
        ]
        assert row.base_sha256 == sha256(",".join(spans)) and {*spans} <= {
            *row.spans.split(",")
        }


def test_document_licenses(run, texts):
    notices = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    assert [row.families for row in run(queries.document_licenses)] == [
        ",".join(family for family, notice in notices.items() if notice in text)
        for _, text in sorted(texts.items())
    ]


def test_benchmark_leaks(run, texts, small_data):
    items = pairs(small_data, "benchmark", "item_id", "text")
    expected = test_decontamination.brute_force_contamination(
        texts.items(), items.items()
    )
    assert expected and [row[:4] for row in run(queries.benchmark_leaks)] == expected
