"""Test the corpus pipeline. The toxic text and secret token are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from bidwright.llm.bpe import BytePairCodec
from bidwright.llm.queries import TOKENIZER_FILE
from bidwright.llm.tables import TABLE_SCHEMAS, read_table
from tests.llm.support import (
    collect_by_id,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, write_data_dir, make_df, values

BENCHMARK_ITEM = make_text(0, 30)
TEXTS = {
    1: make_text(1, 200) + " you stupid idiot",
    2: make_text(1, 200),
    3: replace_random_words(make_text(1, 200), 0, 1),
    4: f"{make_text(4, 100)} {BENCHMARK_ITEM}",
    5: 'set token = "Zq9mud4Zq9mud4" here',
    6: None,
    7: "",
    8: make_text(8, 50_000),
}
EXPECTED_TEXTS = {
    2: TEXTS[2],
    5: 'set token = "[REDACTED]" here',
    6: None,
    7: "",
    8: TEXTS[8],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    records = {
        "documents": [
            (n, text, None, "web", text and len(text) or 0) for n, text in TEXTS.items()
        ],
        "labels": [(1, None, 1), (2, 1, 0), (6, None, None)],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    tables = {
        name: make_arrow_table(TABLE_SCHEMAS[name], rows)
        for name, rows in records.items()
    }
    return write_data_dir(tmp_path_factory.mktemp("corpus"), tables)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = pa.array([text or "" for text in EXPECTED_TEXTS.values()])
    ids = BytePairCodec.load(TOKENIZER_FILE).encode(texts)
    actual = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert {n: row.token_ids for n, row in actual.items()} == dict(
        zip(EXPECTED_TEXTS, ids.to_pylist())
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_edge_case_rows_and_schema(spark, data_dir, tmp_path, is_empty):
    docs = read_table(spark, data_dir, "documents")
    docs = docs.union(docs).union(
        make_df(spark, TABLE_SCHEMAS["documents"], [(None,) * 5])
    )
    docs = with_conflicting_columns(
        docs, "score", "kept", "leaks", "original", "token_ids"
    )
    docs, expected_dtypes = docs.limit(0) if is_empty else docs, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert values(docs, "doc_id") == ([] if is_empty else [None, *EXPECTED_TEXTS])
    assert (
        spark.read.parquet(f"{tmp_path}/secrets")
        .filter("n_chars != length(text)")
        .isEmpty()
    )
