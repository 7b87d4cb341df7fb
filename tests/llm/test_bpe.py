"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bidwright.llm import bpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t\r'sStTdlrev.,!<|>019éÉßñ²ªµ×ÿİΣς́\u0085 ­ 　\x1c\x00数🙂",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "'ll",
        "ing",
        "a" * 70,
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BytePairCodec.load(request.param), Tokenizer.from_file(str(path))


def expected(reference: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_match_reference_tokenizer(both):
    codec, reference = both
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        f"x{chr(code_point)}y {chr(code_point)} z" for code_point in range(0x3100)
    ]
    texts += ["ab" * 5000, "".join(rng.choices("etaoinsh", k=5000)), "=" * 3001]
    ids = codec.encode(pa.array(texts))
    for text, *actual in zip(
        texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == expected(reference, text), text


def test_round_trip_tokenizes_every_row_and_preserves_columns(spark, both):
    codec, reference = both
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, make_text(0, 60_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    for result in (
        bpe.round_trip(docs, codec),
        bpe.decode(bpe.encode(docs, codec), codec),
    ):
        actual = result.collect()
        assert len(actual) == len(rows) and result.columns == docs.columns
        assert all(
            (row.token_ids, row.decoded) == expected(reference, row.text)
            for row in actual
        )
    assert bpe.round_trip(documents(spark, []), codec).count() == 0


def test_unknown_and_null_ids_are_skipped(both):
    codec, reference = both
    ids = pa.array([[400, None, 10**6, -1, 128], None, []], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [reference.decode([400, 128]), "", ""]
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_rejects_unsupported_normalizer():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.BytePairCodec(config | {"normalizer": {"type": "NFKC"}})
