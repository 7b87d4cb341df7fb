"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest

from bidwright.llm.repeats import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)
from tests.support import session_settings, written_plans


def brute_force_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = groupby(range(len(data)), removed_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in removed_runs],
            kept_bytes,
        )
    return results


def found(docs, length):
    rows = collect_by_id(remove_repeated_substrings(docs, length))
    return {
        n: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for n, row in rows.items()
    }


def test_removes_duplicate_documents_shared_passages_and_periodic_text(any_spark):
    base = make_text(0, 400)
    passage = make_text(1, 60)
    line = make_text(2, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(replace_random_words(base, seed, 9) for seed in range(40)),
    ]
    texts += [
        f"{make_text(n, n % 30)} {passage} {make_text(-n, n % 7)}"
        for n in range(100, 400)
    ]
    texts += [
        f"{make_text(n, 9, 3)} {line} {make_text(n + 1, 9, 3)}" for n in range(400, 700)
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "é" * 51,
        "éa" * 400,
        make_text(3, 30_000) * 2,
    ]
    texts += [base[:50], base[50:149], base[7:107]]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-5))
    with session_settings(
        any_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert found(
            documents(any_spark, texts_by_id.items()), 100
        ) == brute_force_repeats(texts_by_id, 100)


@pytest.mark.parametrize("length", [1, 7, 16])
def test_removes_dense_repeats_with_short_windows(spark, length):
    rng = random.Random(length)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(120))) for n in range(150)}
    assert found(documents(spark, texts.items()), length) == brute_force_repeats(
        texts, length
    )


def test_handles_null_and_duplicate_ids(spark):
    text = make_text(0, 40)
    rows = [(None, text), (1, text), (1, text), (1, "a lesser text"), (2, text)]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "spans", "kept", "place"
    )
    assert found(docs, 100) == brute_force_repeats({1: text, 2: text}, 100)
    assert found(documents(spark, []), 100) == {}


@pytest.mark.parametrize(("n_texts", "is_divided_early"), [(200, False), (6000, True)])
def test_common_line_adds_shuffle_rows_only_when_too_large_for_one_task(
    spark, n_texts, is_divided_early
):
    rng = random.Random(3)
    line = make_text(2, 40)[:99]
    texts = {
        n: line.join("".join(rng.choices("abcd", k=30)) for _ in range(2))
        for n in range(n_texts)
    }
    with written_plans() as plans:
        assert found(documents(spark, texts.items()), 100) == brute_force_repeats(
            texts, 100
        )
    assert any("explode(sequence(" in plan for plan in plans) == is_divided_early
