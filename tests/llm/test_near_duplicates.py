"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from bidwright.llm.components import connected_components
from bidwright.llm.minhash import SimilaritySettings
from bidwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    return [(n, len(shingles[n]), component[n], component[n] == n) for n in shingles]


def found(result):
    return values(result, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize(("width", "percent", "block_size"), [(3, 85, 8), (5, 80, 256)])
def test_clusters_chains_and_near_misses_match_brute_force(
    any_spark, width, percent, block_size
):
    base = make_text(0, 150)
    chain = [make_text(1, 120)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        base,
        base,
        base.upper(),
        *chain,
    ]
    texts += [replace_random_words(base, seed, 1 + seed % 7) for seed in range(90)]
    texts += [
        replace_random_words(
            replace_random_words(base, 500 + seed // 2, 6), 600 + seed, 1
        )
        for seed in range(12)
    ]
    texts += [f"{make_text(2, 60)} {make_text(seed, 8)}" for seed in range(100, 140)]
    texts += [
        make_text(3, 40_000),
        replace_random_words(make_text(3, 40_000), 0, 50),
        "la " * 3000,
        "la " * 9,
    ]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-3))
    docs = documents(any_spark, texts_by_id.items())
    result = find_near_duplicates(
        docs, SimilaritySettings(width, percent / 100), block_size
    )
    assert found(result) == brute_force_near_duplicates(texts_by_id, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = enumerate(
        [
            make_words("a", 20),
            make_words("a", 17),
            make_words("b", 200),
            make_words("b", 169),
        ]
    )
    result = find_near_duplicates(documents(spark, texts), SimilaritySettings(1, 0.85))
    assert values(result, "component_id", by="doc_id") == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_text(0, 200)
    rows = [(5, text), (2, replace_random_words(text, 0, 1)), (7, "x"), (7, "x")]
    rows += [(None, text), (8, None), (9, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "node", "digest", "place"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        2,
        7,
        8,
        9,
    ]
    assert found(find_near_duplicates(documents(spark, []))) == []


def test_long_path_collapses_to_single_root(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(91, 90)]
    result = connected_components(make_df(spark, "node bigint, parent bigint", edges))
    assert values(result, "node", "parent") == [(n, 0) for n in range(1, 40)] + [
        (91, 90)
    ]
