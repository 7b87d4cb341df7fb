"""Test containment search against a brute-force comparison of benchmark items and documents."""

import re

from bidwright.llm.decontamination import drop_contaminated, find_leaks, with_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

BENCHMARK_ITEMS = [
    (size, make_text(size, size, 10**6))
    for size in (3, 5, 6, 9, 14, 24, 33, 59, 130, 700)
]
BENCHMARK_ITEMS += [
    (1000, None),
    (1001, "?!"),
    (1002, BENCHMARK_ITEMS[4][1]),
    BENCHMARK_ITEMS[5],
]


def brute_force_contamination(docs, items) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def make_shingles(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    tokenized_items = [
        (n, min(5, len(tokenize(text))), tokenize(text))
        for n, text in set(items)
        if tokenize(text)
    ]
    leaks = []
    for doc_id, text in docs:
        widths = {width for _, width, _ in tokenized_items}
        doc_shingles = {width: make_shingles(tokenize(text), width) for width in widths}
        for item_id, width, tokens in tokenized_items:
            item_shingles = make_shingles(tokens, width)
            if 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(item_shingles):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles[width]),
                    )
                )
    return sorted(leaks)


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items), "doc_id"
    )


def test_detects_exact_edited_and_split_items(any_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_text(0, 100_000)} {BENCHMARK_ITEMS[4][1]} {make_text(1, 1000)}",
    ]
    for index, (size, item) in enumerate(BENCHMARK_ITEMS[:10]):
        words = item.split()
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            replace_random_words(item, 0, 1),
            replace_random_words(item, 1, 3),
        ]
        variants += [
            " ".join(words[: round(size * fraction)])
            for fraction in (0.7, 0.8, 0.84, 0.9)
        ]
        variants += [
            " ".join([*words[: size // 2], make_text(2, 500), *words[size // 2 :]])
        ]
        texts += [
            f"{make_text(n, 7 * n)} “{variant}” {make_text(index, 40)}"
            for n, variant in enumerate(variants)
        ]
        texts += [item]
    rows = list(enumerate(texts))
    leaks = find_leaks(
        documents(any_spark, rows), benchmark(any_spark, BENCHMARK_ITEMS)
    )
    actual = values(leaks, "doc_id", "item_id", "n_shingles", "n_shared")
    assert len(actual) > 50 and actual == brute_force_contamination(
        rows, BENCHMARK_ITEMS
    )


def test_sharded_benchmark_index_matches_unsharded(spark):
    docs = documents(spark, [(1, " ".join(text or "" for _, text in BENCHMARK_ITEMS))])
    items = benchmark(spark, BENCHMARK_ITEMS)
    unsharded = with_leaks(docs, items)
    sharded = with_leaks(docs, items, index_bytes=8000)
    assert (
        sharded.collect() == unsharded.collect() and len(unsharded.first().leaks) == 11
    )


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    clean_rows = [(None, "no id"), (1, None), (2, "twice"), (2, "twice")]
    rows = [*clean_rows, (None, BENCHMARK_ITEMS[4][1]), (3, BENCHMARK_ITEMS[4][1])]
    docs = with_conflicting_columns(documents(spark, rows), "leaks", "found")
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.schema.simpleString() == docs.schema.simpleString()
    assert values(clean_df, "doc_id", "text") == clean_rows
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).count() == 0
    )
