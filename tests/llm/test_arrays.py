"""Test executor-side array routines against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bidwright.llm import arrays
from bidwright.llm.elias_fano import EliasFano, PackedIntegers
from bidwright.llm.levenshtein import NO_TERM, LexiconTrie
from bidwright.llm.suffix_array import build_suffix_arrays
from bidwright.llm.words import Words

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


def flat(lists, dtype):
    offsets = arrays.lengths_to_offsets(
        np.array([len(values) for values in lists], int)
    )
    return np.array([value for values in lists for value in values], dtype), offsets


def to_nested_lists(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(lists):
    values, offsets = arrays.decode_varints(
        arrays.encode_varints(*flat(lists, np.uint64))
    )
    assert to_nested_lists(values.view(np.uint64), offsets) == lists


@deterministic_settings
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab", max_size=90).map(str.encode), min_size=1
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data, offsets = flat(texts, np.uint8)
    actual = to_nested_lists(
        build_suffix_arrays(data, offsets)
        - offsets[arrays.offsets_to_parent_indices(offsets)],
        offsets,
    )
    assert actual == [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in texts
    ]


@deterministic_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50)),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_finds_values_and_successors(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == values.searchsorted(targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_encoded_sequences_stay_within_bits_per_value_bounds():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 256, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) < 13.1 * len(
        values
    )
    packed = PackedIntegers.encode(values % 300 - 99)
    assert 8 * sum(part.nbytes for part in packed) < 9.1 * len(values)


def edit_distance(a: str, b: str) -> int:
    dp = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in dp:
        if i and j:
            substitution_cost = dp[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            dp[i, j] = min(dp[i - 1, j] + 1, dp[i, j - 1] + 1, substitution_cost)
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                dp[i, j] = min(dp[i, j], dp[i - 2, j - 2] + 1)
    return dp[len(a), len(b)]


@deterministic_settings
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abé数", max_size=8) | st.just("a" * 50)),
)
def test_lexicon_trie_finds_nearest_term(max_edits, words):
    trie = LexiconTrie(list(max_edits), list(max_edits.values()))
    for word, term_id, edits in zip(words, *trie.nearest(pa.array(words, pa.string()))):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(max_edits)
        ]
        matches = [
            pair
            for pair, limit in zip(distances, max_edits.values())
            if pair[0] <= limit
        ]
        assert (edits, term_id) == min(matches) if matches else term_id == NO_TERM


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé \n\x0b\x1c\xa0", "b" * 70])).map("".join),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_shingles_are_equal_iff_words_are_equal(texts, width):
    words = Words.between_spaces(pa.array(texts))
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    hashes, offsets = words.shingle_hashes(width)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(hashes, sum(expected, [])))
    assert len(pairs) == len(set(hashes)) == len({shingle for _, shingle in pairs})
    shingle_sets = to_nested_lists(*words.shingle_sets(width))
    assert [len({*a} & {*b}) for a in shingle_sets for b in shingle_sets] == [
        len({*a} & {*b}) for a in expected for b in expected
    ]


def test_batches_are_aligned_to_group_boundaries():
    keys = ([1, 1, 2], [2, 2], [2, 3], [4])
    batches = [pa.record_batch({"key": batch_keys}) for batch_keys in keys]
    aligned = [
        batch["key"].to_pylist()
        for batch in arrays.align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == sum(keys, [])
    assert all(previous[-1] != current[0] for previous, current in pairwise(aligned))
