"""One shard of a smoothed trigram model, stored as an Elias-Fano trie in a memory-mapped file.

The trie path for the trigram `u v w` is `v`, `w`, `u`. Trigrams are sharded by their final bigram,
so a single traversal of a single shard finds a token's longest match.

The model uses hierarchical Dirichlet smoothing (MacKay and Peto, 1995), with `c` a training count:

    P(w)       = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | v)   = (c(v w) + m(v) P(w)) / (c(v) + m(v))
    P(w | u v) = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

The trigram probability is stored as two factors: the back-off weight `m(u v) / (c(u v) + m(u v))`
at the node for `u v`, which is visited when scoring the previous token, and the remaining factor at
the node for `u v w`. As a result, no shard needs counts from another. Token id 0 marks the end of
a text and is also the only context for its first word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bidwright.llm import task_files
from bidwright.llm.arrays import lengths_to_offsets, find_run_offsets
from bidwright.llm.elias_fano import EliasFano, PackedIntegers
from bidwright.llm.vocabulary import END, TokenCounts

_NOT_FOUND = -1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and quantisation parameters.

    The prior weight `m` of a context is `strength * (1 + expected_count) ** growth`, which models
    how the number of distinct words following a context grows with its frequency.
    Log probabilities are stored as multiples of `quantum`; at 1/32, each takes 8 or 9 bits.
    """

    strength: float = 20.0
    growth: float = 0.75
    quantum: float = 1 / 32

    def weight(self, expected_count: np.ndarray) -> np.ndarray:
        """Return the prior weight of each context."""
        return self.strength * (1 + expected_count) ** self.growth

    def quantised(self, probability: np.ndarray) -> np.ndarray:
        """Return the base-10 log probability, rounded to integer units of `quantum`."""
        return np.rint(np.log10(probability) / self.quantum).astype(np.int64)


class _TrieLevel:
    """One trie level, holding the children of the previous level's nodes.

    `pointers` holds the start offset of each parent's children. Children are sorted by word id, and
    each id is offset by the previous parent's last stored value, so the whole level is monotonic.
    """

    def __init__(self, arrays: Iterator[np.ndarray]):
        self._pointers = EliasFano(arrays)
        self._words = EliasFano(arrays)

    @staticmethod
    def encode(pointers: np.ndarray, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        n_children = np.diff(pointers)
        range_sizes = np.append(0, word_ids + 1)[pointers[1:]] * (n_children > 0)
        yield from EliasFano.encode(pointers)
        bases = lengths_to_offsets(range_sizes)[:-1].repeat(n_children)
        yield from EliasFano.encode(np.append(0, bases + word_ids + 1))

    def child(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Look up each word's node under its parent by successor search; `_NOT_FOUND` if absent."""
        keys, inverse = np.unique(parents << 32 | word_ids, return_inverse=True)
        parent_offsets = find_run_offsets(keys >> 32)
        parents = keys[parent_offsets[:-1]] >> 32
        n_keys = np.diff(parent_offsets)
        bases = self._words[self._pointers[parents]].repeat(n_keys)
        positions, is_match = self._words.successor(bases + (keys & 0xFFFFFFFF) + 1)
        is_child = is_match & (positions <= self._pointers[parents + 1].repeat(n_keys))
        return np.where(is_child, positions - 1, _NOT_FOUND)[inverse]


class TrieShard:
    """A memory-mapped shard, opened for lookups."""

    def __init__(self, path: str, counts: TokenCounts, smoothing: Smoothing):
        self._counts, self._smoothing = counts, smoothing
        with task_files.open_memory_mapped(path) as source:
            arrays = (
                chunk.to_numpy()
                for chunk in pa.ipc.open_file(source).read_all()[0].chunks
            )
        self._contexts, self._pairs, self._triples = (
            _TrieLevel(arrays) for _ in range(3)
        )
        self._of_pair, self._back_off, self._of_triple = (
            PackedIntegers(arrays) for _ in range(3)
        )

    def scores(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return a quantised score per token `w`. A text's scores sum to its log probability."""
        nodes = self._contexts.child(np.zeros_like(v), v)
        hits = np.flatnonzero(nodes != _NOT_FOUND)
        nodes[hits] = self._pairs.child(nodes[hits], w[hits])
        hits = np.flatnonzero(nodes != _NOT_FOUND)
        misses = np.flatnonzero(nodes == _NOT_FOUND)
        nodes = nodes[hits]
        trigram_nodes = self._triples.child(nodes, u[hits])

        scores = np.empty(len(w), np.int64)
        scores[misses] = self._smoothing.quantised(
            _bigram_probability(v[misses], w[misses], 0, self._counts, self._smoothing)
        )
        scores[hits] = self._of_pair[nodes]
        scores[hits[trigram_nodes != _NOT_FOUND]] = self._of_triple[
            trigram_nodes[trigram_nodes != _NOT_FOUND]
        ]
        scores[hits] += self._back_off[nodes]
        return scores


def write_shard(
    path: str, trigrams: np.ndarray, counts: TokenCounts, smoothing: Smoothing
) -> None:
    """Write a shard from trigram counts, as returned by `sum_trigram_counts`."""
    schema = pa.schema({"bits": pa.uint64()})
    with task_files.create(path) as sink, pa.ipc.new_file(sink, schema) as writer:
        for array in _encode_shard_arrays(trigrams, counts, smoothing):
            writer.write(pa.record_batch([array], schema=schema))


def sum_trigram_counts(trigrams: np.ndarray) -> np.ndarray:
    """Sum `(u, v, w, count)` rows by trigram and return them in trie order."""
    bigram_keys = trigrams[:, 1].astype(np.uint64) << 32 | trigrams[:, 2].astype(
        np.uint64
    )
    keys = np.unique(bigram_keys, return_inverse=True)[1] << 32 | trigrams[:, 0]
    order = keys.argsort()
    starts = find_run_offsets(keys[order])[:-1]
    summed = trigrams.take(order[starts], axis=0)
    summed[:, 3] = np.add.reduceat(trigrams[order, 3], starts)
    return summed


def _encode_shard_arrays(
    trigrams: np.ndarray, counts: TokenCounts, smoothing: Smoothing
) -> Iterator[np.ndarray]:
    u, v, w, trigram_counts = trigrams.T
    bigram_offsets = find_run_offsets(v, w)
    bigram_v = v[bigram_offsets[:-1]]
    bigram_w = w[bigram_offsets[:-1]]
    bigram_counts = np.add.reduceat(trigram_counts, bigram_offsets[:-1])
    context_offsets = find_run_offsets(bigram_v)
    n_trigrams = np.diff(bigram_offsets) * (bigram_v != END)
    is_trigram = v != END
    yield from _TrieLevel.encode(
        np.array([0, len(context_offsets) - 1]), bigram_v[context_offsets[:-1]]
    )
    yield from _TrieLevel.encode(context_offsets, bigram_w)
    yield from _TrieLevel.encode(lengths_to_offsets(n_trigrams), u[is_trigram])

    bigram_probs = _bigram_probability(
        bigram_v, bigram_w, bigram_counts, counts, smoothing
    )
    yield from PackedIntegers.encode(smoothing.quantised(bigram_probs))
    v_frequency = counts.of(bigram_v) / counts.n_tokens
    weight = smoothing.weight(v_frequency * counts.of(bigram_w))
    back_off = np.where(bigram_w == END, 1.0, weight / (bigram_counts + weight))
    yield from PackedIntegers.encode(smoothing.quantised(back_off))
    weight = smoothing.weight(v_frequency.repeat(n_trigrams) * counts.of(u[is_trigram]))
    trigram_factors = trigram_counts[is_trigram] / weight + bigram_probs.repeat(
        n_trigrams
    )
    yield from PackedIntegers.encode(smoothing.quantised(trigram_factors))


def _bigram_probability(
    v: np.ndarray,
    w: np.ndarray,
    bigram_counts: np.ndarray | int,
    counts: TokenCounts,
    smoothing: Smoothing,
) -> np.ndarray:
    context_counts = counts.of(v)
    weight = smoothing.weight(context_counts)
    return (bigram_counts + weight * counts.probability(counts.of(w))) / (
        context_counts + weight
    )
