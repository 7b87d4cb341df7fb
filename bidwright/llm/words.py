"""Vectorized, byte-level tokenization and shingling of text batches."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bidwright.llm.arrays import (
    binary_array,
    byte_view,
    hash_spans,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# UTF-8 prefix and encoded character length for each Unicode block treated as punctuation:
# Latin-1 symbols, general punctuation and symbols, CJK punctuation, emoji.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and `offsets` delimits the words of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
        data, text_offsets = _join_with_spaces(pc.ascii_lower(texts))
        return cls._marked(data, text_offsets, ~is_space(data))

    @classmethod
    def of_letters(cls, texts: pa.Array, joiner_chars: bytes = b"") -> "Words":
        """Tokenize into lowercase runs of letters and digits in any script.

        Two runs separated by a single character from `joiner_chars` form one word.
        """
        data, text_offsets = _join_with_spaces(pc.utf8_lower(texts))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)
        for prefix, length in _PUNCTUATION_BLOCKS:
            word_mask[find_byte_prefix(data, prefix)[:, None] + np.arange(length)] = (
                False
            )
        for joiner in joiner_chars:
            positions = np.flatnonzero(data == joiner)
            word_mask[positions] = word_mask[positions - 1] & word_mask[positions + 1]
        return cls._marked(data, text_offsets, word_mask)

    @classmethod
    def _marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data, starts, boundaries[1::2], np.searchsorted(starts, text_offsets)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = binary_array(self.data, boundaries)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle of `width` words, and the per-text offsets.

        A text with fewer than `width` words yields a single shingle; an empty text yields none.
        """
        hashes = hash_spans(self.data, self.starts, self.ends - self.starts)
        padded, starts, offsets = self._padded(hashes, width)
        combined = padded.copy()
        for shift in range(1, width):
            combined *= 0x9E3779B97F4A7C15
            combined[:-shift] += padded[shift:]
        return splitmix64(combined[starts]), offsets

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free IDs, and the per-text offsets."""
        word_ids, vocab = self.coded()
        padded, starts, offsets = self._padded(word_ids.astype(np.int64) + 1, width)
        shingle_ids = np.zeros(len(starts), np.int64)
        for shift in range(width):
            shingle_ids = pd.factorize(
                shingle_ids * (len(vocab) + 1) + padded[starts + shift]
            )[0]
        keys = np.sort(offsets_to_parent_indices(offsets) << 32 | shingle_ids)
        keys = keys[find_run_offsets(keys)[:-1]]
        return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(offsets)) << 32)

    def _padded(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return values zero-padded after each text, shingle starts and per-text offsets."""
        n_words = np.diff(self.offsets)
        padded = np.insert(values, np.repeat(self.offsets[1:], width - 1), 0)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], n_shingles)
        return padded, starts, lengths_to_offsets(n_shingles)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - 0x09 < 5)


def find_byte_prefix(data: np.ndarray, prefix: bytes) -> np.ndarray:
    """Return the byte positions of characters whose UTF-8 encoding starts with `prefix`."""
    positions = np.flatnonzero(data == prefix[0])
    for offset in range(1, len(prefix)):
        positions = positions[data[positions + offset] == prefix[offset]]
    return positions


def _join_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a space after each so no word spans two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return byte_view(pc.binary_join_element_wise(texts, empty, space))
