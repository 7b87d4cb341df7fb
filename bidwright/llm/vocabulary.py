"""Encoding of texts as frequency-ranked token ids, using a distributed vocabulary.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
Texts are dictionary-encoded in blocks, and only the per-block dictionaries are joined with the
vocabulary. Each word is therefore shuffled once per block, regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.errors import TooManyValuesError
from bidwright.llm import arrays
from bidwright.llm.runtime import MEGABYTE, Columns, map_batches, map_cogroups
from bidwright.llm.words import Words
from bidwright.operators.ranking import with_global_row_number
from bidwright.sources.scratch import materialize

END = 0
_MAX_WORDS = (1 << 32) - 2
_BLOCK_BYTES = 8 * MEGABYTE
_DIRECT_LOOKUP_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenCounts:
    """The run-length encoded training count of every token id.

    Ids are ranked by frequency, and N tokens have at most sqrt(2 N) distinct counts, so this stays
    small. The last run is the out-of-vocabulary id, with count 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def gather(cls, vocabulary: DataFrame, n_texts: int) -> "TokenCounts":
        """Collect the token counts of a vocabulary built from `n_texts` texts."""
        histogram = (
            vocabulary.groupBy("count").agg(F.count("*").alias("n_words")).toArrow()
        )
        counts, n_words = (
            c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
        )
        if n_words.sum() > _MAX_WORDS:
            raise TooManyValuesError(
                f"There are more than {_MAX_WORDS} different words"
            )
        return cls(
            arrays.lengths_to_offsets(np.r_[1, n_words]), np.r_[n_texts, counts, 0]
        )

    @property
    def unknown_id(self) -> int:
        """The id assigned to out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @cached_property
    def n_tokens(self) -> int:
        """The total number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the training count of each id."""
        counts = self._direct.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(self._direct))
        counts[rare_indices] = self._searched(ids[rare_indices])
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, with add-0.5 smoothing over known and unknown tokens."""
        n_known = self.unknown_id if self.n_tokens else 0
        return (counts + 0.5) / (self.n_tokens + 0.5 * (n_known + 1))

    @cached_property
    def _direct(self) -> np.ndarray:
        return self._searched(np.arange(min(_DIRECT_LOOKUP_SIZE, self.unknown_id + 1)))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.first_ids.searchsorted(ids, "right") - 1]


@dataclass(frozen=True)
class CodedTexts:
    """Materialized blocks of dictionary-encoded texts and the dictionary of each block."""

    texts: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, texts: DataFrame) -> "CodedTexts":
        """Tokenize and dictionary-encode rows of `doc_id`, `text` and `is_training` in one pass."""
        schema = "block bigint, doc_id bigint, is_training boolean, codes binary"
        encoded_df = materialize(
            map_batches(
                texts,
                _dictionary_encode_blocks,
                f"{schema}, word string, code int, count int",
            )
        )
        return cls(
            encoded_df.filter("doc_id is not null").select(
                "block", "doc_id", "is_training", "codes"
            ),
            encoded_df.filter("word is not null").select(
                "block", "word", "code", "count"
            ),
        )

    def vocabulary(self) -> DataFrame:
        """Return each training `word` with its `count` and `id`, where 1 is the most frequent."""
        counts = (
            self.words.filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        return with_global_row_number(
            materialize(counts), [F.desc("count"), "word"], "id"
        )

    def with_ids(self, vocabulary: DataFrame, unknown_id: int) -> DataFrame:
        """Return `doc_id`, `is_training` and `ids`, the varint-encoded token ids of each text."""

        def map_codes_to_ids(texts: pa.Table, id_mapping: pa.Table) -> Columns:
            codes, offsets = arrays.decode_varints(texts["codes"].combine_chunks())
            code_to_id = np.empty(len(id_mapping), np.uint32)
            code_to_id[id_mapping["code"].to_numpy()] = (
                id_mapping["id"].fill_null(unknown_id).to_numpy()
            )
            code_to_id[END] = END
            encoded_ids = arrays.encode_varints(code_to_id[codes], offsets)
            return (
                texts["doc_id"].combine_chunks(),
                texts["is_training"].combine_chunks(),
                encoded_ids,
            )

        id_mapping_df = self.words.join(vocabulary.select("word", "id"), "word", "left")
        return map_cogroups(
            self.texts.groupBy("block"),
            materialize(id_mapping_df.select("block", "code", "id")).groupBy("block"),
            map_codes_to_ids,
            "doc_id bigint, is_training boolean, ids binary",
        )


def _dictionary_encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        arrays.split_batches_by_bytes(batches, "text", _BLOCK_BYTES), first_block_id
    ):
        words = Words.between_spaces(batch["text"])
        codes, distinct_words = words.coded()
        is_training_word = np.asarray(batch["is_training"]).repeat(
            np.diff(words.offsets)
        )
        # The end-of-text token has code 0 and is stored as the empty string, with a count of 0.
        dictionary = pa.concat_arrays([pa.array([""]), distinct_words])
        counts = np.bincount(codes[is_training_word] + 1, minlength=len(dictionary))
        codes = np.insert(codes + 1, words.offsets[1:], END)
        codes = arrays.encode_varints(
            codes, words.offsets + np.arange(len(words.offsets))
        )
        null_word_cols = [pa.nulls(len(batch))] * 3
        null_text_cols = [pa.nulls(len(dictionary))] * 3
        yield np.full(len(batch), block_id), batch["doc_id"], batch[
            "is_training"
        ], codes, *null_word_cols
        yield np.full(
            len(dictionary), block_id
        ), *null_text_cols, dictionary, np.arange(len(dictionary)), counts
