"""Byte-pair encoding (BPE) and decoding using the vocabulary in a `tokenizer.json` file.

Token IDs match the output of the `tokenizers` library without added special tokens, truncation or
padding. Each task deduplicates the words in its texts and merges only the distinct ones. No rows
are shuffled, and only the vocabulary is broadcast.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidwright.llm.arrays import binary_array, byte_view, list_array, lengths_to_offsets
from bidwright.llm.bpe_merges import MergeRules
from bidwright.llm.runtime import MEGABYTE, Columns, with_text_columns
from bidwright.llm.words import is_space
from bidwright.sources.package import ship_package

# The two supported pre-tokenization patterns: one keeps whitespace, the other drops it.
_SPLIT_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPLIT_PATTERN_WITHOUT_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_DROP_SPACES_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _SPLIT_PATTERN_WITHOUT_SPACES},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACES_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWER_CASE = {"type": "Lowercase"}
_COMPOSE = {"type": "NFC"}

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# The listed characters behave the same in every Unicode version. Text with any others is normalized
# and split by the `tokenizers` library, whose Unicode tables may be older or newer than Python's.
_NON_LATIN_1_PATTERN = r"[^\t\n\r\x20-\x7e\x{a1}-\x{ff}]"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)
_SLICE_BYTES = 2 * MEGABYTE
_SPANS_AT_ONCE = 50_000


class BytePairCodec:
    """Byte-level BPE encoder and decoder, with optional end-of-word suffixes."""

    def __init__(self, config: dict):
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], np.int32
        )
        self._merges = MergeRules(*merge_table.reshape(-1, 3).T)
        byte_chars = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        word_suffix = model.get("end_of_word_suffix")
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + (word_suffix or "")] for char in byte_chars]
        )

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = [
            re.escape(text) for text in sorted(self._special_ids, key=len)[::-1]
        ]
        drops_spaces = _DROP_SPACES_PRETOKENIZER in _get_pipeline_steps(
            config["pre_tokenizer"]
        )
        self._word = regex.compile(
            _SPLIT_PATTERN_WITHOUT_SPACES
            if drops_spaces
            else _SPLIT_PATTERN_WITH_SPACES
        )
        self._lowers = _LOWER_CASE in _get_pipeline_steps(config["normalizer"])
        empty_vocab_overrides = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))

        self._decodes_bytes = config["decoder"] is not None
        id_to_bytes = [None] * (max((vocab | self._special_ids).values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._decodes_bytes and token not in self._special_ids
            id_to_bytes[token_id] = (
                _token_to_bytes(token) if is_byte_level else token.encode()
            )
        for token, token_id in self._special_ids.items():
            id_to_bytes[token_id] = token.encode()
        self._spellings = pa.array([*id_to_bytes, None], pa.binary())

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> "BytePairCodec":
        """Load a tokenizer file from the local `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            json.loads(
                Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        data, text_offsets = byte_view(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        spans = binary_array(data, split_points).dictionary_encode()
        distinct_spans = spans.dictionary.cast(pa.string())
        batch_starts = range(0, len(distinct_spans) or 1, _SPANS_AT_ONCE)
        encoded = pa.concat_arrays(
            [
                self._encode_spans(distinct_spans.slice(start, _SPANS_AT_ONCE))
                for start in batch_starts
            ]
        ).take(spans.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return list_array(encoded.values, offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs. If no decoder is configured, join the tokens with spaces."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            list_array(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        if not self._decodes_bytes:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_spans(self, spans: pa.Array) -> pa.ListArray:
        words = []
        word_offsets = [0]
        special_ids_by_index = {}
        slow_path_mask = pc.match_substring_regex(
            spans, "|".join([_NON_LATIN_1_PATTERN, *self._specials])
        )
        split_on_special_tokens = re.compile(
            f"({'|'.join(self._specials) or '(?!)'})"
        ).split
        for span, needs_slow_path in zip(
            np.asarray(spans), np.asarray(slow_path_mask).tolist()
        ):
            if not needs_slow_path:
                words += self._word.findall(span.lower() if self._lowers else span)
            else:
                for part in split_on_special_tokens(span):
                    if part in self._special_ids:
                        special_ids_by_index[len(words)] = self._special_ids[part]
                        words.append("?")
                    else:
                        words += self._unusual_words(part)
            word_offsets.append(len(words))

        data, offsets = byte_view(pa.array(words, pa.string()))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, offsets = self._merges.apply(symbols, offsets)
        return list_array(tokens, offsets[word_offsets])

    def _unusual_words(self, text: str) -> list[str]:
        if self._unicode.normalizer is not None:
            text = self._unicode.normalizer.normalize_str(text)
        pre_tokens = self._unicode.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(word).decode() for word, _ in pre_tokens]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column that encodes the full `text`. Null or empty text yields no tokens.

    All rows, including duplicates, and all other columns are preserved. An existing `token_ids`
    column is replaced.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    return with_text_columns(
        docs,
        lambda texts: [broadcast_codec.value.encode(texts)],
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, skipping null and unknown IDs.

    A null list decodes to an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    ship_package(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("token_ids"))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in a single pass to show the text as a model would receive it."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_ids = broadcast_codec.value.encode(texts)
        return token_ids, broadcast_codec.value.decode(token_ids)

    return with_text_columns(
        docs, encode_and_decode, "token_ids array<int>, decoded string", _SLICE_BYTES
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the starts of whitespace runs.

    Splitting there is safe because neither words nor normalization cross these offsets.
    """
    space_mask = is_space(data)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    maybe_after_space = (data[space_starts - 1] > 0x7F) & np.isin(
        data[space_starts - 2], _UNICODE_SPACE_BYTES
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[space_starts[~maybe_after_space]] = is_split_point[text_offsets] = (
        True
    )
    return np.flatnonzero(is_split_point)


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _get_pipeline_steps(section: dict | None) -> list[dict]:
    if section is None:
        return []
    return section.get("normalizers") or section.get("pretokenizers") or [section]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    *split_steps, byte_level = _get_pipeline_steps(config["pre_tokenizer"]) or [{}]
    allowed_normalizers = [
        _COMPOSE,
        _LOWER_CASE,
        *[_COLLAPSE_SPACES_NORMALIZER] * len(split_steps),
    ]
    unsupported_token_options = ["single_word", "lstrip", "rstrip"]
    unsupported_token_options += ["normalized"] if config["normalizer"] else []
    checks = {
        "model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and split_steps
        == ([] if byte_level.get("use_regex", True) else [_DROP_SPACES_PRETOKENIZER]),
        "normalizer": all(
            step in allowed_normalizers
            for step in _get_pipeline_steps(config["normalizer"])
        ),
        "decoder": all(
            step["type"] == "ByteLevel"
            for step in _get_pipeline_steps(config["decoder"])
        ),
        "added_tokens": not any(
            re.search(r"\s", token["content"])
            or any(map(token.get, unsupported_token_options))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"Unsupported settings in the tokenizer's {', '.join(unsupported)}"
        )
