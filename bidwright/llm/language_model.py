"""Distributed training and scoring for a trigram language model over a full corpus.

The model is a directory of trie shards (see `ngram_trie`), and the shard count grows with the
corpus. Nothing is pruned, and each task reads only one shard at a time. Trigrams are partitioned by
their last two words, both for counting during training and for lookup during scoring. They are
shuffled as packed integers, with one message per (text batch, shard) pair.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.llm import arrays, task_files
from bidwright.llm.ngram_trie import (
    TrieShard,
    Smoothing,
    sum_trigram_counts,
    write_shard,
)
from bidwright.llm.runtime import (
    MEGABYTE,
    Columns,
    select_texts_by_id,
    map_batches,
    workspace,
)
from bidwright.llm.vocabulary import END, CodedTexts, TokenCounts
from bidwright.sources import files
from bidwright.sources.scratch import materialize

TOKENS_PER_SHARD = 1_000_000

_BATCH_BYTES = 2 * MEGABYTE
_MAX_BUFFERED_NGRAMS = 1_500_000


@dataclass(frozen=True)
class LanguageModel:
    """A persisted trigram language model.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an
    end-of-text token. Null text is treated as empty. Rows with a null ID are dropped, rows with the
    same ID are deduplicated by keeping the maximum text, and other columns are ignored. A model
    trained on no texts scores every document as 0.
    """

    path: str
    counts: TokenCounts
    smoothing: Smoothing
    n_shards: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        smoothing: Smoothing = Smoothing(),
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "LanguageModel":
        """Train on all documents and write the model to `path`, which must be a new directory."""
        texts = select_texts_by_id(docs).withColumn("is_training", F.lit(True))
        with workspace(docs.sparkSession):
            return _train(texts, path, smoothing, tokens_per_shard)[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model that `train` wrote to `path`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise MissingInputError(f"There is no complete language model at {path}")
        counts = TokenCounts.gather(
            spark.read.parquet(f"{path}/vocabulary"), metadata["n_texts"]
        )
        smoothing = Smoothing(**metadata["smoothing"])
        return cls(
            task_files.qualify_path(spark, path),
            counts,
            smoothing,
            metadata["n_shards"],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with the log10 probability of its full text as `score`.

        The other columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens` (total training tokens) and `base_score` (the unigram log10 probability).
        """
        spark = docs.sparkSession
        texts = select_texts_by_id(docs).withColumn("is_training", F.lit(False))
        with workspace(spark) as persist:
            vocabulary = spark.read.parquet(f"{self.path}/vocabulary")
            token_ids_df = CodedTexts.of(texts).with_ids(
                vocabulary, self.counts.unknown_id
            )
            return persist(
                _compute_scores(self, materialize(token_ids_df)).drop("is_training")
            )

    def shard_of(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the shard ID for trigrams ending in each token ID pair `(v, w)`."""
        shard_ids = (arrays.splitmix64(v << 32 | w) >> 32) * self.n_shards >> 32
        return shard_ids.astype(np.min_scalar_type(self.n_shards))

    def shard_path(self, shard_id: int) -> str:
        """Return the file path of a shard."""
        return f"{self.path}/shards/{shard_id:07}.arrow"


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    path: str,
    smoothing: Smoothing = Smoothing(),
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train on documents matching `is_training`, a predicate on `doc_id`, then score all documents.

    Texts are read and tokenized only once. The result also includes an `is_training` column.
    """
    texts = select_texts_by_id(docs).withColumn(
        "is_training", is_training.eqNullSafe(True)
    )
    with workspace(docs.sparkSession) as persist:
        return persist(
            _compute_scores(*_train(texts, path, smoothing, tokens_per_shard))
        )


def _train(
    texts: DataFrame, path: str, smoothing: Smoothing, tokens_per_shard: int
) -> tuple[LanguageModel, DataFrame]:
    spark = texts.sparkSession
    with workspace(spark) as persist:
        encoded_texts = CodedTexts.of(texts)
        encoded_texts.vocabulary().write.parquet(f"{path}/vocabulary")
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        n_texts = encoded_texts.texts.filter("is_training").count()
        counts = TokenCounts.gather(vocabulary, n_texts)
        token_ids_df = persist(encoded_texts.with_ids(vocabulary, counts.unknown_id))
    n_shards = max(1, math.ceil(counts.n_tokens / tokens_per_shard))
    model = LanguageModel(
        task_files.qualify_path(spark, path), counts, smoothing, n_shards
    )

    training_df = token_ids_df.filter("is_training")
    messages = map_batches(
        training_df, partial(_count_trigrams, model), "shard int, grams binary"
    )
    shard_placeholders = spark.range(n_shards).select(
        F.col("id").cast("int"), F.lit(b"")
    )
    messages = messages.union(shard_placeholders).repartitionById(n_shards, "shard")
    shard_stats = map_batches(
        messages, partial(_build_shards, model), "n_trigrams bigint"
    )
    metadata = {
        "n_texts": n_texts,
        "n_trigrams": shard_stats.agg(F.sum("n_trigrams")).first()[0],
        "n_shards": n_shards,
        "smoothing": asdict(smoothing),
    }
    files.write_json(spark, f"{path}/model.json", metadata)
    return model, token_ids_df


def _compute_scores(model: LanguageModel, token_ids_df: DataFrame) -> DataFrame:
    request_schema = "shard int, sender bigint, grams binary, askers binary"
    requests = map_batches(
        token_ids_df, partial(_emit_lookup_requests, model), request_schema
    )
    # Any task can memory-map any shard, so requests for a skewed bigram can be split across tasks.
    requests = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses = map_batches(
        requests,
        partial(_serve_lookup_requests, model),
        "sender bigint, answers binary",
    )
    trigram_scores = map_batches(
        responses.repartition("sender").sortWithinPartitions("sender"),
        partial(_aggregate_lookup_responses, model.smoothing.quantum),
        "doc_id bigint, score double",
    )
    unigram_scores = map_batches(
        token_ids_df,
        partial(_score_unigrams, model.counts),
        "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double",
    )
    return unigram_scores.join(trigram_scores, "doc_id")


def _extract_trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram row `(u, v, w)` for each token `w`, and the offsets of each text."""
    w, offsets = arrays.decode_varints(batch["ids"])
    v = np.roll(w, 1)
    return np.column_stack([np.where(v == END, END, np.roll(w, 2)), v, w]), offsets


def _pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.encode_varints(rows.ravel(), offsets * rows.shape[1])


def _unpack_rows(packed: pa.Array, width: int) -> np.ndarray:
    return arrays.decode_varints(packed)[0].reshape(-1, width)


def _count_trigrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES // 2):
        trigrams = sum_trigram_counts(
            np.pad(_extract_trigrams(batch)[0], ((0, 0), (0, 1)), constant_values=1)
        )
        shard_ids = model.shard_of(trigrams[:, 1], trigrams[:, 2])
        order = shard_ids.argsort(kind="stable")
        shard_offsets = arrays.find_run_offsets(shard_ids[order])
        yield shard_ids[order[shard_offsets[:-1]]], _pack_rows(
            trigrams.astype(np.uint32).take(order, 0), shard_offsets
        )


def _build_shards(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard_id, messages in arrays.group_batches_by_key(batches, "shard"):
        chunks = []
        for batch in arrays.split_batches_by_bytes(
            messages, "grams", _BATCH_BYTES // 4
        ):
            chunks.append(_unpack_rows(batch["grams"], 4))
            if sum(map(len, chunks[1:])) > max(len(chunks[0]), _MAX_BUFFERED_NGRAMS):
                chunks = [sum_trigram_counts(np.concatenate(chunks))]
        trigrams, chunks = np.concatenate(chunks), None
        trigrams = sum_trigram_counts(trigrams)
        write_shard(model.shard_path(shard_id), trigrams, model.counts, model.smoothing)
        yield [[len(trigrams)]]


def _emit_lookup_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one trigram lookup request per (text batch, shard) pair.

    The `askers` column holds two integers per document: its delta-encoded ID and its trigram count.
    """
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES // 2):
        batch = batch.sort_by("doc_id")
        trigrams, offsets = _extract_trigrams(batch)
        shard_ids = model.shard_of(trigrams[:, 1], trigrams[:, 2])
        order = shard_ids.argsort(kind="stable")
        shard_ids = shard_ids[order]
        doc_ids = batch["doc_id"].to_numpy().repeat(np.diff(offsets))[order]
        shard_offsets = arrays.find_run_offsets(shard_ids)
        doc_offsets = arrays.find_run_offsets(shard_ids, doc_ids)
        id_deltas = np.diff(doc_ids[doc_offsets[:-1]], prepend=0)
        request_offsets = doc_offsets.searchsorted(shard_offsets)
        id_deltas[request_offsets[:-1]] = doc_ids[shard_offsets[:-1]]
        yield (
            shard_ids[shard_offsets[:-1]],
            pa.repeat(batch["doc_id"][0], len(shard_offsets) - 1),
            _pack_rows(trigrams.astype(np.uint32).take(order, 0), shard_offsets),
            _pack_rows(
                np.column_stack([id_deltas, np.diff(doc_offsets)]).view(np.uint64),
                request_offsets,
            ),
        )


def _serve_lookup_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one response per lookup request.

    A response is the request's `askers` with each trigram count replaced by the total negative log
    probability of those trigrams, in units of the smoothing `quantum`.
    """
    for shard_id, requests in arrays.group_batches_by_key(batches, "shard"):
        shard = TrieShard(model.shard_path(shard_id), model.counts, model.smoothing)
        for batch in arrays.split_batches_by_bytes(requests, "grams", _BATCH_BYTES):
            doc_entries, offsets = arrays.decode_varints(batch["askers"])
            scores = shard.scores(*_unpack_rows(batch["grams"], 3).T)
            doc_entries[1::2] = -np.add.reduceat(
                scores, arrays.lengths_to_offsets(doc_entries[1::2])[:-1]
            )
            yield batch["sender"], arrays.encode_varints(
                doc_entries.view(np.uint64), offsets
            )


def _aggregate_lookup_responses(
    quantum: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for _, responses in arrays.group_batches_by_key(batches, "sender"):
        doc_entries, offsets = arrays.decode_varints(
            pa.concat_batches(responses)["answers"]
        )
        cumulative_deltas = arrays.lengths_to_offsets(doc_entries[::2])
        offsets = offsets // 2
        doc_ids = cumulative_deltas[1:] - cumulative_deltas[offsets[:-1]].repeat(
            np.diff(offsets)
        )
        doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
        yield doc_ids, np.bincount(doc_idx, -doc_entries[1::2]) * quantum


def _score_unigrams(
    counts: TokenCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BATCH_BYTES // 4):
        token_ids, offsets = arrays.decode_varints(batch["ids"])
        unigram_counts = counts.of(token_ids)
        yield (
            batch["doc_id"],
            batch["is_training"],
            np.diff(offsets),
            np.add.reduceat(unigram_counts > 0, offsets[:-1], dtype=np.int64),
            np.full(len(batch), counts.n_tokens),
            np.add.reduceat(np.log10(counts.probability(unigram_counts)), offsets[:-1]),
        )
