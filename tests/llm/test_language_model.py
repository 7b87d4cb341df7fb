"""Test the sharded trigram model against a `Counter`-based reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.llm.language_model import LanguageModel, train_and_score
from bidwright.llm.ngram_trie import Smoothing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)

END = b""


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceModel:
    def __init__(self, texts, smoothing=Smoothing()):
        self.weight = smoothing.weight
        self.counts = Counter()
        for text in texts:
            for u, v, w in self.trigrams(text):
                self.counts.update([w, (v, w), (u, v, w)])
        self.known = [key for key in self.counts if isinstance(key, bytes)]
        self.n_tokens = sum(self.counts[word] for word in self.known)

    @staticmethod
    def trigrams(text):
        padded = [END, END, *reference_tokenize(text)]
        return zip(padded, padded[1:], padded[2:])

    def alone(self, w):
        return (self.counts[w] + 0.5) / (self.n_tokens + 0.5 * (len(self.known) + 1))

    def after(self, u, v, w):
        counts = self.counts
        weight = self.weight(self.counts[v])
        bigram_prob = (counts[v, w] + weight * self.alone(w)) / (counts[v] + weight)
        if v == END:
            return bigram_prob
        weight = self.weight(counts[u] * counts[v] / max(self.n_tokens, 1))
        return (counts[u, v, w] + weight * bigram_prob) / (counts[u, v] + weight)

    def check(self, row, text, quantum=Smoothing().quantum):
        tokens = reference_tokenize(text)
        n_known = sum(self.counts[word] > 0 for word in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            self.n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.alone(w)) for w in tokens), 1e-9
        )
        exact_score = sum(
            math.log10(self.after(*trigram)) for trigram in self.trigrams(text)
        )
        assert row.score == pytest.approx(exact_score, abs=quantum * len(tokens))


def corpus() -> dict[int, str | None]:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(0, 30_000, 300),
        "of the " * 2000,
    ]
    texts += [make_text(seed, seed, 12) for seed in range(1, 120)]
    return dict(enumerate(texts, start=-20))


def test_scores_match_reference_model(any_spark, tmp_path):
    texts = corpus()
    smoothing = Smoothing(strength=2.0, quantum=1e-7)
    docs = with_conflicting_columns(
        documents(any_spark, texts.items()), "is_training", "score", "ids"
    )
    rows = collect_by_id(
        train_and_score(docs, F.col("doc_id") % 3 != 0, str(tmp_path), smoothing, 4000)
    )
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id % 3], smoothing
    )
    assert (
        rows.keys() == texts.keys() and len(list(tmp_path.glob("shards/*.arrow"))) > 1
    )
    for doc_id, text in texts.items():
        model.check(rows[doc_id], text, smoothing.quantum)


def test_probabilities_sum_to_one():
    model = ReferenceModel(corpus().values())
    for context in (
        (END, END),
        (END, b"of"),
        (b"of", b"the"),
        (b"the", b"one"),
        (b"?", b"?"),
    ):
        assert sum(
            model.after(*context, w) for w in [*model.known, b"?"]
        ) == pytest.approx(1)


def test_saved_model_scores_fluent_held_out_text_above_shuffled_text(spark, tmp_path):
    sentences = [make_text(seed, 8) for seed in range(30)]
    rng = np.random.default_rng(0)
    *train_texts, fluent_text = (
        " ".join(rng.choice(sentences, 12)) for _ in range(200)
    )
    LanguageModel.train(
        documents(spark, enumerate(train_texts)), str(tmp_path), tokens_per_shard=9000
    )
    texts = [fluent_text, " ".join(rng.permutation(fluent_text.split()))]
    rows = [*enumerate(texts), (0, fluent_text), (0, None), (None, "no id")]
    scores = collect_by_id(
        LanguageModel.load(spark, str(tmp_path)).score(documents(spark, rows))
    )
    assert (
        len(scores) == 2
        and scores[0].score > 0.5 * scores[0].base_score > scores[1].score
    )
    for doc_id, text in enumerate(texts):
        ReferenceModel(train_texts).check(scores[doc_id], text)


def test_empty_training_set_empty_input_and_missing_model(spark, tmp_path):
    row = train_and_score(
        documents(spark, [(1, "a b")]), F.lit(False), f"{tmp_path}/a"
    ).first()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0)
    assert (
        train_and_score(documents(spark, []), F.lit(True), f"{tmp_path}/b").count() == 0
    )
    with pytest.raises(MissingInputError):
        LanguageModel.load(spark, f"{tmp_path}/c")
