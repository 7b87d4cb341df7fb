"""Train the licence classifier on a bounded list of labelled paragraphs."""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress, pairwise, product

import numpy as np
import regex

from bidwright.llm.license_examples import EXAMPLES, UNKNOWN
from bidwright.llm.logistic import Logistic, SparseRows, logits_to_probabilities

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

NGram = tuple[str, ...]

# N-grams made up only of these words carry no signal and would match most paragraphs.
_STOP_WORDS = {
    *(
        "a",
        "all",
        "and",
        "any",
        "are",
        "as",
        "at",
        "be",
        "by",
        "can",
        "for",
        "in",
        "into",
        "is",
    ),
    *(
        "it",
        "may",
        "no",
        "not",
        "of",
        "or",
        "that",
        "the",
        "this",
        "to",
        "with",
        "you",
        "your",
    ),
}
_N_FOLDS, _N_VARIANTS, _WORD_DROP_RATE = 3, 3, 0.1
_L2_PENALTY = 0.3
_TEMPERATURES = (0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0, 3.0)
_UNKNOWN_OFFSETS = tuple(step / 2 for step in range(-8, 9))


@dataclass(frozen=True)
class LicenseModel:
    """Linear model over binary word n-gram features, giving calibrated log odds against `UNKNOWN`.

    `templates` holds each family's training examples, encoded as indices into `grams`.
    """

    families: Sequence[str]
    grams: Sequence[NGram]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], max_grams: int = 20_000
    ) -> "LicenseModel":
        """Fit on (family, paragraph) pairs, using the `max_grams` most frequent n-grams.

        A temperature and an offset for the unknown class are chosen by cross-validation, so that
        probabilities are calibrated on unseen paragraphs. During calibration, the unknown class
        has the same total weight as all other classes combined.
        """
        families = sorted({family for family, _ in examples} - {UNKNOWN})
        labels = np.array(
            [[UNKNOWN, *families].index(family) for family, _ in examples]
        )
        texts = [
            regex.sub(WORD_SEPARATOR_PATTERN, " ", text.lower()).split()
            for _, text in examples
        ]
        counts = Counter(
            gram for words in compress(texts, labels) for gram in _extract_ngrams(words)
        )
        vocab = {
            gram: index for index, (gram, _) in enumerate(counts.most_common(max_grams))
        }

        def encode(words: Sequence[str]) -> list[int]:
            return [vocab[gram] for gram in _extract_ngrams(words) if gram in vocab]

        def build_features(rows: Sequence[list[int]]) -> SparseRows:
            row_ids = np.arange(len(rows)).repeat([len(gram_ids) for gram_ids in rows])
            column_ids = [gram_id for gram_ids in rows for gram_id in gram_ids]
            return SparseRows(
                row_ids, column_ids, np.ones(len(row_ids)), (len(rows), len(vocab))
            )

        variants = [
            list(map(encode, _augment_with_word_dropout(words))) for words in texts
        ]
        prior = Logistic(
            np.zeros((len(vocab), len(families))), np.full(len(families), -6.0)
        )

        def fit_subset(train_indices: np.ndarray) -> Logistic:
            x_train = build_features(
                [row for index in train_indices for row in variants[index]]
            )
            y_train = labels[train_indices].repeat(_N_VARIANTS)
            return prior.refit(
                x_train, y_train, _balanced_sample_weights(y_train), _L2_PENALTY
            )

        logits = np.zeros((len(texts), len(families)))
        fold_ids = np.arange(len(texts)) % _N_FOLDS
        for fold in range(_N_FOLDS):
            x_val = build_features([encode(words) for words in texts[fold::_N_FOLDS]])
            logits[fold_ids == fold] = fit_subset(
                np.flatnonzero(fold_ids != fold)
            ).logits(x_val)
        temperature, offset = _calibrate(logits, labels)
        model = fit_subset(np.arange(len(texts)))
        templates = [
            list(filter(None, map(encode, compress(texts, labels == label))))
            for label in range(1, len(families) + 1)
        ]
        weights = model.weights / temperature
        intercepts = model.intercepts / temperature - offset
        grams = list(vocab)
        return cls(
            families, grams, weights.round(4).tolist(), intercepts.tolist(), templates
        )


@cache
def default_model() -> LicenseModel:
    """Return the classifier trained on the built-in examples."""
    return LicenseModel.fit(EXAMPLES)


def _extract_ngrams(words: Sequence[str]) -> list[NGram]:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words.

    N-grams containing a numeric token are also dropped: version numbers vary within a family and
    are shared across families.
    """
    distinct = dict.fromkeys([*zip(words), *pairwise(words)])
    informative = (gram for gram in distinct if not _STOP_WORDS.issuperset(gram))
    return [gram for gram in informative if not any(map(str.isdecimal, gram))]


def _augment_with_word_dropout(words: Sequence[str]) -> Iterator[Sequence[str]]:
    """Yield the original paragraph, then copies with words dropped using a deterministic seed."""
    rng = random.Random(" ".join(words))
    yield words
    for _ in range(_N_VARIANTS - 1):
        yield [word for word in words if rng.random() > _WORD_DROP_RATE]


def _balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give every class the same total weight, regardless of size."""
    return len(labels) / len(set(labels)) / np.bincount(labels)[labels]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    sample_weights = _balanced_sample_weights(np.minimum(labels, 1))

    def log_loss(params: tuple[float, float]) -> float:
        probs = logits_to_probabilities(logits / params[0] - params[1])[
            np.arange(len(labels)), labels
        ]
        return -sample_weights @ np.log(probs + 1e-12)

    return min(product(_TEMPERATURES, _UNKNOWN_OFFSETS), key=log_loss)
