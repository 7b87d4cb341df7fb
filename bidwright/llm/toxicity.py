"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

Each distinct word in a batch is matched against the lexicon (see `levenshtein`). A match is
down-weighted if it is misspelt, quoted or in reported speech, and up-weighted if it addresses the
reader. The score is a logistic regression over the summed matches per term. The terms, their
weights and the benign words that resemble them are learned from labels. Scoring shuffles no text,
and fitting shuffles only the labelled texts that are near-duplicate candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm import arrays, runtime
from bidwright.llm.levenshtein import MAX_WORD_LENGTH, NO_TERM, LexiconTrie
from bidwright.llm.logistic import Logistic, SparseRows, logits_to_probabilities
from bidwright.llm.near_duplicates import find_near_duplicates
from bidwright.llm.runtime import MEGABYTE, Columns
from bidwright.llm.words import Words, find_byte_prefix, is_space
from bidwright.schema import require_columns
from bidwright.sources.scratch import materialize, materialize_with_metrics

# Common English insults, treated as toxic unless the labels show otherwise.
SEED_TERMS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dimwit",
        "disgusting",
        "dumbass",
        "idiot",
    ),
    *("imbecile", "jackass", "loser", "moron", "pathetic", "scum", "scumbag", "stupid"),
    "worthless",
)
# Benign English words at edit distance 1 from a seed term.
LOOKALIKES = (
    *(
        "batch",
        "birch",
        "boron",
        "botch",
        "bustard",
        "butch",
        "closer",
        "ditch",
        "hitch",
        "idiom",
    ),
    *(
        "itch",
        "laser",
        "loner",
        "looser",
        "lose",
        "loses",
        "lover",
        "lower",
        "mormon",
        "morn",
    ),
    *("pitch", "witch"),
)
# Context cues: words that mark a following term as reported speech, and words that target someone.
REPORTING_WORDS = (
    *(
        "call",
        "called",
        "calling",
        "calls",
        "insult",
        "quote",
        "quoted",
        "said",
        "says",
        "slur",
    ),
    *("term", "word", "words", "wrote"),
)
SECOND_PERSON_WORDS = ("you", "your", "yours", "yourself", "yourselves")

# Leetspeak substitutions, and symbols that may mask a letter inside a word.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IN_WORD_SYMBOLS = b"*@$!"
_QUOTATION_MARKS = '"“”„«»'

_MISSPELT = 0.7
_QUOTED = 0.2
_REPORTED = 0.4
_ADDRESSED = 2.0
_MISSPELLINGS_PER_USE = 0.05
_MAX_QUOTATION_LENGTH = 40
_SEED_WEIGHT, _PRIOR_INTERCEPT = 3.0, -4.0
_SLICE_BYTES = 2 * MEGABYTE
_COUNTS_SCHEMA = "word string, clean bigint, toxic bigint"


@dataclass(frozen=True)
class ToxicitySettings:
    """Limits on training and broadcast size, and term matching options.

    The classifier is fitted on at most `max_training_rows` labelled rows, sampled by id hash. A
    word is a candidate term if most documents containing it are toxic and its log-likelihood ratio
    is at least `min_evidence`. Every candidate is fitted, and kept if its weight is at least
    `min_weight`. Terms of 5+ letters allow one edit and those of 12+ two, capped at `max_edits`.
    """

    max_training_rows: int = 200_000
    min_evidence: float = 6.0
    min_weight: float = 1.0
    max_edits: int = 2
    window_words: int = 5
    seed_terms: Sequence[str] = SEED_TERMS


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and the rules for handling their fuzzy matches.

    `lookalikes` are benign, and `variants` count as exact matches. For any other fuzzy match,
    `trust` gives the per-term probability that it is a misspelling of the term.
    """

    terms: Sequence[str]
    trust: np.ndarray
    settings: ToxicitySettings
    lookalikes: Sequence[str] = LOOKALIKES
    variants: Sequence[str] = ()

    @cached_property
    def trie(self) -> LexiconTrie:
        """A trie of the terms for fuzzy matching."""
        allowed_edits = [(len(term) >= 5) + (len(term) >= 12) for term in self.terms]
        return LexiconTrie(
            self.terms, np.minimum(allowed_edits, self.settings.max_edits).tolist()
        )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each word's nearest term (or `NO_TERM`) and the edit distance to it."""
        if not self.settings.max_edits:
            term_ids = pc.index_in(words, pa.array(self.terms, pa.string())).fill_null(
                NO_TERM
            )
            return term_ids.to_numpy(), np.zeros(len(words), int)
        term_ids, distances = self.trie.nearest(words)
        return (
            np.where(
                _is_in(words, self.lookalikes) & (distances > 0), NO_TERM, term_ids
            ),
            distances,
        )

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, term id, strength) arrays.

        A single exact match with no context cues has strength 1.
        """
        words = Words.of_letters(texts, _IN_WORD_SYMBOLS)
        codes, dictionary = _normalise_leetspeak(words)
        term_ids, distances = self.nearest(dictionary)
        distances[_is_in(dictionary, self.variants)] = 0
        matches = np.flatnonzero((term_ids != NO_TERM)[codes])
        term_ids = term_ids[codes[matches]]
        distances = distances[codes[matches]]
        text_indices = words.offsets.searchsorted(matches, "right") - 1
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]

        def has_cue_in_window(cues: Sequence[str], end_offset: int) -> np.ndarray:
            cue_positions = np.flatnonzero(_is_in(dictionary, cues)[codes])
            lookback = self.settings.window_words
            window = np.maximum(text_starts, matches - lookback), np.minimum(
                text_ends, matches + end_offset
            )
            return cue_positions.searchsorted(window[1]) > cue_positions.searchsorted(
                window[0]
            )

        is_quoted = _is_quoted(words, matches, text_starts, text_ends)
        is_reported = has_cue_in_window(REPORTING_WORDS, 0)
        is_addressed = has_cue_in_window(
            SECOND_PERSON_WORDS, self.settings.window_words + 1
        )
        weights = np.where(
            distances > 0, self.trust[term_ids] * _MISSPELT**distances, 1.0
        )
        weights *= _QUOTED**is_quoted * _REPORTED**is_reported
        weights *= _ADDRESSED ** (is_addressed & ~is_quoted & ~is_reported)
        pairs, pair_indices = np.unique(
            text_indices << 32 | term_ids, return_inverse=True
        )
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.log2(1 + np.bincount(pair_indices, weights)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression classifier over its terms."""

    lexicon: Lexicon
    classifier: Logistic

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit a model on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

        Null ids and labels are ignored, and a document with several labels is toxic if any of them
        is. Exact or near duplicates with the same label are all used, but share the weight of one
        document. Without labels, the model falls back to the seed terms at their prior weight.
        """
        with runtime.workspace(docs.sparkSession):
            examples = _sample_training_examples(
                docs, labels, settings.max_training_rows
            )
            examples, toxic_rate = _group_duplicate_examples(examples)
            word_counts = materialize(_count_words_by_label(examples))
            term_counts = _select_candidate_terms(
                word_counts, toxic_rate or 1.0, settings
            )
            terms, classifier = _fit_term_weights(examples, list(term_counts), settings)
            term_counts = {term: term_counts[term] for term in terms}
            return cls(
                _classify_term_neighbours(word_counts, term_counts, settings),
                classifier,
            )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each document is toxic, based only on its full `text`.

        Null and empty texts score the same as any text with no matches. All rows are preserved,
        including duplicates, and an existing `output_col` column is replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return runtime.with_text_columns(
            docs,
            lambda texts: [broadcast_model.value.scores(texts)],
            f"{output_col} double",
            _SLICE_BYTES,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns."""
        score_col = runtime.unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of non-null texts."""
        features = SparseRows(
            *self.lexicon.evidence(texts), (len(texts), len(self.lexicon.terms))
        )
        return logits_to_probabilities(self.classifier.logits(features))[:, 1]


def _normalise_leetspeak(words: Words) -> tuple[np.ndarray, pa.Array]:
    codes, dictionary = words.coded()
    data, offsets = arrays.byte_view(dictionary)
    return codes, arrays.binary_array(_LEETSPEAK_TABLE[data], offsets).cast(pa.string())


def _is_in(words: pa.Array, values: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(values, pa.string())))


def _is_quoted(
    words: Words, matches: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Check whether the quotation marks on either side of each match enclose a short quotation."""
    data = words.data
    marks = [
        (find_byte_prefix(data, mark), len(mark))
        for mark in map(str.encode, _QUOTATION_MARKS)
    ]
    mark_starts = np.sort(np.concatenate([positions for positions, _ in marks]))
    mark_ends = np.sort(
        np.concatenate([positions + length for positions, length in marks])
    )
    may_open = is_space(data[mark_starts - 1]) | np.isin(
        data[mark_starts - 1], list(b"([:")
    )
    is_opening = may_open & ~is_space(data[mark_ends])
    is_closing = ~is_space(data[mark_starts - 1])
    # Quotations as word index ranges. The last range is a sentinel for "no quotation".
    opening_indices = np.flatnonzero(is_opening[:-1] & is_closing[1:])
    quote_starts = np.append(
        words.starts.searchsorted(mark_starts[opening_indices]), len(words.starts)
    )
    quote_ends = np.append(
        words.starts.searchsorted(mark_starts[opening_indices + 1]), len(words.starts)
    )
    quote_indices = quote_ends.searchsorted(matches, "right")
    quote_starts = quote_starts[quote_indices]
    quote_ends = quote_ends[quote_indices]
    return (
        (text_starts <= quote_starts)
        & (quote_starts <= matches)
        & (quote_ends <= text_ends)
        & (quote_ends - quote_starts <= _MAX_QUOTATION_LENGTH)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    require_columns(labels, ["doc_id", "toxic"], "the labels")
    labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    is_toxic = F.max("toxic").cast("int") > 0
    labels = labels.groupBy("doc_id").agg(is_toxic.cast("int").alias("toxic"))
    sample = F.broadcast(materialize(labels.orderBy(F.xxhash64("doc_id")).limit(limit)))
    examples = docs.select("doc_id", runtime.sanitized_text()).join(sample, "doc_id")
    examples = runtime.deduplicate_by_id(examples, "doc_id", "text")
    # Ids may be of any type, but near-duplicate detection needs integers.
    return materialize(examples.withColumn("doc_id", F.monotonically_increasing_id()))


def _group_duplicate_examples(examples: DataFrame) -> tuple[DataFrame, float | None]:
    """Add each example's duplicate `group` and its size (`copies`), and return the toxic rate.

    The rate is the fraction of groups that are toxic. Near duplicates with different labels are
    counted separately, since the few words that differ may be the toxic ones.
    """
    groups = find_near_duplicates(examples).select(
        "doc_id", F.col("component_id").alias("group")
    )
    members = materialize(groups.join(examples.select("doc_id", "toxic"), "doc_id"))
    group_sizes = members.groupBy("group", "toxic").agg(F.count("*").alias("copies"))
    group_sizes, metrics = materialize_with_metrics(group_sizes, share=F.avg("toxic"))
    duplicates = members.join(group_sizes.where("copies > 1"), ["group", "toxic"]).drop(
        "toxic"
    )
    duplicates, _ = runtime.materialize_for_join(duplicates)
    return (
        examples.join(duplicates, "doc_id", "left").fillna({"copies": 1}),
        metrics["share"],
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the duplicate groups and the texts that contain each `word`, by label."""

    def find_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        words = Words.of_letters(texts, _IN_WORD_SYMBOLS)
        codes, dictionary = _normalise_leetspeak(words)
        pairs = np.sort(arrays.offsets_to_parent_indices(words.offsets) << 32 | codes)
        pairs = pairs[arrays.find_run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF, dictionary

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            text_indices, codes, dictionary = find_distinct_words(batch["text"])
            word_label_keys = 2 * codes + batch["toxic"].to_numpy()[text_indices]
            yield dictionary, *np.bincount(
                word_label_keys, minlength=2 * len(dictionary)
            ).reshape(-1, 2).T

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            text_indices, codes, dictionary = find_distinct_words(batch["text"])
            toxic = batch["toxic"].to_numpy()[text_indices]
            yield dictionary.take(codes), 1 - toxic, toxic, batch["group"].take(
                text_indices
            )

    singletons = examples.where("copies = 1")
    duplicates = examples.where("copies > 1")
    exploded = runtime.map_batches(
        duplicates, explode_words, f"{_COUNTS_SCHEMA}, group bigint"
    )
    counts = runtime.map_batches(singletons, count_words, _COUNTS_SCHEMA).withColumn(
        "count", F.lit(1)
    )
    counts = counts.unionByName(
        exploded.groupBy(*exploded.columns).count().drop("group")
    )
    group_aggs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    text_aggs = [
        F.expr(f"sum({label} * count) as {label}_texts") for label in ("clean", "toxic")
    ]
    return counts.groupBy("word").agg(*group_aggs, *text_aggs)


def _select_candidate_terms(
    word_counts: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> dict[str, int]:
    """Return the seed terms and the words associated with toxicity, with their toxic group counts.

    Duplicates add to a word's evidence only if it occurs in several toxic groups. This admits a
    rare term in duplicated texts, but not the entire vocabulary of one heavily duplicated text.
    """

    def weighted_log_ratio(observed_col: str, expected: Column) -> Column:
        return F.coalesce(
            F.col(observed_col) * F.log(F.try_divide(observed_col, expected)),
            F.lit(0.0),
        )

    def log_likelihood_ratio(clean_col: str, toxic_col: str) -> Column:
        total = F.col(clean_col) + F.col(toxic_col)
        return weighted_log_ratio(toxic_col, total * toxic_rate) + weighted_log_ratio(
            clean_col, total * (1 - toxic_rate)
        )

    llr_with_duplicates = F.when(
        F.col("toxic") > 1, log_likelihood_ratio("clean_texts", "toxic_texts")
    )
    llr_with_duplicates = F.when(
        F.col("toxic_texts") > F.col("clean_texts"), llr_with_duplicates
    )
    evidence = F.greatest(log_likelihood_ratio("clean", "toxic"), llr_with_duplicates)
    is_mostly_toxic = F.col("toxic") / (F.col("clean") + F.col("toxic")) > max(
        0.5, toxic_rate
    )
    is_valid_length = F.length("word") <= MAX_WORD_LENGTH - settings.max_edits
    candidates = word_counts.where(
        is_mostly_toxic & is_valid_length & (evidence >= settings.min_evidence)
    )
    candidates = candidates.orderBy(
        log_likelihood_ratio("clean", "toxic").desc(), "word"
    )
    return dict.fromkeys(settings.seed_terms, 0) | dict(
        candidates.select("word", "toxic").collect()
    )


def _classify_term_neighbours(
    word_counts: DataFrame, term_counts: dict[str, int], settings: ToxicitySettings
) -> Lexicon:
    lexicon = Lexicon(list(term_counts), np.ones(len(term_counts)), settings)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.coalesce_batches(batches, 100_000):
            term_ids, distances = lexicon.nearest(batch["word"])
            fuzzy_matches = np.flatnonzero((term_ids != NO_TERM) & (distances > 0))
            yield *batch.take(fuzzy_matches).columns, term_ids[fuzzy_matches]

    word_counts = word_counts.select("word", "clean", "toxic")
    neighbours = runtime.map_batches(
        word_counts, find_neighbours, f"{_COUNTS_SCHEMA}, term int"
    )
    neighbours = neighbours.toArrow().sort_by("word")
    words, clean_counts, toxic_counts, term_ids = (
        column.to_numpy() for column in neighbours.columns
    )
    # Good-Turing estimate: neighbours seen once predict the number of unseen benign neighbours.
    # Per-term counts are small, so smooth them with the mean over all terms.
    singleton_counts = np.bincount(
        term_ids[(clean_counts == 1) & (toxic_counts == 0)], minlength=len(term_counts)
    )
    expected_benign = (
        singleton_counts + singleton_counts.sum() / max(1, len(term_counts))
    ) / 2
    expected_misspelt = 0.5 + _MISSPELLINGS_PER_USE * np.array(
        list(term_counts.values())
    )
    return replace(
        lexicon,
        trust=expected_misspelt / (expected_misspelt + expected_benign),
        lookalikes=[*LOOKALIKES, *words[clean_counts > toxic_counts]],
        variants=list(words[toxic_counts > clean_counts]),
    )


def _fit_term_weights(
    examples: DataFrame, candidates: list[str], settings: ToxicitySettings
) -> tuple[list[str], Logistic]:
    """Fit candidate weights on exact matches, drop those below `min_weight`, and refit the rest."""
    exact_lexicon = Lexicon(
        candidates, np.ones(len(candidates)), replace(settings, max_edits=0)
    )
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(exact_lexicon)

    def extract_features(texts: pa.Array) -> Columns:
        text_indices, term_ids, strengths = broadcast_lexicon.value.evidence(texts)
        offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
        return arrays.list_array(term_ids, offsets), arrays.list_array(
            strengths, offsets
        )

    schema = "terms array<int>, strengths array<double>"
    features_df = runtime.with_text_columns(
        examples, extract_features, schema, _SLICE_BYTES
    )
    group_cols = ("toxic", "terms", "strengths", "copies")
    rows = (
        features_df.groupBy(*group_cols)
        .count()
        .withColumn("order", F.xxhash64(*group_cols))
        .toArrow()
    )
    rows = rows.sort_by("order")
    labels, term_ids, strengths, group_sizes, row_counts, _ = (
        c.combine_chunks() for c in rows.columns
    )
    # The duplicates in a group share the weight of one document.
    row_weights = row_counts.to_numpy() / group_sizes.to_numpy()
    row_indices = np.arange(len(rows)).repeat(term_ids.value_lengths())
    term_ids, strengths = term_ids.flatten().to_numpy(), strengths.flatten().to_numpy()
    is_seed = pd.Index(candidates).isin(settings.seed_terms)

    def fit_classifier(term_mask: np.ndarray, l2: float, pooling: float) -> Logistic:
        """Fit with an extra feature summing all matches, so rare terms share a pooled weight."""
        entry_mask = term_mask[term_ids]
        n_terms = term_mask.sum()
        col_indices = np.append(
            term_mask.cumsum()[term_ids[entry_mask]] - 1,
            np.full(entry_mask.sum(), n_terms),
        )
        values = np.append(strengths[entry_mask], pooling * strengths[entry_mask])
        features = SparseRows(
            np.tile(row_indices[entry_mask], 2),
            col_indices,
            values,
            (len(rows), n_terms + 1),
        )
        prior_weights = np.append(_SEED_WEIGHT * is_seed[term_mask], 0)[:, None]
        prior = Logistic(prior_weights, np.array([_PRIOR_INTERCEPT]))
        lower_bound = -np.inf if pooling else 0.0
        fitted = prior.refit(features, labels.to_numpy(), row_weights, l2, lower_bound)
        weights = fitted.weights[:-1] + pooling * fitted.weights[-1]
        return Logistic(weights.clip(0), fitted.intercepts)

    unpooled_model = fit_classifier(
        np.ones(len(candidates), bool), l2=0.02, pooling=0.0
    )
    is_selected = unpooled_model.weights[:, 0] >= settings.min_weight
    return list(compress(candidates, is_selected)), fit_classifier(
        is_selected, l2=0.1, pooling=3.0
    )
