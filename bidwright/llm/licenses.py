"""Detect licence notices in documents using only built-in DataFrame functions.

Each paragraph is classified by logistic regression over its unigrams and bigrams (see
`license_model`). A prediction is confirmed if the paragraph also contains most of the n-grams in
one of the family's templates. The vocabulary is broadcast, so only matched n-grams are shuffled.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm.license_examples import EXAMPLES, UNKNOWN
from bidwright.llm.license_model import (
    WORD_SEPARATOR_PATTERN,
    LicenseModel,
    default_model,
)
from bidwright.llm.runtime import select_texts_by_id

# Split at a blank line or a line that ends a sentence. Other newlines are treated as line wraps.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"


def fit_license_model(labelled: DataFrame, max_examples: int = 5_000) -> LicenseModel:
    """Train a classifier on the built-in examples plus the (`family`, `text`) rows of `labelled`.

    At most `max_examples` rows are used, sampled by hash. Rows with nulls are skipped.
    """
    labelled = labelled.select("family", "text").dropna().distinct()
    sample = (
        labelled.orderBy(F.xxhash64("family", "text")).limit(max_examples).collect()
    )
    return LicenseModel.fit([*EXAMPLES, *sample])


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Classify each paragraph that contains a model n-gram. Others are unknown and are omitted.

    Returns `doc_id`, `paragraph_no` (zero-based), the predicted `family`, its `probability`,
    `similarity` (the highest fraction of a template's n-grams found in the paragraph, across that
    family's templates) and `is_confirmed`. Rows with a null id are dropped, duplicate ids resolve
    to the maximum text value, and other input columns are ignored.
    """
    return _classify(select_texts_by_id(docs), model or default_model(), min_similarity)


def scan_licenses(
    docs: DataFrame, model: LicenseModel | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Aggregate confirmed paragraphs (see `classify_paragraphs`) into one row per document.

    `license`, `probability` and `similarity` come from the highest-probability paragraph, with
    ties going to the family name that sorts last. `families` lists all confirmed families, and
    `n_notices` counts the confirmed paragraphs. If there are none, as for a null or empty text,
    the licence is unknown and both scores are null.
    """
    texts = select_texts_by_id(docs)
    paragraphs = _classify(texts, model or default_model(), min_similarity)
    notice = F.when(
        F.col("is_confirmed"), F.struct("probability", "family", "similarity")
    )
    notices = paragraphs.groupBy("doc_id").agg(
        F.max(notice).alias("best"),
        F.collect_set(notice["family"]).alias("families"),
        F.count(notice).alias("n_notices"),
    )
    return (
        texts.select("doc_id")
        .join(notices, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            F.sort_array(F.coalesce("families", F.array())).alias("families"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        )
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _match_ngrams(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the n-grams found in each paragraph, as indices into `model.grams`."""
    vocab = texts.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(_typed_literal(model.grams, "array<array<string>>")).alias(
            "gram", "spelt"
        )
    )
    second_word_hash = F.xxhash64(F.get("spelt", 1))
    # Group n-grams by their first word so that each word in the text needs only one lookup.
    ngram_lookup = vocab.groupBy(F.get("spelt", 0).alias("word")).agg(
        F.max(F.when(F.size("spelt") == 1, F.col("gram"))).alias("alone"),
        F.map_from_entries(
            F.collect_list(
                F.when(F.size("spelt") == 2, F.struct(second_word_hash, "gram"))
            )
        ).alias("followed_by"),
    )
    paragraphs = F.posexplode_outer(F.split("text", _PARAGRAPH_BREAK_PATTERN))
    words = (
        texts.select("doc_id", paragraphs.alias("paragraph_no", "paragraph"))
        .withColumn("words", F.split(F.lower("paragraph"), WORD_SEPARATOR_PATTERN))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(
            "doc_id",
            "paragraph_no",
            "word",
            F.get("words", F.col("place") + 1).alias("next"),
        )
    )
    matched_ids = F.array("alone", F.try_element_at("followed_by", F.xxhash64("next")))
    return (
        words.join(F.broadcast(ngram_lookup), "word")
        .select("doc_id", "paragraph_no", F.explode_outer(matched_ids).alias("gram"))
        .filter("gram is not null")
        .groupBy("doc_id", "paragraph_no")
        .agg(F.sort_array(F.collect_set("gram")).alias("grams"))
    )


def _classify(
    texts: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    weights = _typed_literal(model.weights, "array<array<double>>")
    logits = F.aggregate(
        "grams",
        _typed_literal(model.intercepts, "array<double>"),
        lambda acc, gram_id: F.zip_with(acc, weights[gram_id], lambda a, b: a + b),
    )
    templates = _typed_literal([[], *model.templates], "array<array<array<int>>>")[
        F.col("class")
    ]
    overlaps = F.transform(
        templates, lambda t: F.size(F.array_intersect(t, "grams")) / F.size(t)
    )
    is_confirmed = (F.col("family") != UNKNOWN) & (
        F.col("similarity") >= min_similarity
    )
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top"))
    )
    return (
        _match_ngrams(texts, model)
        .withColumn("logits", F.array_prepend(logits, 0.0))
        .withColumn("top", F.array_max("logits"))
        .withColumn("class", F.array_position("logits", F.col("top")).cast("int") - 1)
        .select(
            "doc_id",
            "paragraph_no",
            F.lit([UNKNOWN, *model.families])[F.col("class")].alias("family"),
            (1 / sum_exp).alias("probability"),
            F.coalesce(F.array_max(overlaps), F.lit(0.0)).alias("similarity"),
        )
        .withColumn("is_confirmed", is_confirmed)
    )
