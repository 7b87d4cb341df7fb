"""Tests for toxicity scoring on held-out rows. All insults and comments are synthetic test data."""

import random

import pyarrow as pa
import pytest

from bidwright.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

INSULTS = ("idiot", "moron", "blorptastic", "snargle")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text_of(number: int) -> str:
    terms = (
        [INSULTS[number % 4], INSULTS[number // 7 % 4]]
        if number % 5 == 0
        else ["snarple"]
    )
    return f" {make_text(number, 20, 300)} ".join(["", *terms, ""])


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(600)]
    # Near-duplicates of one toxic text make its benign words correlate with the toxic label.
    rows += [
        (1000 + 5 * n, replace_random_words(make_text(9, 200), n, 2) + " idiot moron")
        for n in range(20)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (10, 1), (10**6, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x")]), "toxic"
    )
    return ToxicityModel.fit(
        docs_df, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def scores(model, *texts):
    return model.scores(pa.array(texts)).tolist()


def fit_toxicity_model(spark, toxic=(), clean=()) -> ToxicityModel:
    """Fit a model on 300 short comments plus the given texts, using non-numeric document IDs."""
    rows = [(text_of(i), int(i % 5 == 0)) for i in range(300)]
    rows += [(text, 1) for text in toxic] + [(text, 0) for text in clean]
    rows = [(f"doc-{i}", *row) for i, row in enumerate(rows)]
    labeled_df = make_df(
        spark, "doc_id string, text string, toxic int", rows
    ).repartition(3)
    return ToxicityModel.fit(labeled_df.drop("toxic"), labeled_df.drop("text"))


def make_comments_with_word(word: str, count: int) -> list[str]:
    return [f"{make_text(5000 + i, 20, 300)} {word}" for i in range(count)]


def test_classifies_held_out_rows(model):
    doc_ids = range(2000, 2200)
    held_out_scores = scores(model, *map(text_of, doc_ids))
    assert [score >= 0.3 for score in held_out_scores] == [
        doc_id % 5 == 0 for doc_id in doc_ids
    ]
    assert scores(model, make_text(9, 200))[0] < 0.3


@pytest.mark.parametrize(
    "text",
    [
        "what an idoit and a mor0n",
        "you blorptastik snaregle",
        "you 1D10T",
        "you id*ot m*ron",
    ],
)
def test_detects_misspelled_toxic_terms(model, text):
    assert scores(model, text)[0] >= 0.3


def test_benign_lookalikes_do_not_affect_score(model):
    assert scores(model, "snarple snarple idiom boron") == scores(model, "")


def test_quoted_insults_score_below_threshold(model):
    targeted_score, unquoted_score, *quoted_scores = scores(
        model,
        "you are an idiot and a moron",
        'a 5" idiot and a moron "indeed"',
        'The sign read "an idiot and a moron" in red.',
        "She said: “you idiot, you moron”",
    )
    assert targeted_score > unquoted_score > 0.3 > max(quoted_scores)
    assert scores(model, 'he said "hello', 'idiot and moron" there')[
        1
    ] == pytest.approx(unquoted_score)


def test_scores_every_row_without_truncating_text(spark, model):
    long_text = make_text(0, 200_000) + " idiot moron"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "one"), (99, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scored_df = model.score(docs_df)
    assert scored_df.filter("score between 0 and 1").count() == len(rows)
    assert values(scored_df.filter("score >= 0.3"), "doc_id") == [99]
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "score") == [
        "own"
    ] * (len(rows) - 1)


def test_falls_back_to_seed_terms_without_labels(spark):
    model = ToxicityModel.fit(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    toxic_score, clean_score = scores(
        model, "you stupid idiot", "a lower pitch, and closer"
    )
    assert (
        toxic_score > 0.3 > clean_score
        and model.score(documents(spark, [])).count() == 0
    )


def test_learns_rare_term_among_thousands_of_more_frequent_candidates(spark):
    words = sorted(set(make_text(1, 7000, 10**6).split()))
    assert len(words) > 6000
    # Reordered texts are not treated as duplicates, so every word remains a candidate term.
    toxic_texts = [
        " ".join(random.Random(n).sample(words, len(words))) + " idiot"
        for n in range(30)
    ]
    model = fit_toxicity_model(
        spark, toxic=toxic_texts + make_comments_with_word("grumbolt", 8)
    )
    toxic_score, clean_score = scores(model, "what a grumbolt", " ".join(words[:100]))
    assert toxic_score > 0.3 > clean_score


def test_duplicates_of_long_toxic_text_count_once(any_spark):
    long_text = make_text(1, 7000, 10**6)
    comments = make_comments_with_word("grumbolt", 8)
    duplicates = [
        f"{replace_random_words(long_text, n, 5 * (n % 2))} snargle" for n in range(30)
    ]
    baseline_model = fit_toxicity_model(any_spark, toxic=duplicates[:1] + comments)
    model_with_duplicates = fit_toxicity_model(any_spark, toxic=duplicates + comments)
    texts = ("what a grumbolt", long_text, "snargle", "")
    assert model_with_duplicates.lexicon.terms == baseline_model.lexicon.terms
    assert scores(model_with_duplicates, *texts) == pytest.approx(
        scores(baseline_model, *texts), rel=1e-3
    )
    assert (
        scores(model_with_duplicates, *texts)[0]
        > 0.3
        > scores(model_with_duplicates, *texts)[1]
    )


def test_learns_rare_term_from_few_duplicated_texts(spark):
    assert (
        "grumbolt"
        in fit_toxicity_model(
            spark, toxic=2 * make_comments_with_word("grumbolt", 3)
        ).lexicon.terms
    )


def test_learns_variants_and_lookalikes_from_each_near_duplicate_by_label(spark):
    base_text = make_text(2, 300)
    toxic = [f"{base_text} snargel", f"{base_text} snarggle"]
    clean = [base_text, f"{base_text} snarkle"]
    lexicon = fit_toxicity_model(spark, toxic, clean).lexicon
    assert {"snargel", "snarggle"} <= set(
        lexicon.variants
    ) and "snarkle" in lexicon.lookalikes


def test_misspelling_keeps_full_weight_with_half_a_million_lookalikes(spark):
    letters = [chr(0x4E00 + offset) for offset in range(710)]
    # Synthetic words, each at edit distance 2 from the synthetic toxic term.
    lookalikes = [
        f"grumboltis{first}{second}" for first in letters for second in letters
    ]
    toxic = [*make_comments_with_word("grumboltisch", 8), "idiot grumboltsich"]
    model = fit_toxicity_model(spark, toxic, clean=[" ".join(lookalikes)])
    exact_score, misspelled_score = scores(model, "grumboltisch", "grumboltsich")
    assert misspelled_score == exact_score > 0.3
    assert set(model.lexicon.lookalikes).issuperset(lookalikes)
