"""Tests for the language identifier's n-gram counts and predictions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df_with_extra_columns
from tests.support.rows import create_df, get_executed_plan, collect_rows
from tidegate.llm.language_id import (
    LanguageModel,
    NGramHasher,
    _count_ngrams,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
EXAMPLES = [
    (1, "the weather is rather nice there", "en"),
    (2, "погода сегодня очень хорошая", "ru"),
    (3, None, "fr"),
    (4, "sans étiquette", None),
]
# Synthetic edge cases: null, empty, duplicate and very long texts.
EDGE_CASE_TEXTS = [
    "Abab",
    "",
    None,
    "é€😀é",
    "a",
    "a",
    "12",
    "ab c" * 40_000,
    "xy",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df_with_extra_columns(spark, LABELLED_DOCS_SCHEMA, EXAMPLES)
    )


def test_counts_each_ngram_occurrence_once():
    texts = ["Abab", "", None, "é€😀é", "abc" * 50_000, *["x"] * 20_000]
    actual = [Counter() for _ in texts]
    for block in NGramHasher().sparse_counts(pa.array(texts)):
        for row, feature, count in zip(*block):
            actual[row][feature] += count
    for text, counts in zip(texts, actual):
        text = (text or "").lower()
        expected = Counter(
            text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.values()) == sorted(expected.values())


def test_predictions_use_full_text_and_ignore_other_columns(spark, model):
    expected = {
        "THE OTHER": "en",
        "очень": "ru",
        "the " * 30_000 + "погода " * 100_000: "ru",
        None: "und",
        "": "und",
        "12 + ½ €": "und",
    }
    docs = create_df_with_extra_columns(
        spark,
        LABELLED_DOCS_SCHEMA,
        [(None, text, "en") for text in expected] * 2,
        "score",
    )
    predictions = collect_rows(identify_languages(docs, model))
    assert model.languages == ["en", "ru"]
    assert len(predictions) == 12
    for row in predictions:
        assert row["lang_pred"] == expected[row["text"]]
        assert row["score"] == pytest.approx(0 if row["lang_pred"] == "und" else 1)
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.count(), filtered_df.columns) == (6, docs.columns)


def test_prediction_breaks_ties_alphabetically_and_avoids_shuffle(spark):
    docs = create_df(spark, LABELLED_DOCS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert {
        (row["lang_pred"], row["score"]) for row in collect_rows(predictions_df)
    } == {("a", 0.5)}
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_untrained_model_predicts_und_and_skips_score_threshold(spark, model):
    empty_df = create_df(spark, LABELLED_DOCS_SCHEMA, [])
    docs = create_df(spark, LABELLED_DOCS_SCHEMA, EXAMPLES)
    untrained_model = train_language_model(empty_df)
    assert {
        row["lang_pred"]
        for row in collect_rows(identify_languages(docs, untrained_model))
    } == {"und"}
    assert filter_by_language_score(docs, untrained_model).count() == 3
    assert not collect_rows(identify_languages(empty_df, model))


def features_of(text, hasher):
    """Return reference counts of a text's hashed n-grams, hashing one character at a time."""
    text, feature_counts = (text or "").lower(), Counter()
    lengths = range(1, hasher.longest + 1)
    ngram_counts = Counter(
        text[i : i + n] for n in lengths for i in range(len(text) - n + 1)
    )
    for ngram, count in ngram_counts.items():
        hash_value = 0
        for character in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character) + 1)
                * 0x9E3779B1
                % 2**32
            )
        feature_counts[hash_value >> (32 - hasher.bits)] += count
    return feature_counts


def test_training_counts_edge_case_ngrams_without_sorting(monkeypatch):
    monkeypatch.delattr(np, "sort")
    hasher = NGramHasher()
    actual = Counter()
    expected = Counter()
    batch = pa.record_batch({"lang": ["a", "b"] * 5, "text": EDGE_CASE_TEXTS})
    for slots, counts in _count_ngrams([batch[:0], batch], ["a", "b"], hasher):
        actual.update(np.repeat(slots, counts).tolist())
    for row, text in enumerate(EDGE_CASE_TEXTS):
        for feature, count in features_of(text, hasher).items():
            expected[row % 2 << hasher.bits | feature] += count
    assert actual == expected


@pytest.mark.parametrize(
    "ngrams", [NGramHasher(), NGramHasher(1, 8), NGramHasher(6, 12)]
)
@pytest.mark.parametrize(
    ("n_languages", "may_sort"), [(1, False), (8, False), (9, True)]
)
def test_edge_case_scores_match_reference(monkeypatch, ngrams, n_languages, may_sort):
    weights = -np.random.default_rng(0).random(
        (n_languages, 1 << ngrams.bits), np.float32
    )
    languages = list(map(str, range(n_languages)))
    priors = -np.arange(n_languages) / 10
    if not may_sort:
        monkeypatch.delattr(np, "sort")
    predictions = LanguageModel(languages, priors, weights, ngrams).predict(
        pa.array(EDGE_CASE_TEXTS)
    )
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions.to_pylist(), strict=True):
        counts = features_of(text, ngrams)
        logits = priors + weights[:, list(counts)] @ np.array(
            list(counts.values()), float
        )
        expected = languages[logits.argmax()], 1 / np.exp(logits - logits.max()).sum()
        lang, score = expected if any(map(str.isalpha, text or "")) else ("und", 0)
        assert prediction == {"lang": lang, "score": pytest.approx(score, rel=1e-9)}
