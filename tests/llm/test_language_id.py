import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import language_id
from lakeferry.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from lakeferry.llm.scripts import extract_words
from lakeferry.llm.tables import read_table
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import documents, collect_ordered_column, generate_random_text

# Synthetic languages: two have overlapping Latin alphabets, and two use distinct scripts.
ALPHABETS = {
    "aa": "abcdefghij",
    "bb": "efghijklmn",
    "ru": "абвгдежз",
    "zh": "的一是不了人",
}
LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_random_text(rng, 200, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for _ in range(10)
    ]
    return train_language_model(
        create_local_dataframe(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*rows, (None, "xx"), ("123", "yy"), ("abc", None)],
        )
    )


def compute_word_scores(model, word):
    """Return the word's score for each language, computed one feature at a time."""
    words, features = extract_words([word])
    candidates = np.flatnonzero(model.uses_script[:, words.scripts[0]])
    feature_ids = [*features.characters, *features.trigrams, *features.words]
    raw_scores = {
        language: sum(
            model.log_probabilities[language, feature_id] for feature_id in feature_ids
        )
        / 2
        for language in candidates
    }
    relative_scores = {
        language: max(score - max(raw_scores.values()), -8)
        for language, score in raw_scores.items()
    }
    return np.array(
        [
            relative_scores.get(language, -100)
            for language in range(len(model.languages))
        ],
        float,
    )


def brute_force_best_labellings(model, text, penalty):
    """Yield (language, score, spans) for each optimal labelling of the text's words."""
    words = list(re.finditer(r"\w+", text))
    scores = [compute_word_scores(model, word[0]) for word in words]

    def score_path(path):
        return sum(
            word_scores[label] for word_scores, label in zip(scores, path)
        ) - penalty * len(list(itertools.groupby(path)))

    path_scores = {
        path: score_path(path)
        for path in itertools.product(range(len(model.languages)), repeat=len(words))
    }
    best_score = max(path_scores.values())
    for labels in (
        path for path in path_scores if path_scores[path] > best_score - 1e-4
    ):
        letter_counts = Counter(
            label for word, label in zip(words, labels) for _ in word[0]
        )
        top_label = max(sorted(letter_counts), key=letter_counts.get)
        likelihoods = np.exp(
            sum(
                word_scores
                for word_scores, label in zip(scores, labels)
                if label == top_label
            )
        )
        spans = [
            (label, list(group))
            for label, group in itertools.groupby(range(len(words)), labels.__getitem__)
        ]
        spans = [
            (
                words[indices[0]].start(),
                words[indices[-1]].end(),
                model.languages[label],
            )
            for label, indices in spans
        ]
        yield model.languages[top_label], likelihoods[
            top_label
        ] / likelihoods.sum() * letter_counts[top_label] / letter_counts.total(), spans


@pytest.mark.parametrize("penalty", [2.9, 20.0])
def test_predictions_match_brute_force(spark, model, penalty):
    rng = random.Random(7)

    def generate_word():
        return generate_random_text(
            rng, 1, rng.choice([*ALPHABETS.values()])
        ) + rng.choice([" ", ", ", "\n", " 😀 "])

    texts = [
        "".join(generate_word() for _ in range(rng.choice([1, 3, 5])))
        for _ in range(80)
    ]
    predictions = (
        identify_languages(documents(spark, texts), model, switch_penalty=penalty)
        .orderBy("doc_id")
        .collect()
    )
    for row in predictions:
        actual = (
            row.language,
            pytest.approx(row.language_score, abs=1e-4),
            list(map(tuple, row.language_spans)),
        )
        assert actual in brute_force_best_labellings(model, row.text, penalty), row.text


def test_viterbi_finds_optimal_path():
    word_counts = np.array([4, 0, 6, 1, 6, 3])
    scores = (
        np.random.default_rng(0).normal(size=(word_counts.sum(), 3)).astype(np.float32)
    )
    split_indices = np.cumsum(word_counts)[:-1]
    for doc_scores, labels in zip(
        np.split(scores, split_indices),
        np.split(viterbi_decode(scores, word_counts, 0.7), split_indices),
    ):

        def score_path(path, doc_scores=doc_scores):
            return sum(
                doc_scores[i, label] for i, label in enumerate(path)
            ) - 0.7 * np.count_nonzero(np.diff(path))

        assert score_path(labels) == pytest.approx(
            max(map(score_path, itertools.product(range(3), repeat=len(doc_scores))))
        )


@pytest.mark.parametrize("penalty", [0.7, 1000.0])
def test_chunked_decoding_matches_single_pass(monkeypatch, penalty):
    word_counts = np.array([300, 0, 7, 8, 1, 64])
    scores = (
        np.random.default_rng(1).normal(size=(word_counts.sum(), 4)).astype(np.float32)
    )
    scores[100:200] = 0
    single_pass_labels = viterbi_decode(scores, word_counts, penalty)
    monkeypatch.setattr(language_id, "_CHUNK_WORDS", 7)
    assert (
        viterbi_decode(scores, word_counts, penalty).tolist()
        == single_pass_labels.tolist()
    )


def test_predictions_are_independent_of_piece_size(model, monkeypatch):
    rng = random.Random(3)
    mixed_text = "".join(
        generate_random_text(rng, 9, alphabet) for alphabet in ALPHABETS.values()
    )
    texts = pa.array([mixed_text, "", "abcd" * 600 + " klmn", "😀 " * 9 + mixed_text])

    def predict():
        predictions = language_id._predict_languages(model, texts, 20.0)
        return (
            predictions["language_spans"].to_pylist(),
            predictions["language_score"].tolist(),
        )

    expected = predict()
    monkeypatch.setattr(language_id, "_PIECE", 5)
    assert predict() == expected


def test_splits_mixed_text_into_language_spans(spark, model):
    rng = random.Random(1)
    word_counts = {"aa": 30, "ru": 1, "bb": 60, "zh": 4}
    segments = [
        (language, generate_random_text(rng, num_words, ALPHABETS[language]))
        for language, num_words in word_counts.items()
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments).upper()
    [row] = identify_languages(documents(spark, [text]), model).collect()
    assert [
        (span.language, text[span.start : span.end].lower())
        for span in row.language_spans
    ] == segments
    assert row.language == "bb" and 0.5 < row.language_score < 0.75


def test_single_foreign_word_does_not_start_new_span(spark, model):
    text = "abc dab cab bad klmn dac acd bca"
    assert list(
        map(
            len,
            collect_ordered_column(
                identify_languages(documents(spark, [text]), model), "language_spans"
            ),
        )
    ) == [1]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_have_low_confidence(
    spark, model
):
    texts = [None, "", "12 ½ _ 😀 \u0301", "abc", "שלום", "abc"]
    result_df = identify_languages(documents(spark, texts, partitions=1), model)
    assert model.languages == list(ALPHABETS)
    assert collect_ordered_column(result_df, "language") == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "aa",
    ]
    assert collect_ordered_column(result_df, "language_score") == pytest.approx(
        [0, 0, 0, 1, 0.25, 1], abs=0.02
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(2)
    text = (
        generate_random_text(rng, 45_000, ALPHABETS["aa"])
        + " "
        + generate_random_text(rng, 55_000, ALPHABETS["bb"])
    )
    [row] = identify_languages(documents(spark, [text]), model).collect()
    assert row.language == "bb" and row.language_spans[-1].end == len(text)


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(
        create_local_dataframe(spark, LABELLED_TEXT_SCHEMA)
    )
    assert collect_ordered_column(
        identify_languages(documents(spark, ["abc"]), empty_model), "language"
    ) == ["und"]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            create_local_dataframe(
                spark, LABELLED_TEXT_SCHEMA, [("a", "x"), ("b", "y")]
            ),
            max_languages=1,
        )
