"""Identify the language of each span in a text, and the text's dominant language.

A word's script narrows down its candidate languages. Naive Bayes over hashed characters, trigrams and
whole words scores the word for each candidate. The Viterbi algorithm then finds the best labelling of
the text's words, with a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import (
    split_by_size,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from lakeferry.llm.scripts import (
    FEATURE_BITS,
    SCRIPT_COUNT,
    Features,
    Words,
    next_word_boundary,
    extract_words,
)
from lakeferry.llm.tasks import add_computed_columns, map_batches, slices, text_of

UNDETERMINED = "und"
# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's evidence against a candidate language, so that names and noise don't force a switch.
MAX_WORD_EVIDENCE = 8.0

_NUM_FEATURES = 1 << FEATURE_BITS
_EXCLUDED_SCORE = -100.0
_PIECE = 1 << 18
_CHUNK_WORDS = 1024
_SPANS_TYPE = "array<struct<start: int, end: int, language: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature log probabilities, and a mask of the scripts each language is written in."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words, features: Features) -> np.ndarray:
        """Return log likelihoods by language and word, relative to each word's best. Unknown scripts score 0."""
        scores = np.full((len(self.languages), len(words.scripts)), -np.inf, np.float32)
        candidates = self.uses_script[:, words.scripts]
        for language in np.flatnonzero(candidates.any(axis=1)):
            log_probs = self.log_probabilities[language]
            letter_scores = log_probs.take(features.characters) + log_probs.take(
                features.trigrams
            )
            # Halved because a word's features overlap, and so overstate its evidence.
            language_scores = 0.5 * (
                np.add.reduceat(letter_scores, features.offsets)
                + log_probs.take(features.words)
            )
            np.copyto(scores[language], language_scores, where=candidates[language])
        is_known_script = candidates.any(axis=0)
        relative_scores = np.maximum(
            scores - np.where(is_known_script, scores.max(axis=0), np.float32(0)),
            -MAX_WORD_EVIDENCE,
        )
        return np.where(
            candidates, relative_scores, np.float32(_EXCLUDED_SCORE) * is_known_script
        )


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    language: str = "lang",
    *,
    max_languages: int = 128,
) -> LanguageModel:
    """Train a model on all texts that have a language label and at least one letter. Rows are not deduplicated.

    The model uses 1 MiB per language, regardless of corpus size. Raises ``ValueError`` above ``max_languages``.
    """
    labelled = documents.where(column(language).isNotNull())
    labelled = labelled.select(
        column(language).cast("string").alias("language"),
        text_of(text_col).alias("text"),
    )
    languages = sorted(
        row[0]
        for row in labelled.select("language")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"{language} has more than {max_languages} values")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + SCRIPT_COUNT, np.int64))
        for batch in batches:
            for batch_slice in slices(batch["text"], 8 << 20):
                texts_by_language = defaultdict(list)
                for name, content in zip(
                    batch["language"][batch_slice].to_pylist(),
                    batch["text"][batch_slice].to_pylist(),
                ):
                    texts_by_language[name].append(content)
                for name, texts in texts_by_language.items():
                    for words, features in _iter_word_batches(texts):
                        totals[name][:_NUM_FEATURES] += np.bincount(
                            np.concatenate(features[:3]), minlength=_NUM_FEATURES
                        )
                        totals[name][_NUM_FEATURES:] += np.bincount(
                            words.scripts, words.letters, SCRIPT_COUNT
                        ).astype(int)
        for name, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield {
                "language": np.full(len(feature_ids), languages.index(name)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }

    partial_counts = map_batches(
        labelled, "language int, feature int, n long", count_features
    )
    aggregated = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES + SCRIPT_COUNT))
    counts[aggregated["language"].to_numpy(), aggregated["feature"].to_numpy()] = (
        aggregated["n"].to_numpy()
    )
    trained_ids = np.flatnonzero(counts[:, _NUM_FEATURES:].any(axis=1))
    feature_counts = counts[trained_ids, :_NUM_FEATURES]
    letter_counts = counts[trained_ids, _NUM_FEATURES:]
    frequencies = feature_counts / feature_counts.sum(axis=1, keepdims=True)
    # Smooth towards the cross-language mean, so an unseen feature favours no language, even one with little data.
    smoothed = (
        0.98 * frequencies
        + 0.02 * frequencies.sum(axis=0) / max(len(trained_ids), 1)
        + 1e-8
    )
    uses_script = letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [languages[index] for index in trained_ids],
        np.log(smoothed).astype(np.float32),
        uses_script,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_spans`` columns, without a shuffle.

    Span offsets are in code points, from the start of the first word to the end of the last. ``language``
    is the one whose spans contain the most letters, with ties broken by name. Its score is its fraction
    of the letters times its probability given those words. Null texts and texts without letters get
    ``und``, score 0 and no spans, as do all texts if the model has no languages. Texts are never truncated.
    Duplicate rows are kept, empty input gives empty output, and existing columns of the same name are replaced.
    """
    schema = f"language string, language_score double, language_spans {_SPANS_TYPE}"
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Large slices keep each Viterbi step well vectorized, but memory use grows with the number of languages.
    slice_bytes = (32 << 20) // max(len(model.languages), 4)
    return add_computed_columns(
        documents,
        text_of(text_col),
        schema,
        lambda texts: _predict_languages(broadcast_model.value, texts, switch_penalty),
        slice_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best label per word, given concatenated word-by-language ``scores`` and each text's word count.

    Texts are split into chunks, which are decoded in lockstep from an assumed initial state. A chunk is
    recomputed whenever its predecessor ends in a different state than assumed, so the result is identical
    to a sequential pass. The penalty bounds the score gap between languages, so this converges quickly.
    """
    offsets = sizes_to_offsets(word_counts)
    chunk_counts = -(-word_counts // _CHUNK_WORDS)
    text_ids = parent_indices(chunk_counts)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _CHUNK_WORDS
    )
    chunk_starts = offsets[text_ids] + chunk_offsets
    chunk_sizes = np.minimum(word_counts[text_ids] - chunk_offsets, _CHUNK_WORDS)
    initial_scores, final_scores = np.zeros(
        (2, len(text_ids), scores.shape[1]), np.float32
    )
    is_self_transition = np.zeros(scores.shape, bool)
    leaders = np.zeros(len(scores), np.int16)
    stale = np.arange(len(text_ids))
    continuations = np.flatnonzero(chunk_offsets)
    while len(stale):
        stale = stale[np.argsort(-chunk_sizes[stale], kind="stable")]
        final_scores[stale] = _viterbi_forward(
            scores,
            chunk_starts[stale],
            chunk_sizes[stale],
            initial_scores[stale],
            penalty,
            is_self_transition,
            leaders,
        )
        stale = continuations[
            (initial_scores[continuations] != final_scores[continuations - 1]).any(
                axis=1
            )
        ]
        initial_scores[stale] = final_scores[stale - 1]

    # Backtrack one span at a time rather than one word at a time.
    non_empty = np.flatnonzero(word_counts)
    is_self_transition[offsets[non_empty]] = False
    last_switch = np.maximum.accumulate(
        np.where(is_self_transition.T, 0, np.arange(len(scores), dtype=np.int32)),
        axis=1,
    )
    labels = np.zeros(len(scores), np.int16)
    starts = offsets[non_empty]
    ends = offsets[non_empty + 1]
    states = final_scores[sizes_to_offsets(chunk_counts)[non_empty + 1] - 1].argmax(
        axis=1
    )
    while len(ends):
        span_starts = last_switch[states, ends - 1]
        labels[concat_ranges(span_starts, ends - span_starts)] = np.repeat(
            states, ends - span_starts
        )
        starts, ends = starts[span_starts > starts], span_starts[span_starts > starts]
        states = leaders[ends]
    return labels


def _viterbi_forward(
    scores: np.ndarray,
    chunk_starts: np.ndarray,
    chunk_sizes: np.ndarray,
    path_scores: np.ndarray,
    penalty: float,
    is_self_transition: np.ndarray,
    leaders: np.ndarray,
) -> np.ndarray:
    """Run the forward pass over chunks sorted longest first, updating ``path_scores`` in place.

    Each word's backpointers are written to ``is_self_transition`` and ``leaders`` (the best previous state).
    """
    chunk_ids = np.arange(len(chunk_sizes))
    for step, num_active in enumerate(
        (len(chunk_sizes) - np.cumsum(np.bincount(chunk_sizes))[:-1]).tolist()
    ):
        rows = chunk_starts[:num_active] + step
        active_scores = path_scores[:num_active]
        leaders[rows] = best_states = active_scores.argmax(axis=1)
        active_scores -= active_scores[chunk_ids[:num_active], best_states, None]
        is_self_transition[rows] = active_scores >= -penalty
        np.maximum(active_scores, -penalty, out=active_scores)
        active_scores += scores[rows]
    return path_scores


def _iter_word_batches(texts: list[str]) -> Iterator[tuple[Words, Features]]:
    """Yield the words of all texts in order, in bounded batches. Very long texts are split at word boundaries."""
    segment_origins, segments = [], []
    for text_id, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = next_word_boundary(text, start + _PIECE)
            segment_origins.append((text_id, start))
            segments.append(text[start:end])
            start = end
    for batch_slice in split_by_size(
        np.array(list(map(len, segments)), np.int64), _PIECE
    ):
        words, features = extract_words(segments[batch_slice])
        text_ids, offsets = np.array(segment_origins[batch_slice], np.int32)[
            words.texts
        ].T
        yield words._replace(
            texts=text_ids, starts=words.starts + offsets, ends=words.ends + offsets
        ), features


def _predict_languages(model: LanguageModel, texts: pa.Array, penalty: float) -> dict:
    num_texts = len(texts)
    num_languages = len(model.languages)
    scored_batches = [
        (words, model.word_scores(words, features).T)
        for words, features in _iter_word_batches(
            texts.to_pylist() if num_languages else []
        )
    ]
    if not any(words.letters.any() for words, _ in scored_batches):
        return {
            "language": [UNDETERMINED] * num_texts,
            "language_score": np.zeros(num_texts),
            "language_spans": [[]] * num_texts,
        }
    words = Words(*map(np.concatenate, zip(*(words for words, _ in scored_batches))))
    scores = np.ascontiguousarray(
        np.concatenate([batch_scores for _, batch_scores in scored_batches])
    )
    del scored_batches
    labels = viterbi_decode(
        scores, np.bincount(words.texts, minlength=num_texts), penalty
    )

    first_words = find_run_starts(words.texts, labels)
    last_words = np.append(first_words[1:], len(labels)) - 1
    text_ids = words.texts[first_words]
    span_labels = labels[first_words]
    letter_counts = np.zeros((num_texts, num_languages))
    evidence = np.zeros((num_texts, num_languages))
    np.add.at(
        letter_counts,
        (text_ids, span_labels),
        np.add.reduceat(words.letters, first_words),
    )
    dominant_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_dominant = span_labels == dominant_labels[text_ids]
    np.add.at(
        evidence,
        text_ids[is_dominant],
        np.add.reduceat(scores, first_words)[is_dominant],
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    confidence = (
        (odds * letter_counts)[np.arange(num_texts), dominant_labels]
        / odds.sum(axis=1)
        / np.maximum(total_letters, 1)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    has_letters = total_letters[text_ids] > 0
    columns = [
        words.starts[first_words[has_letters]],
        words.ends[last_words[has_letters]],
        names.take(span_labels[has_letters]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "language"])
    return {
        "language": names.take(
            np.where(total_letters > 0, dominant_labels, num_languages)
        ),
        "language_score": confidence,
        "language_spans": to_list_array(
            spans,
            sizes_to_offsets(np.bincount(text_ids[has_letters], minlength=num_texts)),
        ),
    }
