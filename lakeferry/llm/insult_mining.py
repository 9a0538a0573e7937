"""Mine corpus-specific insults, as words or stems, from a bounded table with ``text`` and ``toxic`` columns.

A text has at most 1,200 salient words and stems, regardless of its length. Memory use during selection
is therefore bounded by the number of examples: eight bytes per salient candidate in each example.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import parent_indices
from lakeferry.llm.lexicon import STEM_WILDCARD, WORD, get_candidate_entries, folded
from lakeferry.llm.tasks import add_computed_columns, map_batches, slices

# A word or stem is salient in a text if it occurs at least once per this many words.
SALIENCE_THRESHOLD = 300
# To be a candidate, it needs at least this count and fraction of toxic texts among those where it is salient.
MIN_SUPPORT, MIN_PRECISION = 3, 0.7
# Minimum precision for a candidate that only co-occurs with other insults.
MIN_COOCCURRENCE_PRECISION = 0.95

_SLICE_BYTES = 4 << 20


def mine_insults(examples: DataFrame, known: Iterable[str]) -> list[str]:
    """Return new lexicon entries to add to the ``known`` insults.

    Greedy set cover repeatedly selects the candidate that best covers the toxic examples not yet covered
    by an insult, which excludes the ordinary words of a heavily duplicated toxic text. A candidate that
    adds no coverage is still selected if its examples are nearly all toxic and it appears in varied
    contexts, which rules out duplicates. In both cases it must be statistically significant after
    allowing for multiple comparisons across the corpus's many words.
    """
    total_count, toxic_count = examples.agg(
        F.count("toxic"), F.count_if("toxic")
    ).first()
    candidates, known = _find_candidates(examples), set(known)
    examples_by_entry, context_counts, is_toxic = _collect_occurrences(
        examples, candidates
    )
    is_uncovered = np.ones(len(is_toxic), bool)
    for entry in known.intersection(candidates):
        is_uncovered[examples_by_entry[entry]] = False

    def count_labels(entry: str, mask: np.ndarray) -> tuple[int, int]:
        labels = is_toxic[examples_by_entry[entry]][mask[examples_by_entry[entry]]]
        return int(labels.sum()), int((~labels).sum())

    def rank(entry: str) -> tuple:
        """Return the entry's sort key; lower is better. Ties go to the most specific entry."""
        positives, negatives = count_labels(entry, is_uncovered)
        return (
            2 * negatives - positives,
            entry.endswith(STEM_WILDCARD),
            -len(entry),
            entry,
        )

    def is_significant(
        positives: int, negatives: int, min_precision: float, base_rate: float
    ) -> bool:
        meets_thresholds = positives >= max(
            MIN_SUPPORT, min_precision * (positives + negatives)
        )
        return meets_thresholds and _surprisal(
            positives, negatives, base_rate
        ) >= math.log(10 * total_count)

    selected, queue = [], sorted(map(rank, set(candidates) - known))
    while queue:
        entry = (queued_rank := heapq.heappop(queue))[-1]
        if (current_rank := rank(entry)) > queued_rank:
            heapq.heappush(queue, current_rank)
            continue
        covered_labels = is_toxic[~is_uncovered]
        if is_significant(
            *count_labels(entry, is_uncovered),
            MIN_PRECISION,
            (toxic_count - covered_labels.sum() + 1)
            / (total_count - len(covered_labels) + 2),
        ):
            selected.append(entry)
            is_uncovered[examples_by_entry[entry]] = False

    is_uncovered[:] = True
    for *_, entry in sorted(map(rank, candidates)):
        (positives, negatives), num_contexts = (
            count_labels(entry, is_uncovered),
            context_counts[entry],
        )
        if 2 * num_contexts >= positives and is_significant(
            num_contexts,
            negatives,
            MIN_COOCCURRENCE_PRECISION,
            (toxic_count + 1) / (total_count + 2),
        ):
            selected += (
                []
                if any(
                    _is_same_or_stem(entry, other) for other in chain(known, selected)
                )
                else [entry]
            )
    return selected


class _CachingTextReader:
    """Extracts the salient entries of tokenized texts, caching each word's candidate entries."""

    def __init__(self) -> None:
        self.entries_by_word: dict[str, list[str]] = {}

    def standing_out(self, words: list[str]) -> set[str]:
        cache = self.entries_by_word
        cache.update(
            (word, get_candidate_entries(word)) for word in set(words).difference(cache)
        )
        counts = Counter(chain.from_iterable(map(cache.__getitem__, words)))
        return {
            entry
            for entry, count in counts.items()
            if count * SALIENCE_THRESHOLD >= len(words)
        }


def _find_candidates(examples: DataFrame) -> list[str]:
    """Return the words and stems that are salient mostly in toxic examples."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for batch_slice in slices(batch["text"], _SLICE_BYTES):
                reader, total_counts, toxic_counts = (
                    _CachingTextReader(),
                    Counter(),
                    Counter(),
                )
                for text, toxic in zip(
                    batch["text"][batch_slice].to_pylist(),
                    batch["toxic"][batch_slice].to_pylist(),
                ):
                    total_counts.update(
                        entries := reader.standing_out(WORD.findall(folded(text)))
                    )
                    toxic_counts.update(entries if toxic else ())
                entries = list(total_counts)
                yield {
                    "entry": entries,
                    "n": list(total_counts.values()),
                    "toxic": [toxic_counts[entry] for entry in entries],
                }

    counts = map_batches(examples, "entry string, n long, toxic long", count_entries)
    counts = counts.groupBy("entry").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    candidates = counts.where(
        (F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= MIN_PRECISION * F.col("n"))
    )
    return sorted(candidates.select("entry").toArrow()["entry"].to_pylist())


def _collect_occurrences(
    examples: DataFrame, candidates: list[str]
) -> tuple[dict[str, np.ndarray], Counter[str], np.ndarray]:
    """Return the example indices per candidate, its distinct context count in toxic examples, and the example labels."""
    candidate_ids = {entry: index for index, entry in enumerate(candidates)}

    def encode_occurrences(reader: _CachingTextReader, text: str) -> list[int]:
        """Pack each salient candidate's ID (high 32 bits) with a hash of its first context (low 32 bits)."""
        words = WORD.findall(folded(text))
        context_hashes = {}
        salient_candidates = candidate_ids.keys() & reader.standing_out(words)
        for i, word in enumerate(words if salient_candidates else ()):
            for entry in salient_candidates.intersection(reader.entries_by_word[word]):
                context_hashes.setdefault(
                    entry, zlib.crc32(" ".join(words[max(i - 1, 0) : i + 2]).encode())
                )
        return [
            candidate_ids[entry] << 32 | context_hash
            for entry, context_hash in context_hashes.items()
        ]

    def find_occurrences(texts: pa.Array) -> dict:
        reader = _CachingTextReader()
        return {
            "found": [encode_occurrences(reader, text) for text in texts.to_pylist()]
        }

    annotated = add_computed_columns(
        examples, F.col("text"), "found array<long>", find_occurrences, _SLICE_BYTES
    ).select("toxic", "found")
    annotated = annotated.where(F.size("found") > 0).toArrow()
    is_toxic = np.array(annotated["toxic"].to_pylist(), bool)
    occurrences = pc.list_flatten(annotated["found"]).to_numpy()
    example_indices = parent_indices(
        pc.list_value_length(annotated["found"]).to_numpy()
    )
    ends = np.cumsum(np.bincount(occurrences >> 32, minlength=len(candidates)))
    examples_by_entry = dict(
        zip(candidates, np.split(example_indices[np.argsort(occurrences)], ends))
    )
    return (
        examples_by_entry,
        Counter(
            candidates[index]
            for index in np.unique(occurrences[is_toxic[example_indices]]) >> 32
        ),
        is_toxic,
    )


def _is_same_or_stem(left: str, right: str) -> bool:
    """Return whether two entries are equal, or one is a stem of the other."""
    pairs = (left, right), (right, left)
    return left == right or any(
        stem.endswith(STEM_WILDCARD) and word.startswith(stem[:-1])
        for stem, word in pairs
    )


def _surprisal(positives: int, negatives: int, base_rate: float) -> float:
    """Return the negative binomial log-likelihood of the toxic and non-toxic counts, given ``base_rate``."""
    log_combinations = (
        math.lgamma(positives + negatives + 1)
        - math.lgamma(positives + 1)
        - math.lgamma(negatives + 1)
    )
    return -(
        log_combinations
        + positives * math.log(base_rate)
        + negatives * math.log1p(-base_rate)
    )
