import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.llm.arrays import mix64
from lakeferry.llm.period_tiles import (
    Octave,
    build_tiles,
    find_tile_fragments,
    z_function,
)
from lakeferry.llm.periodic_runs import find_periodic_runs
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_random_text
from tests.support import to_multiset, collect_row_multiset


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_periodic_runs(words, min_length=12):
    """Return each run's (start, period, length) and the collapsed text by checking every period and position."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_length, 2 * period):
                min_periods.setdefault((start, group_size + period), period)
            start += group_size
    runs = sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )
    dropped_positions = {
        position
        for start, period, length in runs
        for position in range(start + period, start + length)
    }
    return runs, " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def results(df):
    rows = df.toArrow().sort_by("doc_id").to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def generate_nested_repeats(rng, depth=4):
    """Generate a word list of nested repetitions, each truncated at a random position."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    block = generate_nested_repeats(rng, depth - 1)
    return (block * 4)[
        : rng.randint(len(block), 4 * len(block))
    ] + generate_nested_repeats(rng, rng.randrange(depth))


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function_returns_longest_common_prefix_lengths(values):
    expected = [
        max(
            size
            for size in range(len(values))
            if values[offset:][:size] == values[:size]
        )
        for offset in range(1, 40)
    ]
    assert z_function(values, 100)[1:] == expected[: len(values) - 1]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6), st.sampled_from([2, 3, 12, 40]), st.sampled_from([1, 4096])
)
def test_merged_tile_fragments_match_brute_force_runs(seed, min_length, tile_words):
    words = list(map(ord, generate_nested_repeats(random.Random(seed))))
    tiles = build_tiles(
        mix64(np.array(words, np.uint64)),
        np.array([0, len(words)]),
        min_length,
        tile_words,
    )
    matches = set()
    for _, min_period, offset, stop, first, last in np.transpose(tiles).tolist():
        for period, start, end in find_tile_fragments(
            words[offset:stop],
            first - offset,
            last - offset,
            Octave(min_period, min_length),
        ):
            matches |= {(period, offset + position) for position in range(start, end)}
    runs = []
    for _, group in groupby(
        enumerate(sorted(matches)), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        (_, (period, start)), *rest = group
        if len(rest) + 1 + period >= max(min_length, 2 * period):
            runs.append((start, period, len(rest) + 1 + period))
    assert (
        sorted(runs) == brute_force_periodic_runs(list(map(chr, words)), min_length)[0]
    )


@pytest.mark.parametrize("tile_words", [1, 4096])
def test_runs_and_collapsed_texts_match_brute_force(spark, tile_words):
    rng = random.Random(tile_words)
    fibonacci_words = ["a", "ab"]
    while len(fibonacci_words[-1]) < 900:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    texts = [" ".join(generate_nested_repeats(rng)) for _ in range(150)] + [
        generate_random_text(rng, 100) for _ in range(10)
    ]
    texts += [
        " ".join(fibonacci_words[-1]),
        None,
        "",
        " \t",
        "x " * 11,
        "x " * 12,
        "é\x0bÉ\x0c" * 6,
        "a\xa0b\x1cc " * 12,
    ]
    texts += [
        f"{block} {block}"
        for block in (
            generate_random_text(rng, size)
            for size in (5, 6, 7, 8, 15, 16, 17, 255, 256)
        )
    ]
    rng.shuffle(texts)
    result_df = find_periodic_runs(documents(spark, texts), tile_words=tile_words)
    assert results(result_df) == [
        brute_force_periodic_runs(split_into_words(text)) for text in texts
    ]


def test_finds_short_and_long_periods_in_very_long_texts(spark):
    block = " ".join(f"w{i}" for i in range(100_001))
    texts = [
        f"start {block} {block} end",
        f"{block} {block[:-1]}",
        f"{block} {'la le ' * 30_000}",
    ]
    assert results(find_periodic_runs(documents(spark, texts))) == [
        ([(1, 100_001, 200_002)], f"start {block} end"),
        ([], texts[1]),
        ([(100_001, 2, 60_000)], f"{block} la le"),
    ]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "a " * 12),
        (None, "b " * 13),
        (1, "c " * 12),
        (1, "c " * 12),
        (1, "d  e"),
    ]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("row", "tiles", "document", "period", "a.b`c", "Runs", "collapsed")
    }
    df = create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    result_df = find_periodic_runs(df)
    assert result_df.columns == [*df.columns[:-2], "n_words", "runs", "collapsed"]
    expected = [
        (None, 12, "a"),
        (None, 13, "b"),
        (1, 12, "c"),
        (1, 12, "c"),
        (1, 2, "d e"),
    ]
    assert collect_row_multiset(
        result_df, "doc_id", "n_words", "collapsed", "row"
    ) == to_multiset((*row, "row") for row in expected)
    assert find_periodic_runs(df.limit(0)).collect() == []
