import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm.automaton import WordAutomaton
from lakeferry.llm.decontamination import find_contamination
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import documents, collect_ordered_column, generate_random_text

BENCHMARK_SCHEMA = "item_id long, text string"


def split_into_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def brute_force_contamination(text, items, window):
    words = split_into_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_into_words(item_text)
        size = min(window, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if item_words
            else set()
        )
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8),
    st.integers(0, 400),
    st.integers(),
)
def test_automaton_finds_all_pattern_occurrences(patterns, length, seed):
    text = random.Random(seed).choices([-1, 0, 0, 0, 1, 1, 2], k=length)
    lengths = list(map(len, patterns))
    words = np.array(sum(patterns, []), np.int32)
    starts = np.cumsum([0, *lengths])[:-1]
    automaton = WordAutomaton(words, starts, np.array(lengths, np.int64))
    assert sorted(zip(*automaton.scan(np.array(text, np.int32)))) == sorted(
        {
            (i + len(pattern) - 1, state)
            for pattern, state in zip(patterns, automaton.final_states)
            for i in range(length)
            if text[i : i + len(pattern)] == pattern
        }
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 19, 60])
def test_hits_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        words = rng.choices(["a", "B", "ab", "é", "É", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_"]) for word in words)

    items = [
        (9, generate_text(12)),
        (10, generate_text(9)),
        (10, generate_text(2)),
        (None, generate_text(5)),
        (3, None),
        (4, " !"),
    ]
    texts = [generate_text(rng.randint(0, 120)) for _ in range(80)] + [
        None,
        "",
        items[0][1],
        items[0][1],
    ]
    benchmark_df = create_local_dataframe(spark, BENCHMARK_SCHEMA, items + items[:1])
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window=3, automaton_bytes=automaton_bytes
    )
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ] == [brute_force_contamination(text, items, 3) for text in texts]
    for row, text in zip(rows, texts):
        for start, end, first_word, end_word in map(dict.values, row["passages"]):
            assert (
                split_into_words(text[start:end])
                == split_into_words(text)[first_word:end_word]
            )


def test_question_and_answer_offsets_index_into_original_text(spark):
    benchmark_df = create_local_dataframe(
        spark,
        "item_id string, q string, a string",
        [("x", "Who wrote this?", "Nobody, ever")],
    )
    text = "😀 É… WHO -- wrote\nthis!? and then nobody ever."
    result_df = find_contamination(
        documents(spark, [text]), benchmark_df, item_texts=["q", "a"]
    )
    [passages] = collect_ordered_column(result_df, "passages")
    assert [text[passage["start"] : passage["end"]] for passage in passages] == [
        "WHO -- wrote\nthis",
        "nobody ever",
    ]


def test_applies_five_percent_threshold_and_finds_hits_at_end_of_long_text(spark):
    rng = random.Random(2)
    item_text = generate_random_text(rng, 13, "xyz")
    texts = [
        f"{generate_random_text(rng, num_words)} {item_text}"
        for num_words in (247, 248, 200_000)
    ] + [item_text.rpartition(" ")[0]]
    result_df = find_contamination(
        documents(spark, texts),
        create_local_dataframe(spark, BENCHMARK_SCHEMA, [(1, item_text)]),
    )
    assert collect_ordered_column(result_df, "n_hit") == [13, 13, 13, 0]
    assert collect_ordered_column(result_df, "contaminated") == [
        True,
        False,
        False,
        False,
    ]


def test_sharded_benchmark_scans_corpus_once(spark, folder):
    rng = random.Random(3)
    items = [(item_id, generate_random_text(rng, 40)) for item_id in range(600)]
    texts = [
        f"{items[5][1]} {items[77][1]} {items[9][1]}",
        generate_random_text(rng, 50),
    ]
    documents(spark, texts).write.parquet(folder.path, "append")
    corpus_df = spark.read.parquet(folder.path)
    result_df = find_contamination(
        corpus_df,
        create_local_dataframe(spark, BENCHMARK_SCHEMA, items),
        automaton_bytes=80_000,
    )
    assert (
        collect_ordered_column(result_df, "n_hit"),
        collect_ordered_column(result_df, "item_ids"),
    ) == ([120, 0], [["5", "77", "9"], []])
    assert sorted(result_df.inputFiles()) == sorted(corpus_df.inputFiles())


def test_empty_benchmark_produces_no_hits(spark):
    assert collect_ordered_column(
        find_contamination(
            documents(spark, ["a b"]), create_local_dataframe(spark, BENCHMARK_SCHEMA)
        ),
        "n_hit",
    ) == [0]
