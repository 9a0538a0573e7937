import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.llm import repeats, suffix_buckets
from lakeferry.llm.repeats import remove_repeats
from lakeferry.llm.suffixes import compute_minimizer_runs, sort_suffixes
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_random_text
from tests.support import to_multiset, collect_row_multiset


def brute_force_remove_repeats(texts, length):
    """Return the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    results = []
    for content in contents:
        removed_mask = np.zeros(len(content) + 1, bool)
        for i in range(len(content) - length + 1):
            if substring_counts[content[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        results.append(
            (
                list(map(tuple, spans)),
                np.frombuffer(content, np.uint8)[~removed_mask[:-1]].tobytes(),
            )
        )
    return results


def outcome(rows):
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 30]), min_size=50, max_size=200
    ),
    st.integers(1, 50),
)
def test_sort_suffixes_orders_keys_and_flags_duplicates(fragments, length):
    content = b"".join(fragments)
    starts = np.arange(len(content) - length + 1)
    order, is_duplicate = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, starts // 40, length
    )
    keys = [(start // 40, content[start : start + length]) for start in order.tolist()]
    key_counts = Counter(keys)
    assert keys == sorted(keys) and sorted(order) == list(starts)
    assert is_duplicate.tolist() == [key_counts[key] > 1 for key in keys]


def test_each_suffix_gets_one_minimizer_determined_by_its_content():
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (70_000, 0, 11, 12, 13, 500)]
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    minimizers, positions = {}, []
    for runs in compute_minimizer_runs(content, offsets, 12):
        for text_index, start, count, minimizer, _ in zip(*runs):
            for i in range(start, start + count):
                assert (
                    minimizers.setdefault(texts[text_index][i : i + 12], minimizer)
                    == minimizer
                )
                positions.append((text_index, i))
    assert positions == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 11)
    ]


@pytest.mark.parametrize(
    "length, bucket_suffixes", [(1, 1000), (9, 1), (9, 40), (30, 25), (30, 10**6)]
)
def test_removed_bytes_match_brute_force(spark, length, bucket_suffixes):
    rng = random.Random(length)
    shared_text = generate_random_text(rng, 30, "abé\0")
    texts = [
        None,
        "",
        "a" * 100,
        "xy" * 16,
        shared_text,
        shared_text,
        "Q",
        "z" * length,
        "w" * (length + 1),
    ]
    for _ in range(25):
        start = rng.randrange(60)
        texts.append(
            generate_random_text(rng, rng.randrange(9))
            + shared_text[start : start + rng.randrange(70)]
            + generate_random_text(rng, 3)
        )
    result_df = remove_repeats(
        documents(spark, texts), length, bucket_suffixes=bucket_suffixes
    )
    assert outcome(result_df.orderBy("doc_id").collect()) == brute_force_remove_repeats(
        texts, length
    )


@pytest.mark.parametrize(
    "samples", [4, 1 << 18], ids=["few splitters", "enough splitters"]
)
def test_bucket_sizes_stay_bounded_on_skewed_input(spark, monkeypatch, samples):
    rng = random.Random(5)
    bucket_sizes = []
    original_map_groups = repeats.map_groups
    shared_text = generate_random_text(rng, 9)[:35]
    texts = [
        generate_random_text(rng, 4)
        + shared_text * (i % 4 > 0)
        + generate_random_text(rng, 4)
        for i in range(600)
    ]

    def spy_map_groups(bucketed_df, *args):
        suffix_count = F.sum(
            F.length(F.replace(F.col("chosen").cast("string"), F.lit("\0")))
        )
        bucket_sizes.extend(
            bucketed_df.groupBy("bucket").agg(F.count("*"), suffix_count).collect()
        )
        return original_map_groups(bucketed_df, *args)

    monkeypatch.setattr(suffix_buckets, "MAX_SAMPLES", samples)
    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    result_df = remove_repeats(
        documents(spark, texts), 30, bucket_suffixes=2000, bucket_runs=50
    )
    assert outcome(result_df.orderBy("doc_id").collect()) == brute_force_remove_repeats(
        texts, 30
    )
    assert (
        max(num_runs for _, num_runs, _ in bucket_sizes) <= 150
        and max(num_suffixes for _, _, num_suffixes in bucket_sizes) <= 4000
    )


def test_repeats_are_found_in_long_texts_but_not_across_document_boundaries(spark):
    rng = random.Random(3)
    repeated_passage = generate_random_text(rng, 60, "xyz")[:200]
    split_passage = generate_random_text(rng, 60, "uvw")[:200]
    long_text = (
        f"{generate_random_text(rng, 30_000)}({repeated_passage}){split_passage[:199]}"
    )
    texts = [long_text, split_passage[199:] + f"[{repeated_passage}]", split_passage]
    assert outcome(
        remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    ) == brute_force_remove_repeats(texts, 200)


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rng = random.Random(4)
    duplicate_text = generate_random_text(rng, 9)
    shared_text = generate_random_text(rng, 9)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, f"{shared_text} one"),
        (2, generate_random_text(rng, 9)),
        (None, f"two {shared_text}"),
        (None, "three"),
    ]
    result_df = remove_repeats(
        create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows), 20
    )
    doc_ids, texts = zip(*rows)
    assert collect_row_multiset(result_df, "doc_id", "kept") == to_multiset(
        zip(
            doc_ids,
            (
                remaining_bytes
                for _, remaining_bytes in brute_force_remove_repeats(texts, 20)
            ),
        )
    )
