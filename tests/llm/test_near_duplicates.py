import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import near_duplicates
from lakeferry.llm.components import find_connected_components
from lakeferry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from lakeferry.llm.shingles import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_minhash_signature,
)
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    collect_ordered_column,
    generate_random_text,
)
from tests.support import to_multiset, collect_row_multiset


def shingles_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(texts, threshold_percent):
    shingle_sets, component_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def test_hashed_shingle_sets_preserve_sizes_and_overlaps():
    texts = ["", " \n", "a", "A\t", "a b c d", "a  B c\vd e", "a b c d e f"]
    texts += ["É a\xa0b", "é a\xa0b", "x " * 9, "a\x1cb"]
    hashed_sets = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts), 5)
    ]
    for (left_hashes, left_shingles), (
        right_hashes,
        right_shingles,
    ) in itertools.product(zip(hashed_sets, map(shingles_of, texts)), repeat=2):
        assert len(left_hashes & right_hashes) == len(left_shingles & right_shingles)


def test_minhash_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 5000, np.uint64)
    assert (
        compute_minhash_signature(hashes[:4000], 2048)
        == compute_minhash_signature(hashes[1000:], 2048)
    ).mean() == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("percent, block_shingles", [(85, 500_000), (80, 1500)])
def test_components_match_brute_force(spark, percent, block_shingles):
    rng = random.Random(percent)
    base_text = generate_random_text(rng, 120)
    chain_text = generate_random_text(rng, 120)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(120)
    ] + [base_text.upper()] * 30
    for _ in range(40):
        texts.append(
            chain_text := apply_random_edits(rng, chain_text, rng.choice([1, 1, 1, 3]))
        )
    texts += [
        None,
        None,
        "",
        " ",
        "a b",
        "A\nb",
        "a b c",
        *(generate_random_text(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(percent),
        block_shingles=block_shingles,
    )
    expected = brute_force_clusters(texts, percent)
    assert collect_ordered_column(result_df, "component_id") == expected
    assert collect_ordered_column(result_df, "kept") == [
        doc_id == root for doc_id, root in enumerate(expected)
    ]
    assert collect_ordered_column(result_df, "n_shingles") == [
        len(shingles_of(text)) for text in texts
    ]


@pytest.mark.parametrize("own_words", [20, 12])
def test_templated_texts_are_not_replicated_to_every_block_pair(
    spark, monkeypatch, own_words
):
    rng = random.Random(own_words)
    shuffled_row_counts = []
    original_map_groups = near_duplicates.map_groups
    template = generate_random_text(rng, 100 - own_words)
    texts = [f"{template} {generate_random_text(rng, own_words)}" for _ in range(400)]
    texts += [f"{text} more" for text in texts[:20]] + [
        text.partition(" ")[2] for text in texts[20:40]
    ]

    def spy_map_groups(df, *args):
        shuffled_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(80), block_shingles=2000
    )
    assert collect_ordered_column(result_df, "component_id") == brute_force_clusters(
        texts, 80
    )
    assert sum(shuffled_row_counts) < 2 * len(texts)


def test_deduplication_preserves_columns_with_conflicting_names(spark):
    column_names = ["__key_0", "__row", "id", "row", "kept", "a.b`c"]
    df = create_local_dataframe(
        spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (2, "a"), (3, None), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(
        df.withColumns({name: F.lit(name) for name in column_names})
    )
    assert (
        collect_row_multiset(deduplicated_df)
        == to_multiset([(1, "a", *column_names), (3, None, *column_names)])
        and deduplicated_df.columns[2:] == column_names
    )


def test_similarity_threshold_is_exact_for_short_and_long_texts(spark):
    rng = random.Random(1)
    texts = []
    for num_shingles, num_shared in (
        (100, 85),
        (100, 84),
        (100_000, 85_000),
        (100_000, 84_999),
    ):
        words = generate_random_text(rng, num_shingles + 4).split()
        texts += [" ".join(words), " ".join(words[: num_shared + 4])]
    result_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(85))
    assert collect_ordered_column(result_df, "component_id") == [0, 0, 2, 3, 4, 4, 6, 7]


def test_deduplication_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "d"),
        (4, "c"),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    )
    assert collect_row_multiset(deduplicated_df) == to_multiset(
        [(1, "a b"), (3, "d"), (None, "a b"), (5, None), (6, None)]
    )


def test_connected_components_map_chain_and_star_graphs_to_smallest_node(spark, folder):
    chain = random.Random(2).sample(range(-5, 195), 200)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
    ]
    roots_df = find_connected_components(
        create_local_dataframe(spark, "node long, other long", edges), folder
    )
    assert dict(roots_df.collect()) == dict.fromkeys(
        range(-4, 195), -5
    ) | dict.fromkeys([*range(1001, 1100), 2000], 1000)
