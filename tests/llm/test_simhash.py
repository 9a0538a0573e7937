import random
import re

import numpy as np
import pytest
import xxhash

from lakeferry.llm.hamming import link_within_distance
from lakeferry.llm.simhash import add_fingerprints, group_by_simhash
from lakeferry.llm.tables import read_table
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    collect_ordered_column,
    generate_random_text,
)
from tests.support import to_multiset, collect_row_multiset


def fingerprint_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return list(map(find_root, nodes))


def brute_force_near_pairs(fingerprints, max_distance=3):
    unsigned_fingerprints = np.array(
        [fingerprint % (1 << 64) for fingerprint in fingerprints], np.uint64
    )
    return np.argwhere(
        np.bitwise_count(unsigned_fingerprints ^ unsigned_fingerprints[:, None])
        <= max_distance
    ).tolist()


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "a",
        "A\tb",
        "a b c",
        "a b c d",
        "",
        "É a\xa0b \x1c",
        "x " * 9 + "y",
        "z",
    ]
    texts.append(generate_random_text(random.Random(0), 70_000))
    fingerprints = collect_ordered_column(
        add_fingerprints(documents(spark, texts, partitions=1)), "fingerprint"
    )
    assert [fingerprint % (1 << 64) for fingerprint in fingerprints] == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize("distance, bucket_size", [(3, 512), (3, 4), (4, 40), (0, 512)])
def test_hamming_components_match_brute_force(spark, folder, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(1 << 63), (1 << 63) - 1}
    # Random walks with steps near the Hamming distance threshold. Some use a narrow bit range to create skewed buckets.
    for bit_range in [range(64)] * 6 + [
        range(32),
        range(32, 64),
        range(20, 44),
        range(48, 64),
        range(12),
    ]:
        fingerprint = rng.getrandbits(64)
        for _ in range(120):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(bit_range, rng.choice([2, 3, 3, 4, 5]))
            )
            fingerprints.add(fingerprint - (1 << 63))
    nodes = sorted(fingerprints)
    fingerprints_df = create_local_dataframe(
        spark, "fingerprint long", ([node] for node in nodes)
    )
    edges = link_within_distance(
        fingerprints_df, distance, folder, bucket_size
    ).collect()
    expected_edges = [
        (nodes[i], nodes[j]) for i, j in brute_force_near_pairs(nodes, distance)
    ]
    assert components(nodes, edges) == components(nodes, expected_edges)


def test_dense_cluster_has_bounded_buckets_and_far_fewer_edges_than_pairs(
    spark, folder
):
    edges = (
        link_within_distance(spark.range(1 << 11).toDF("fingerprint"), 3, folder)
        .distinct()
        .collect()
    )
    assert (
        set(components(range(1 << 11), edges)) == {0}
        and len(edges) < len(brute_force_near_pairs(range(1 << 11))) / 10
    )
    assert (
        spark.read.parquet(f"{folder.path}/buckets-*")
        .where("size(members) > 512")
        .isEmpty()
    )


def test_groups_empty_texts_and_handles_duplicate_and_null_ids_per_row(spark):
    rows = [
        (5, None),
        (4, ""),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c"),
        (None, "a b"),
        (None, "d"),
    ]
    result_df = group_by_simhash(create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    expected = [(5, 4), (4, 4), (1, 1), (1, 1), (2, 1), (2, 2), (None, 1), (None, None)]
    assert collect_row_multiset(
        result_df, "doc_id", "component_id", "kept"
    ) == to_multiset((*row, row[0] == row[1]) for row in expected)
