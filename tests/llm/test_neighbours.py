import math

import numpy as np
import pytest

from lakeferry.llm import neighbours
from lakeferry.llm.neighbours import build_index, find_nearest_neighbours
from lakeferry.llm.tables import read_table
from lakeferry.llm.tasks import map_batches, materialize
from lakeferry.sources.local import create_local_dataframe
from tests.support import collect_row_multiset, settings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def random_directions(dice):
    vectors = dice.normal(size=(6000, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def uneven_lengths(dice):
    return random_directions(dice) * dice.lognormal(sigma=0.5, size=(6000, 1))


def one_tight_cluster(dice):
    vectors = random_directions(dice)
    vectors[::3] = vectors[0] + 0.01 * dice.normal(size=(2000, 48))
    return vectors


def one_vector_in_a_third_of_the_rows(dice):
    vectors = random_directions(dice)
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "make",
    [
        random_directions,
        uneven_lengths,
        one_tight_cluster,
        one_vector_in_a_third_of_the_rows,
    ],
)
def test_recall_against_brute_force_is_high_and_scores_are_exact(spark, folder, make):
    vectors = make(np.random.default_rng(0))
    embeddings_df = create_local_dataframe(
        spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())
    )
    index_df = materialize(
        build_index(embeddings_df, shard_size=3000), folder / "index"
    )
    assert sorted(
        vec_id for row in index_df.select("ids").collect() for vec_id in row.ids
    ) == list(range(6000))
    result_pdf = find_nearest_neighbours(
        index_df, embeddings_df.where("vec_id % 50 = 0"), block_size=50
    ).toPandas()
    recalls = []
    for query_id, neighbours_pdf in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert neighbours_pdf["rank"].tolist() == list(range(1, 21))
        assert neighbours_pdf["score"].tolist() == pytest.approx(
            scores[neighbours_pdf["vec_id"]].tolist(), rel=1e-12
        )
        scores[query_id] = -np.inf
        recalls.append(
            len(
                set(neighbours_pdf["vec_id"])
                & set(np.argsort(-scores, kind="stable")[:20])
            )
            / 20
        )
    assert len(recalls) == 120 and np.mean(recalls) >= 0.95


def test_shard_replication_is_bounded_regardless_of_query_count(
    spark, folder, monkeypatch
):
    embeddings_df = create_local_dataframe(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate(np.random.default_rng(0).normal(size=(200, 8)).tolist()),
    )
    index_df = materialize(build_index(embeddings_df, shard_size=70), folder / "index")
    shuffled_node_counts = []
    expected = collect_row_multiset(find_nearest_neighbours(index_df, embeddings_df))

    def spy_map_batches(df, *args):
        shuffled_node_counts.append(df.where("node IS NOT NULL").count())
        return map_batches(df, *args)

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        assert (
            collect_row_multiset(
                find_nearest_neighbours(
                    index_df, embeddings_df.union(embeddings_df), block_size=1
                )
            )
            == expected
        )
    assert (
        shuffled_node_counts == [200 * neighbours.MAX_COPIES]
        and expected.total() == 200 * 20
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = create_local_dataframe(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])],
    )
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, shard_size=2), embeddings_df.where("vec_id >= 5")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (5, 1, 3, 1.0),
        (5, 2, 4, 1.0),
        (5, 3, 1, -2.0),
    ]


def test_join_on_vector_dimension_uses_broadcast_instead_of_shuffle(spark, capsys):
    embeddings_df = create_local_dataframe(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "ShuffledHashJoin" not in plan
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).collect() == []
