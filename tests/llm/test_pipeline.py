"""End-to-end pipeline tests on synthetic data. All insults and credentials are fake."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import collect_ordered_column, generate_random_text, write_tables
from tests.support import collect_row_multiset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "toxicity contaminated n_words passages n_secrets kept id root size decoded row __row __key_0 a.b`c".split()


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(0)
    duplicate_text = generate_random_text(rng, 200)
    shared_text = generate_random_text(rng, 200)
    benchmark_text = generate_random_text(rng, 20)
    texts = {
        1: duplicate_text,
        2: duplicate_text,
        3: duplicate_text + " more",
        4: f"{shared_text} you idiot",
        5: shared_text,
        6: f"{generate_random_text(rng, 100)} {benchmark_text}",
        7: f"{generate_random_text(rng, 500)} {benchmark_text}",
        8: "log in with password=hunter22 now",
        9: None,
        10: "",
    }
    rows = [
        (doc_id, text, None, "s", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": create_local_dataframe(spark, SCHEMA, rows + rows[:1]),
        "benchmark": create_local_dataframe(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
        "labels": create_local_dataframe(
            spark, "doc_id long, toxic int", [(1, 0), (4, 1), (5, 0), (9, None)]
        ),
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_each_stage_consumes_previous_stage_output(spark, planted):
    result_df = corpus_pipeline.run(spark, planted)
    assert collect_ordered_column(result_df, "doc_id") == [1, 5, 7, 8, 9, 10]
    redacted_text = "log in with password=[REDACTED] now"
    assert collect_ordered_column(result_df, "text")[3:] == [redacted_text, None, ""]
    assert collect_ordered_column(result_df, "n_chars")[3:] == [
        len(redacted_text),
        0,
        0,
    ]
    assert [count > 0 for count in collect_ordered_column(result_df, "n_tokens")] == [
        True
    ] * 4 + [False] * 2


def test_stages_process_long_texts_without_truncation(spark, tmp_path):
    rng = random.Random(1)
    long_texts = [generate_random_text(rng, 60_000) for _ in range(4)]
    benchmark_text = generate_random_text(rng, 4000)
    texts = [
        f"{long_texts[0]}. You idiot",
        long_texts[1],
        f"{long_texts[1]} more",
        f"{long_texts[2]} {benchmark_text}",
        f"{long_texts[3]} password=hunter22",
    ]
    tables = {
        "documents": create_local_dataframe(
            spark,
            SCHEMA,
            ((doc_id, text, "en", "s", len(text)) for doc_id, text in enumerate(texts)),
        ),
        "benchmark": create_local_dataframe(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
        "labels": create_local_dataframe(spark, "doc_id long, toxic int"),
    }
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, tables))
    assert collect_ordered_column(result_df, "text") == [
        long_texts[1],
        f"{long_texts[3]} password=[REDACTED]",
    ]
    assert min(collect_ordered_column(result_df, "n_tokens")) >= 60_000


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, folder, monkeypatch
):
    calls = []

    def filter_odd_ids(spark, docs_df, sf_dir):
        calls.append("odd")
        return docs_df.where("doc_id % 2 = 1")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("flaky")
        return docs_df.where(
            F.assert_true(F.col("doc_id") != 9).isNull()
            if len(calls) == 2
            else "doc_id > 1"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("odd", filter_odd_ids), ("flaky", fail_once)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, planted, folder)
    for _ in range(2):
        assert collect_ordered_column(
            corpus_pipeline.run(spark, planted, folder), "doc_id"
        ) == [3, 5, 7, 9]
    assert calls == ["odd", "flaky", "flaky"]
    other_input_dir = write_tables(
        Path(folder.path) / "other",
        {"documents": create_local_dataframe(spark, SCHEMA)},
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, other_input_dir, folder)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_extra_columns_and_handles_empty_input(
    spark, planted, name, stage
):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet").withColumns(
        {column: F.lit(column) for column in CONFLICTING_COLUMNS}
    )
    result_df = stage(spark, docs_df, planted)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert name == "tokenization" or result_df.columns == docs_df.columns
    assert {
        row[5 : len(docs_df.columns)] for row in collect_row_multiset(result_df)
    } == {tuple(CONFLICTING_COLUMNS)}
    assert stage(spark, docs_df.limit(0), planted).collect() == []
