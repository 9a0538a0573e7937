import json
import random
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import training_shards
from lakeferry.llm.permutation import FeistelPermutation
from lakeferry.llm.tables import BYTE_VOCABULARY, read_vocabulary
from lakeferry.llm.training_shards import (
    PLAN_FILE,
    resume_training_shards,
    read_sequences,
    scan_training_shards,
    write_training_shards,
)
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_random_text,
    tokenizer_file,
)
from tests.support import settings

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(BYTE_VOCABULARY)


def place_in_stream(row):
    """Return the token stream sort key: ``doc_id`` (nulls first), then Spark's signed ``xxhash64`` of the text."""
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True),
    )


@given(st.integers(1, 3000), st.text(max_size=5))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all() and (
        permutation.backward(slots) == indices
    ).all()


def test_permutation_shuffles_by_key_and_supports_large_sizes():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(20_000, key).forward(indices) for key in "ab"
    )
    assert (
        abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()


def test_shards_contain_each_token_once_regardless_of_partitioning(
    spark, folder, vocabulary
):
    rng = random.Random(0)
    rows = [
        (None, "first"),
        (0, None),
        (1, ""),
        (2, "a <|endoftext|> é\0"),
        (2, "b"),
        (3, "same"),
        (3, "same"),
    ]
    rows += [
        (doc_id, generate_random_text(rng, rng.choice([3, 30, 900])))
        for doc_id in range(4, 30)
    ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    reference_tokenizer.encode_special_tokens = True
    rows += [(30, generate_random_text(rng, 5)) for _ in range(10)]
    texts = [text for _, text in sorted(rows, key=place_in_stream) if text]
    expected_tokens = [
        token
        for text in texts
        for token in [*reference_tokenizer.encode(text).ids, EOS_TOKEN_ID]
    ]

    options = {"sequence_length": 64, "shard_sequences": 50}
    layout = write_training_shards(
        create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows),
        vocabulary,
        folder / "a",
        "key",
        **options,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reversed_df = create_local_dataframe(
            spark, DOCUMENTS_SCHEMA, rows[::-1]
        ).repartition(5)
        write_training_shards(
            reversed_df, vocabulary, folder / "b", "key", passes=1, **options
        )

    sequences = np.array(list(read_sequences((folder / "a").path)))
    assert layout.tokens == len(expected_tokens) and layout.shards > 4
    unshuffled_tokens = (
        sequences[layout.permutation.forward(np.arange(len(sequences)))]
        .ravel()
        .tolist()
    )
    assert unshuffled_tokens == expected_tokens + [EOS_TOKEN_ID] * (
        -len(expected_tokens) % 64
    )
    assert np.array_equal(list(read_sequences((folder / "b").path)), sequences)
    for slot in (1, 50, 123, len(sequences)):
        assert [
            sequence.tolist() for sequence in read_sequences((folder / "a").path, slot)
        ] == sequences[slot:].tolist()
    scanned_rows = scan_training_shards(folder / "a").orderBy("sequence").collect()
    assert (
        np.frombuffer(b"".join(row.content for row in scanned_rows), "<u2").tolist()
        == unshuffled_tokens
    )
    assert all(
        row.slot == 50 * row.shard + row.byte_offset // layout.stride
        for row in scanned_rows
    )


def test_interrupted_write_resumes_without_rewriting_completed_passes(
    spark, folder, vocabulary, monkeypatch
):
    rng = random.Random(1)
    corpus_df = documents(spark, [generate_random_text(rng, 100) for _ in range(20)])
    options = {"sequence_length": 32, "shard_sequences": 20, "passes": 2}
    layout = write_training_shards(
        corpus_df, vocabulary, folder / "unbroken", "key", **options
    )
    original_write_shards = training_shards._write_shards

    def interrupt_second_pass(fragments, layout, shards, staging_dir):
        original_write_shards(fragments, layout, shards, staging_dir)
        if shards.start:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_shards, "_write_shards", interrupt_second_pass)
        write_training_shards(
            corpus_df, vocabulary, folder / "stopped", "key", **options
        )
    interrupted_dir = Path((folder / "stopped").path)
    first_pass_files = set(interrupted_dir.glob("pass=*/*/part-*"))
    assert len(first_pass_files) == layout.pass_shards
    with pytest.raises(FileNotFoundError):
        next(read_sequences(interrupted_dir))

    monkeypatch.setattr(training_shards, "MAX_WRITERS", 2)
    assert (
        resume_training_shards(folder / "stopped")
        == resume_training_shards(folder / "stopped")
        == layout
    )
    assert set(interrupted_dir.glob("pass=0/*/part-*")) == first_pass_files
    assert np.array_equal(
        list(read_sequences(interrupted_dir)),
        list(read_sequences((folder / "unbroken").path)),
    )


@pytest.mark.parametrize("text", ["'the same text'", "concat('text number ', id)"])
def test_skewed_doc_id_is_encoded_across_multiple_tasks(
    spark, folder, vocabulary, text
):
    corpus_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "CAST(NULL AS long) AS doc_id", f"{text} AS text"
    )
    layout = write_training_shards(corpus_df, vocabulary, folder / "out", "key")
    assert (
        max(json.loads((folder / "out" / PLAN_FILE).read_text())["part_sizes"])
        <= 0.25 * layout.tokens
    )


def test_empty_corpus_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, folder, vocabulary
):
    empty_df = create_local_dataframe(spark, DOCUMENTS_SCHEMA)
    assert (
        write_training_shards(empty_df, vocabulary, folder / "out", "key").shards == 0
    )
    assert scan_training_shards(folder / "out").count() == 0 and not list(
        read_sequences((folder / "out").path)
    )
    with pytest.raises(FileExistsError):
        write_training_shards(empty_df, vocabulary, folder / "out", "key")
