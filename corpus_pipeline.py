"""Five-stage pipeline that turns raw documents into token ids.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last
preserves its input columns, regardless of their names. Texts are never truncated. Null and empty texts
pass through every stage, nulls in other columns are preserved, and empty input produces empty output.
Duplicate rows are treated identically, and only the near-duplicate stage deduplicates them. Thresholds
are inclusive, and the document with the smallest id is kept from each group of near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.bpe import encode_texts
from lakeferry.llm.decontamination import find_contamination
from lakeferry.llm.near_duplicates import drop_near_duplicates
from lakeferry.llm.secret_scan import redact_secrets
from lakeferry.llm.shingles import SimilarityConfig
from lakeferry.llm.tables import WORD_VOCABULARY, read_table, read_vocabulary
from lakeferry.llm.tasks import configure_arrow_batch_size, materialize_once
from lakeferry.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from lakeferry.session import new_workspace
from lakeferry.storage.location import Location

# Struct column that wraps the input row, so columns added by an operator cannot overwrite input columns.
_ROW = "__row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it scores as toxic."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _unpack_rows(
        score_toxicity(_pack_rows(docs), model).where(
            F.col("toxicity") < TOXICITY_THRESHOLD
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, words=5))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    scanned_df = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(scanned_df.where(~F.col("contaminated")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    masked_df = redact_secrets(_pack_rows(docs))
    row = F.col(_ROW).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_secrets") > 0, length).otherwise(F.col(_ROW)["n_chars"]),
        )
    return _unpack_rows(masked_df.withColumn(_ROW, row))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the hash of the decoded text."""
    tokenized_df = encode_texts(
        _pack_rows(docs), read_vocabulary(WORD_VOCABULARY), decode=True
    )
    row = (
        F.col(_ROW)
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
    )
    return _unpack_rows(
        tokenized_df.withColumn(
            _ROW, row.withField("decoded_sha256", F.sha2("decoded", 256))
        )
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Location | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output under ``workspace``.

    The workspace defaults to a new folder in the shared checkpoint directory. Pass the workspace of an
    interrupted run to resume after its last completed stage; the input tables must be unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = workspace or new_workspace(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = materialize_once(
            partial(stage, spark, docs, sf_dir), workspace / name, source=str(sf_dir)
        )
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct. Arrow batches are kept small because the JVM buffers their rows."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select("text", F.struct(*map(column, docs.columns)).alias(_ROW))


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{_ROW}.*")
