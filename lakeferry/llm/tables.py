"""Input readers for the built-in corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.bpe import Vocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``folder`` (default: ``TOKENIZER_DIR``). The file is only needed on the driver."""
    return Vocabulary.from_file(Path(folder or os.environ["TOKENIZER_DIR"]) / name)
