"""Write a corpus as shuffled, fixed-length token sequences, stored in training order.

Documents are tokenized in id order, each followed by the end-of-text token, and the resulting token
stream is split into sequences. A keyed permutation assigns each sequence a slot. Shard ``n`` holds slots
starting at ``n * shard_sequences`` with a fixed stride, so a reader can resume at any slot with one seek::

    <folder>/_plan.json                       written first; the state needed to resume an interrupted write
    <folder>/pass=<p>/shard=<n>/part-….txt    records: little-endian token ids, then a token-wide zero terminator
    <folder>/_layout.json                     written last; marks the folder as complete

The record terminator and the file extension come from using Spark's text writer. In exchange, the output
works on any file system, and a failed or retried task leaves no partial shard. Each pass is written to a
staging folder and moved into place once all its shards are complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from lakeferry.llm.bpe import ENCODE_BATCH_BYTES, Vocabulary
from lakeferry.llm.permutation import FeistelPermutation
from lakeferry.llm.tasks import (
    map_batches,
    shuffles_released,
    slices,
    materialize,
    text_of,
)
from lakeferry.session import new_workspace
from lakeferry.storage.location import Location

LAYOUT_FILE = "_layout.json"
PLAN_FILE = "_plan.json"
# Maximum number of partitions per pass. With more shards than this, each task writes several.
MAX_WRITERS = 20_000

_ENCODED_SCHEMA = "part int, start long, size long, content binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. The last sequence in the stream is padded with ``end_token``."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    end_token: int
    key: str
    passes: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def pass_shards(self) -> int:
        return max(1, -(-self.shards // self.passes))

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.token_bytes

    @property
    def dtype(self) -> str:
        return f"<u{self.token_bytes}"

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_training_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: Location,
    key: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    end_of_text: str = "<|endoftext|>",
    passes: int = 4,
) -> ShardLayout:
    """Tokenize all documents and write shards to a new ``folder``. Output is deterministic given the rows and ``key``.

    Special tokens that appear in a text are encoded as plain text. Null and empty texts are skipped,
    duplicate rows are kept, null ids sort first, and ties on id are broken by a hash of the text. An empty
    corpus yields a layout with no shards, and other columns are ignored. Long texts continue into the next
    sequence without truncation. Splitting the write into ``passes`` reduces both the shuffle space needed
    and the work that :func:`resume_training_shards` repeats after an interruption.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("sequence_length, shard_sequences and passes must be positive")
    if folder.exists():
        raise FileExistsError(folder.path)
    token_bytes = 2 if vocabulary.size <= 1 << 16 else 4
    end_token = vocabulary.special_ids[end_of_text]
    spark = documents.sparkSession
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        column(id_col).alias("id"), text_of(text_col).alias("text")
    ).where(F.col("text") != "")
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    tokens_dir = new_workspace(spark, "training-shards") / "tokens"
    sorted_df = _partition_in_stream_order(texts, partitions)
    encoded_df = map_batches(
        sorted_df,
        _ENCODED_SCHEMA,
        lambda batches: _encode_documents(
            broadcast_vocab.value, end_token, token_bytes, batches
        ),
    )

    part_sizes = [0] * partitions
    for partition_id, size in (
        materialize(encoded_df, tokens_dir).groupBy("part").agg(F.sum("size")).collect()
    ):
        part_sizes[partition_id] = size
    layout = ShardLayout(
        sum(part_sizes),
        sequence_length,
        shard_sequences,
        token_bytes,
        end_token,
        key,
        passes,
    )
    plan = {
        "layout": asdict(layout),
        "tokens": tokens_dir.path,
        "part_sizes": part_sizes,
    }
    (folder / PLAN_FILE).write_text(json.dumps(plan))
    return resume_training_shards(folder)


def resume_training_shards(folder: Location) -> ShardLayout:
    """Write the remaining passes of an interrupted :func:`write_training_shards` from its materialized tokens.

    The result matches an uninterrupted write, even if the documents have since changed. This is a no-op for
    a complete folder. A write interrupted during tokenization leaves no folder and must be restarted.
    """
    plan = json.loads((folder / PLAN_FILE).read_text())
    layout = ShardLayout(**plan["layout"])
    part_starts = sizes_to_offsets(np.array(plan["part_sizes"], np.int64))
    for pass_index, first_shard in enumerate(
        range(0, layout.shards, layout.pass_shards)
    ):
        if (pass_dir := folder / f"pass={pass_index}").exists():
            continue
        shards = range(
            first_shard, min(first_shard + layout.pass_shards, layout.shards)
        )
        encoded_df = folder.spark.read.schema(_ENCODED_SCHEMA).parquet(plan["tokens"])
        split_documents = partial(_split_into_fragments, layout, part_starts, shards)
        fragments = map_batches(
            encoded_df,
            "shard int, slot long, start long, content binary",
            split_documents,
        )
        with folder.staging() as staging_dir:
            _write_shards(fragments, layout, shards, staging_dir)
            staging_dir.move_to(pass_dir)
    if not (folder / LAYOUT_FILE).exists():
        (folder / LAYOUT_FILE).write_text(json.dumps(plan["layout"]))
    return layout


def scan_training_shards(folder: Location) -> DataFrame:
    """Return each stored sequence's ``slot``, ``shard``, ``byte_offset``, ``sequence`` (stream index) and ``content``."""
    layout = ShardLayout(**json.loads((folder / LAYOUT_FILE).read_text()))
    schema = "slot long, shard int, byte_offset long, sequence long, content binary"
    if not layout.shards:
        return folder.spark.createDataFrame([], schema)

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            content, offsets = flatten_strings(batch["content"])
            for shard, start, end in zip(
                batch["shard"].to_pylist(), offsets, offsets[1:]
            ):
                records = content[start:end].reshape(-1, layout.stride)[
                    :, : -layout.token_bytes
                ]
                record_indices = np.arange(len(records) + 1)
                slots = shard * layout.shard_sequences + record_indices[:-1]
                yield {
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                    "byte_offset": record_indices[:-1] * layout.stride,
                    "sequence": layout.permutation.backward(slots),
                    "content": unflatten_strings(
                        records.ravel(), record_indices * records.shape[1]
                    ),
                }

    files_df = folder.spark.read.format("binaryFile").load(folder.path)
    return map_batches(files_df.select("shard", "content"), schema, parse_records)


def read_sequences(folder: str | Path, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a mounted folder's sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    layout = ShardLayout(**json.loads((Path(folder) / LAYOUT_FILE).read_text()))
    first_shard, records_to_skip = divmod(first_slot, layout.shard_sequences)
    for shard in range(first_shard, layout.shards):
        [path] = Path(
            folder, f"pass={shard // layout.pass_shards}", f"shard={shard}"
        ).glob("part-*")
        with path.open("rb") as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _partition_in_stream_order(texts: DataFrame, partitions: int) -> DataFrame:
    """Range-partition and sort the texts, keeping partitions balanced even if one id or row dominates the corpus.

    The order of duplicate rows doesn't matter, so they are salted with their input partition id.
    """
    keyed_df = texts.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(partitions, "id", "hash", "origin")
    return partitioned_df.sortWithinPartitions("id", "hash", "text").select("text")


def _encode_documents(
    vocabulary: Vocabulary,
    end_token: int,
    token_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield each document's tokens and their start offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for row_slice in slices(batch["text"], ENCODE_BATCH_BYTES):
            token_ids, offsets = vocabulary.encode(
                batch["text"][row_slice], special_tokens=False
            )
            token_ids = np.insert(token_ids, offsets[1:], end_token)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "part": np.full(len(offsets) - 1, partition_id),
                "start": tokens_written + offsets[:-1],
                "size": np.diff(offsets),
                "content": unflatten_strings(
                    token_ids.astype(f"<u{token_bytes}").view(np.uint8),
                    offsets * token_bytes,
                ),
            }
            tokens_written += len(token_ids)


def _split_into_fragments(
    layout: ShardLayout,
    part_starts: np.ndarray,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Split documents at sequence boundaries and yield the fragments that belong to ``shards``."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes
    permutation = layout.permutation
    for batch in batches:
        content, offsets = flatten_strings(batch["content"])
        doc_starts = part_starts[batch["part"].to_numpy()] + batch["start"].to_numpy()
        doc_ends = doc_starts + batch["size"].to_numpy()
        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        sequences = concat_ranges(doc_starts // seq_len, fragment_counts)
        rows = parent_indices(fragment_counts)
        slots = permutation.forward(sequences)
        in_shards = (slots >= shards.start * layout.shard_sequences) & (
            slots < shards.stop * layout.shard_sequences
        )
        sequences = sequences[in_shards]
        rows = rows[in_shards]
        slots = slots[in_shards]
        starts, ends = np.maximum(doc_starts[rows], sequences * seq_len), np.minimum(
            doc_ends[rows], (sequences + 1) * seq_len
        )
        byte_shifts = offsets[rows] - doc_starts[rows] * token_bytes
        fragments = [
            content[start:end].tobytes()
            for start, end in zip(
                starts * token_bytes + byte_shifts, ends * token_bytes + byte_shifts
            )
        ]
        yield {
            "shard": slots // layout.shard_sequences,
            "slot": slots,
            "start": starts,
            "content": fragments,
        }


def _write_shards(
    fragments: DataFrame, layout: ShardLayout, shards: range, folder: Location
) -> None:
    """Partition fragments by shard, concatenate them into sequences, and write those in slot order."""
    partitioned_df = fragments.repartitionById(
        min(len(shards), MAX_WRITERS), F.col("shard")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "content")))[
        "content"
    ].cast("array<string>")
    padding = F.lit(layout.end_token.to_bytes(layout.token_bytes, "little"))
    record = F.rpad(
        F.array_join(sorted_fragments, "").cast("binary"),
        layout.sequence_length * layout.token_bytes,
        padding,
    )
    records_df = partitioned_df.groupBy("shard", "slot").agg(
        record.cast("string").alias("record")
    )
    writer = (
        records_df.sortWithinPartitions("shard", "slot").select("shard", "record").write
    )
    with shuffles_released(folder.spark):
        writer.options(
            maxRecordsPerFile=0, lineSep="\0" * layout.token_bytes, compression="none"
        )
        writer.partitionBy("shard").text(folder.path)
