"""Detect and collapse consecutively repeated word sequences, such as looping model output and scraped menus.

1. Each text is split into overlapping tiles for every octave of periods. Texts with no candidate tiles
   take a fast path and are neither materialized nor shuffled.
2. Tiles are repartitioned across all tasks and processed independently, so even one huge text runs in parallel.
3. The resulting fragments are shuffled by document and period, and overlapping ones are merged into runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from lakeferry.llm.period_tiles import Octave, Tiles, build_tiles, find_tile_fragments
from lakeferry.llm.tasks import (
    add_computed_columns,
    map_batches,
    slices,
    materialize,
    sanitize_text,
)
from lakeferry.llm.words import TokenizedTexts, to_utf8_bytes
from lakeferry.operators.joins import lookup
from lakeferry.session import new_workspace

# A tile's boundaries span about this many words or eight of its periods, whichever is larger.
TILE_WORDS = 4096

_RUNS_TYPE = "array<struct<start: long, period: long, length: long>>"
_TILES_TYPE = (
    "array<struct<low: int, start: int, first: int, last: int, words: array<int>>>"
)
_OUTPUT_COLUMNS = ("n_words", "runs", "collapsed")


def find_periodic_runs(
    documents: DataFrame,
    text: str = "text",
    *,
    min_length: int = 12,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Add ``n_words``, the text's ``runs`` and the ``collapsed`` text to every row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal periodic
    range whose length is at least ``min_length`` words and at least twice its smallest ``period``. Runs may
    overlap and nest, and are sorted by ``start`` and then period. ``collapsed`` drops the words after the
    first period of each run and joins the remaining words with single spaces.

    A null or empty text has no words. There is no limit on text or period length, and ``tile_words`` does
    not affect the result. Each row is processed as a separate document, regardless of ids or duplicate
    rows. Empty input produces an empty result, and output columns replace input columns of the same name.
    """
    if min_length < 2 or tile_words < 1:
        raise ValueError("a run needs at least two words, and a tile at least one")
    tile_fn = partial(_tokenize_and_tile, min_length=min_length, tile_words=tile_words)
    rows = documents.select(F.struct(*map(column, documents.columns)).alias("row"))
    clean_text = sanitize_text(F.col("row")[text])

    untiled = add_computed_columns(
        rows,
        clean_text,
        "n_words long, collapsed string",
        partial(_process_untiled_texts, tile_fn),
    )
    untiled = untiled.where(F.col("collapsed").isNotNull()).withColumn(
        "runs", F.array().cast(_RUNS_TYPE)
    )

    tiled = add_computed_columns(
        rows,
        clean_text,
        f"n_words long, tiles {_TILES_TYPE}",
        partial(_tile_texts, tile_fn),
    )
    staging_dir = new_workspace(documents.sparkSession, "periodic-runs") / "suspects"
    candidates = materialize(
        tiled.where(F.size("tiles") > 0).withColumn(
            "document", F.monotonically_increasing_id()
        ),
        staging_dir,
    )
    runs = _merge_fragments(_find_fragments(candidates, min_length), min_length)
    with_runs = lookup(candidates.drop("tiles"), runs, ["document"]).withColumn(
        "runs", F.coalesce("runs", F.array())
    )
    with_runs = with_runs.withColumn(
        "collapsed", F.arrow_udf(_collapse_runs, "string")(clean_text, "runs")
    )

    combined = untiled.select("row", *_OUTPUT_COLUMNS).union(
        with_runs.select("row", *_OUTPUT_COLUMNS)
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return combined.select(*passthrough_columns, *_OUTPUT_COLUMNS)


def _tokenize_and_tile(
    texts: pa.Array, min_length: int, tile_words: int
) -> tuple[TokenizedTexts, np.ndarray, Tiles]:
    """Return the tokenized texts, word ids and tiles. A text's tiles don't depend on the rest of the batch."""
    words = TokenizedTexts.of(texts)
    word_ids, vocabulary = words.numbered()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(vocabulary)),
        np.uint64,
        len(vocabulary),
    )
    return (
        words,
        word_ids,
        build_tiles(hashes[word_ids], words.offsets, min_length, tile_words),
    )


def _process_untiled_texts(cut: partial, texts: pa.Array) -> dict:
    words, _, tiles = cut(texts)
    has_tiles = np.bincount(tiles.text, minlength=len(texts)) > 0
    return {
        "n_words": words.counts,
        "collapsed": pc.if_else(has_tiles, None, words.joined()),
    }


def _tile_texts(cut: partial, texts: pa.Array) -> dict:
    words, word_ids, tiles = cut(texts)
    sizes = tiles.stop - tiles.start
    tile_word_ids = to_list_array(
        word_ids[concat_ranges(words.offsets[tiles.text] + tiles.start, sizes)],
        sizes_to_offsets(sizes),
    )
    fields = {
        "low": tiles.low,
        "start": tiles.start,
        "first": tiles.first,
        "last": tiles.last,
        "words": tile_word_ids,
    }
    tile_offsets = sizes_to_offsets(np.bincount(tiles.text, minlength=len(texts)))
    return {
        "n_words": words.counts,
        "tiles": to_list_array(pa.record_batch(fields).to_struct_array(), tile_offsets),
    }


def _find_fragments(candidates: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, ``period``, ``start`` and ``end`` of ranges where each word recurs one period later."""

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for tile, words in zip(
                batch.drop_columns("words").to_pylist(), batch["words"], strict=True
            ):
                offset, octave = tile["start"], Octave(tile["low"], min_length)
                fragments = find_tile_fragments(
                    words.values.to_numpy().tolist(),
                    tile["first"] - offset,
                    tile["last"] - offset,
                    octave,
                )
                rows += (
                    (tile["document"], period, offset + start, offset + end)
                    for period, start, end in fragments
                )
            yield dict(
                zip(
                    ("document", "period", "start", "end"),
                    np.array(rows, np.int64).reshape(-1, 4).T,
                )
            )

    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = candidates.select("document", F.inline("tiles")).repartition(
        num_partitions, "document", "low", "first"
    )
    return map_batches(
        tiles, "document long, period long, start long, end long", scan_tiles
    )


def _merge_fragments(fragments: DataFrame, min_length: int) -> DataFrame:
    """Merge overlapping fragments into ``runs``. A document has fewer runs than words, so they fit in one row."""
    window = Window.partitionBy("document", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    interval_start = F.when(
        F.coalesce(prev_max_end < F.col("start"), F.lit(True)), F.col("start")
    )
    labelled = fragments.withColumn("opens", interval_start).withColumn(
        "start", F.max("opens").over(window)
    )
    length = F.max("end") - F.col("start") + F.col("period")
    intervals = labelled.groupBy("document", "period", "start").agg(
        length.alias("length")
    )
    runs = intervals.where(
        F.col("length") >= F.greatest(F.lit(min_length), 2 * F.col("period"))
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("document").agg(sorted_runs.alias("runs"))


def _collapse_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    collapsed = []
    for chunk in slices(texts):
        words, chunk_runs = TokenizedTexts.of(texts[chunk]), runs[chunk]
        start, period, length = (
            field.to_numpy() for field in chunk_runs.flatten().flatten()
        )
        start = start + np.repeat(
            words.offsets[:-1], pc.list_value_length(chunk_runs).to_numpy()
        )
        n_positions = len(words.spellings) + 1
        coverage_deltas = np.bincount(
            start + period, minlength=n_positions
        ) - np.bincount(start + length, minlength=n_positions)
        collapsed.append(words.where(np.cumsum(coverage_deltas[:-1]) == 0).joined())
    return pa.concat_arrays([texts[:0], *collapsed])
