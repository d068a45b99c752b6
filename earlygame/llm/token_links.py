"""Count the document frequency of each linked token id pair, and score documents by those counts.

A corpus has about as many links as bytes, far too many to explode into rows. Adjacent documents are
therefore grouped into blocks and dictionary-encoded: a block stores its distinct pairs once, and
its documents index into that dictionary at about a byte per pair. Only the dictionaries are
exploded, to be aggregated and joined with the totals. The pair counts are thus neither collected
nor broadcast, and even a pair that occurs in every document has only one row per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.llm.tokenizer_pair import ID_BITS

_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# Columns added by block encoding. Only a block's first row holds the dictionary (`pairs`) and the
# per-pair document counts (`holders`).
_BLOCK_COLUMNS = {
    "block": "long",
    "steps": "binary",
    "times": "binary",
    "pairs": "array<long>",
    "holders": "array<long>",
}


@dataclass(frozen=True)
class LinkCounts:
    """The result of `count_links`.

    pairs: one row per linked `a_id` and `b_id`, with its document frequency (`documents`) and
        `is_best` if no pair with that A id is more frequent. It maps one vocabulary to the other.
    documents: the input rows with `links` replaced by `n_links`, `n_best` (the number of links
        whose pair is `is_best`) and `count_sum` (the document frequency summed over all links).
    """

    pairs: DataFrame
    documents: DataFrame


def count_links(aligned: DataFrame, block_pairs: int = 1 << 21) -> LinkCounts:
    """Count the `links` of `align_tokens` over all rows, and score each row's links by the counts.

    Every row counts as a document, including duplicates, and a row without links scores zero. The
    other columns are written to disk and shuffled once, so drop unneeded ones beforehand.
    `block_pairs` is the approximate number of pairs per block; it does not affect the result.
    """
    passthrough = PassthroughColumns(aligned, "links")
    base_df = passthrough.rows.drop("links")
    block_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in _BLOCK_COLUMNS.items()
    }
    blocks = stage_to_disk(
        passthrough.rows.mapInArrow(
            lambda batches: _split_into_blocks(batches, block_pairs),
            base_df.withColumns(block_columns).schema,
        )
    )
    block_counts = blocks.select("block", F.inline(F.arrays_zip("pairs", "holders")))
    block_counts = block_counts.toDF("block", "pair", "holders")
    totals = stage_to_disk(
        block_counts.groupBy("pair").agg(F.sum("holders").alias("documents"))
    )
    totals = totals.withColumn("a_id", F.shiftright("pair", ID_BITS).cast("int"))
    # Safe to broadcast: one row per entry of A's vocabulary, whose size is checked on load.
    max_counts = F.broadcast(
        totals.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    pair_stats = totals.join(max_counts, "a_id").withColumn(
        "is_best", F.expr("documents = highest")
    )

    block_stats = block_counts.join(pair_stats, "pair").select(
        "block", "pair", "documents", "is_best"
    )
    block_docs = blocks.drop("pairs", "holders").withColumnRenamed("block", "own_block")
    output_template = base_df.withColumns(
        dict.fromkeys(_SCORE_COLUMNS, F.lit(None).cast("long"))
    )
    cogrouped = block_docs.groupBy("own_block").cogroup(block_stats.groupBy("block"))
    scored = cogrouped.applyInArrow(
        _score_documents, output_template.schema
    ).withColumn("links", F.lit(None))
    b_id = (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id")
    return LinkCounts(
        pair_stats.select("a_id", b_id, "documents", "is_best"),
        passthrough.restore(scored, *_SCORE_COLUMNS).drop("links"),
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_pairs: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        cumulative_pairs = (
            batch["links"].field("pairs").value_lengths().to_numpy().cumsum()
        )
        starts = np.flatnonzero(np.diff(cumulative_pairs // block_pairs, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield _encode_block(batch[start:end], next(block_ids))


def _encode_block(rows: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    """Dictionary-encode a block. Each document's pairs are sorted, so indices are delta-encoded."""
    pairs, link_counts = rows["links"].flatten()
    indices, dictionary = pd.factorize(pairs.flatten().to_numpy(), sort=True)
    boundaries = pairs.value_lengths().to_numpy().cumsum()[:-1]
    first_row_offsets = np.append(0, np.full(len(rows), len(dictionary))).astype(
        np.int32
    )
    block_columns = (
        pa.array(np.full(len(rows), block_id)),
        pa.array(
            _compress_arrays(
                np.diff(doc_indices, prepend=0)
                for doc_indices in np.split(indices, boundaries)
            )
        ),
        pa.array(
            _compress_arrays(np.split(link_counts.flatten().to_numpy(), boundaries))
        ),
        pa.ListArray.from_arrays(first_row_offsets, dictionary),
        pa.ListArray.from_arrays(first_row_offsets, np.bincount(indices)),
    )
    passthrough = rows.drop_columns("links")
    return pa.record_batch(
        [*passthrough.columns, *block_columns],
        [*passthrough.column_names, *_BLOCK_COLUMNS],
    )


def _score_documents(members: pa.Table, fetched: pa.Table) -> pa.Table:
    pair_stats = fetched.sort_by("pair")
    is_best, doc_freqs = (
        pair_stats[name].to_numpy() for name in ("is_best", "documents")
    )
    scores = []
    for deltas, link_counts in zip(
        _decompress_arrays(members["steps"]), _decompress_arrays(members["times"])
    ):
        indices = deltas.cumsum()
        scores.append(
            (
                link_counts.sum(),
                link_counts @ is_best[indices],
                link_counts @ doc_freqs[indices],
            )
        )
    passthrough = members.drop_columns(["own_block", "steps", "times"])
    return pa.table(
        [*passthrough.columns, *np.array(scores).T],
        [*passthrough.column_names, *_SCORE_COLUMNS],
    )


def _compress_arrays(arrays: Iterator[np.ndarray]) -> list[bytes]:
    """Pack each array of small integers as a one-byte item size plus its zstd-compressed values."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for values in arrays:
        width = np.min_scalar_type(values.max(initial=0)).itemsize
        packed.append(
            bytes([width]) + compressor.compress(values.astype(f"<u{width}").tobytes())
        )
    return packed


def _decompress_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for packed in column.to_pylist():
        yield np.frombuffer(
            decompressor.decompress(packed[1:]), f"<u{packed[0]}"
        ).astype(np.int64)
