"""Parallel reader for large CSV files whose quoted fields may span multiple lines.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. This module resolves that with two passes over the blocks,
following Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019). The
first pass parses each block under both assumptions and keeps only its final quote state and record
count. Chaining these summaries gives each block's actual start state. The second pass splits the
blocks into numbered records. Only the few records that cross a boundary are shuffled for reassembly.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.session import settings_applied
from earlygame.sources.storage import collect_bounded, scratch_table

# The driver collects one small row per block; at 128 MB per block, this limit covers 250 TB.
MAX_BLOCKS = 2_000_000
# Quote matching is slower than a plain scan, so even blocks this small justify their own task.
MIN_BLOCK_BYTES = 1 << 16

# A quote starts a quoted field only as the field's first character; elsewhere it is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"[^,]*+|(?!")[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+{_OPEN_QUOTE_PATTERN}\z"
_BLOCK_KEYS = ("file", "start", "length")
_BLOCK_SUMMARY_SCHEMA = "file BIGINT, start BIGINT, length BIGINT, quoted ARRAY<BOOLEAN>, records ARRAY<BIGINT>"
_FRAGMENT_SCHEMA = "layout INT, number BIGINT, is_header BOOLEAN, place BIGINT, whole BOOLEAN, record BINARY"

Batches = Iterator[pa.RecordBatch]


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field."""


class CsvFile(NamedTuple):
    """A CSV file with a header row: its path, its `file_key` and the index of its column layout."""

    path: str
    key: int
    layout: int


def file_key() -> Column:
    """Return a hash of the row's source file path."""
    return F.xxhash64("_metadata.file_path")


def read_records(
    spark: SparkSession,
    files: Sequence[CsvFile],
    field_counts: Sequence[int],
    parse_fields: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the zero-based `number` and parsed `values` of each non-header record.

    Records are numbered consecutively across files, in the given order. `parse_fields` receives a
    record's layout index and its still-quoted fields. The read fails if a record's field count does
    not match its layout. Lines end in LF or CRLF, and blank lines between records are skipped.
    """

    def parse_complete_records(df: DataFrame) -> DataFrame:
        is_complete = F.col("whole")
        fields = F.col("fields")
        layout = F.col("layout")
        has_expected_count = F.size(fields) == F.lit(list(field_counts))[layout]
        count_error = F.expr(
            "raise_error('wrong number of fields: ' || left(record, 200))"
        )
        values = F.when(~has_expected_count, count_error).when(
            ~F.col("is_header"), parse_fields(layout, fields)
        )
        return (
            df.withColumn("record", F.col("record").cast("string"))
            .withColumn("fields", F.when(is_complete, _split_fields(F.col("record"))))
            .withColumn("values", F.when(is_complete, values))
            .withColumn("record", F.when(~is_complete, F.col("record")))
            .drop("fields")
        )

    with settings_applied(spark, _fixed_split_settings(spark)):
        lines_df = _read_lines(spark, files)
        block_starts = spark.sparkContext.broadcast(
            _resolve_block_starts(lines_df, files)
        )
        fragments_df = lines_df.mapInArrow(
            lambda batches: _assemble_fragments(batches, block_starts.value),
            _FRAGMENT_SCHEMA,
        )
        staged_df = scratch_table(parse_complete_records(fragments_df))
    block_starts.destroy()
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "record")))[
        "record"
    ]
    reassembled_df = (
        staged_df.where("NOT whole")
        .groupBy("layout", "number", "is_header")
        .agg(
            F.lit(True).alias("whole"),
            F.array_join(sorted_fragments, "\n").alias("record"),
        )
    )
    records_df = (
        staged_df.where("whole")
        .drop("place")
        .unionByName(parse_complete_records(reassembled_df))
    )
    return records_df.where("NOT is_header").select("number", "values")


def unquote_field(field: Column) -> Column:
    """Remove CSV quoting. An empty field becomes null, and `""` becomes an empty string."""
    content, suffix = (
        F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"(.*)', n) for n in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _split_fields(record: Column) -> Column:
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    regex_fields = F.regexp_extract_all(
        F.concat(stripped, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(stripped, ","))


def _fixed_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give both passes the same splits, even if the executor count changes."""
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": MIN_BLOCK_BYTES,
    }
    return {name: spark.conf.get(name, str(value)) for name, value in defaults.items()}


def _read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read each line with its block key and its final quote state for both possible start states."""
    line = F.col("value")
    has_quote = line.contains('"')
    prefixed_line = F.concat(F.lit('"'), line)
    return spark.read.text([file.path for file in files], lineSep="\n").select(
        file_key().alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        line.isin("", "\r").alias("blank"),
        (has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (~has_quote | prefixed_line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("stays_open"),
        line.cast("binary").alias("line"),
    )


@dataclass
class _ParserState:
    """The quote state and the number of records started so far, at a line boundary."""

    quoted: bool
    records: int = 0

    def read(self, lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Consume lines; return each line's record index (-1 if none) and each boundary's quote state.

        A line preserves the quote state, toggles it, or resets it to a fixed value. The current
        state is therefore the value of the last reset, XORed with the toggles since then.
        """
        blank, opens, stays_open = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("blank", "opens", "stays_open")
        )
        toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
        is_reset = np.append(True, opens == stays_open)
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        quoted = (np.append(self.quoted, opens) ^ toggle_parity)[
            last_reset
        ] ^ toggle_parity
        record_counts = self.records + np.cumsum(~quoted[:-1] & ~blank)
        self.quoted, self.records = bool(quoted[-1]), int(record_counts[-1])
        return np.where(quoted[:-1] | ~blank, record_counts - 1, -1), quoted


def _group_by_block(batches: Batches) -> Iterator[tuple[tuple, Batches]]:
    """Group a task's lines by block key. Relies on the lines arriving in order."""

    def split_into_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in _BLOCK_KEYS])
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[:, start].tolist()), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_into_chunks(), itemgetter(0))
    )


def _summarize_blocks(batches: Batches) -> Batches:
    for block_key, chunks in _group_by_block(batches):
        states = _ParserState(quoted=False), _ParserState(quoted=True)
        for lines in chunks:
            for state in states:
                state.read(lines)
        end_states = {
            "quoted": [s.quoted for s in states],
            "records": [s.records for s in states],
        }
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_BLOCK_KEYS, block_key)) | end_states]
        )


def _resolve_block_starts(
    lines_df: DataFrame, files: Sequence[CsvFile]
) -> dict[tuple, tuple]:
    """Map each block to its layout, its file's record offset and its initial parser state."""
    summaries_df = (
        lines_df.drop("line")
        .mapInArrow(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA)
        .repartition(1)
    )
    summaries = sorted(collect_bounded(summaries_df, MAX_BLOCKS, "blocks"))
    summaries_by_file = {
        key: list(group) for key, group in groupby(summaries, itemgetter(0))
    }
    block_starts, record_offset = {}, 0
    for file in files:
        quoted, record_count = False, 0
        for summary in summaries_by_file[file.key]:
            block_starts[summary[:3]] = file.layout, record_offset, quoted, record_count
            quoted, record_count = (
                summary.quoted[quoted],
                record_count + summary.records[quoted],
            )
        if quoted:
            raise UnclosedQuoteError(f"{file.path} ends inside a quoted field")
        record_offset += record_count - 1
    return block_starts


def _assemble_fragments(batches: Batches, block_starts: dict[tuple, tuple]) -> Batches:
    """Concatenate each chunk's lines into records. A chunk's first and last may be incomplete."""
    for block_key, chunks in _group_by_block(batches):
        layout, record_offset, *initial_state = block_starts[block_key]
        state = _ParserState(*initial_state)
        # A block's chunk count is below twice its byte length, so positions increase across the file.
        for position, lines in enumerate(chunks, 2 * block_key[1]):
            record_ids, quoted = state.read(lines)
            line_indices = np.flatnonzero(record_ids >= 0)
            offsets = np.flatnonzero(
                np.diff(record_ids[line_indices], prepend=-1, append=-2)
            ).astype(np.int32)
            first_lines = line_indices[offsets[:-1]]
            last_lines = line_indices[offsets[1:] - 1]
            lines_by_record = pa.ListArray.from_arrays(
                offsets, lines["line"].take(line_indices)
            )
            yield pa.record_batch(
                {
                    "layout": np.full(len(first_lines), layout, np.int32),
                    "number": record_offset + record_ids[first_lines] - 1,
                    "is_header": record_ids[first_lines] == 0,
                    "place": np.full(len(first_lines), position),
                    "whole": ~quoted[first_lines] & ~quoted[last_lines + 1],
                    "record": pc.binary_join(lines_by_record, b"\n"),
                }
            )
