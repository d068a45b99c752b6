"""Align two tokenizations of the same text for cross-tokenizer distillation."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earlygame.llm.characters import apply_text_udf
from earlygame.llm.shuffles import PassthroughColumns
from earlygame.llm.tokenizer_pair import ID_BITS, TokenizerPair, TokenBatch

_ALIGNMENT_FIELDS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "struct<a: array<int>, b: array<int>>",
    "n_groups": "long",
    "groups": "string",
    "links": "struct<pairs: array<long>, times: array<long>>",
}
_ID_MASK = (1 << ID_BITS) - 1
# Separator after a token ID: within a side, at the end of side A, of a group, and of a text.
_SEPARATORS = (",", "|", ";", "")


class _GroupedTokens(NamedTuple):
    """One tokenizer's token IDs for a batch, the group start offsets, and each token's group index."""

    ids: np.ndarray
    group_starts: np.ndarray
    group: np.ndarray


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add both tokenizations of each full text and their alignment, without a shuffle.

    a_ids, b_ids: token IDs of the text with a leading space prepended.
    overlaps: two parallel arrays with the positions of every A and B token pair that shares a byte.
    n_groups, groups: the segments between token boundaries common to both tokenizers, formatted as
        `a1,a2|b1;a3|b2,b3`.
    links: `pairs` holds the ID pairs that co-occur in a group, packed as `a << ID_BITS | b` in
        ascending order; `times` holds each pair's co-occurrence count.

    A text that is null or empty, or that either tokenizer cannot round-trip, has no tokens and no
    groups. Duplicate rows are preserved. Time and memory are linear in text length, even for a
    single long group, because repeated IDs in a group are aggregated into counts before pairing.
    """
    passthrough = PassthroughColumns(docs, "text")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ALIGNMENT_FIELDS.items()
    )
    alignment = apply_text_udf(
        lambda texts: _align_batch(*tokenizers.encode(texts)), schema
    )
    aligned_df = passthrough.rows.withColumn("aligned", alignment).select(
        "*", "aligned.*"
    )
    return passthrough.restore(aligned_df, *_ALIGNMENT_FIELDS)


def _align_batch(a: TokenBatch, b: TokenBatch) -> pa.StructArray:
    a_starts = _starts(a)
    a_idx, b_idx = _find_overlaps(a_starts, _starts(b))
    is_group_end = a.ends[a_idx] == b.ends[b_idx]
    a_grouped = _group_tokens(a.ids, a_idx[is_group_end])
    b_grouped = _group_tokens(b.ids, b_idx[is_group_end])
    group_offsets = np.searchsorted(a_grouped.group_starts, a.offsets)
    doc_idx = a_starts["document"].to_numpy()[a_idx]
    fields = (
        _to_list_array(a.offsets, a.ids),
        _to_list_array(b.offsets, b.ids),
        _to_struct_of_lists(
            np.searchsorted(a_idx, a.offsets),
            a=(a_idx - a.offsets[doc_idx]).astype(np.int32),
            b=(b_idx - b.offsets[doc_idx]).astype(np.int32),
        ),
        np.diff(group_offsets),
        _format_groups(a_grouped, b_grouped, group_offsets),
        _build_links(a_grouped, b_grouped, group_offsets),
    )
    return pa.StructArray.from_arrays(fields, list(_ALIGNMENT_FIELDS))


def _starts(tokens: TokenBatch) -> pd.DataFrame:
    """Return each token's document index and start byte. Offsets are batch-wide, hence sorted."""
    token_counts = np.diff(tokens.offsets)
    doc_idx = np.arange(len(token_counts)).repeat(token_counts)
    start = np.append(0, tokens.ends)[:-1]
    return pd.DataFrame({"document": doc_idx, "start": start}, copy=False)


def _find_overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all token pairs that share a byte, i.e. where one token starts within the other."""

    def find_containing_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        indexed_right = pd.DataFrame({**right, "token": right.index}, copy=False)
        return pd.merge_asof(left, indexed_right, on="start", by="document")[
            "token"
        ].to_numpy(int)

    # At least one index increases between consecutive overlaps, so their sum is a unique sort key.
    a_by_sum = np.full(len(a) + len(b), -1)
    for a_idx, b_idx in (
        (a.index.to_numpy(), find_containing_tokens(a, b)),
        (find_containing_tokens(b, a), b.index.to_numpy()),
    ):
        a_by_sum[a_idx + b_idx] = a_idx
    index_sums = np.flatnonzero(a_by_sum >= 0)
    return a_by_sum[index_sums], index_sums - a_by_sum[index_sums]


def _group_tokens(ids: np.ndarray, last_tokens: np.ndarray) -> _GroupedTokens:
    starts = np.append(0, last_tokens + 1)
    return _GroupedTokens(
        ids, starts, np.arange(len(last_tokens)).repeat(np.diff(starts))
    )


def _format_groups(
    a: _GroupedTokens, b: _GroupedTokens, group_offsets: np.ndarray
) -> pa.Array:
    """Format each text's groups as a string, dictionary-encoding the (token ID, separator) pairs."""
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    codes[np.arange(len(a.ids)) + b.group_starts[a.group]] = a.ids * len(_SEPARATORS)
    codes[np.arange(len(b.ids)) + a.group_starts[b.group + 1]] = b.ids * len(
        _SEPARATORS
    )
    group_starts = a.group_starts + b.group_starts
    text_starts = group_starts[group_offsets]
    codes[a.group_starts[1:] + b.group_starts[:-1] - 1] += _SEPARATORS.index("|")
    codes[group_starts[1:] - 1] += _SEPARATORS.index(";")
    codes[np.unique(text_starts)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )
    encoded = pa.array(codes).dictionary_encode()
    ids, separator_idx = np.divmod(encoded.dictionary.to_numpy(), len(_SEPARATORS))
    id_strings = pa.array(ids).cast(pa.string())
    separators = pa.array(_SEPARATORS).take(separator_idx)
    formatted = pc.binary_join_element_wise(id_strings, separators, "").take(
        encoded.indices
    )
    return pc.binary_join(_to_list_array(text_starts, formatted), "")


def _build_links(
    a: _GroupedTokens, b: _GroupedTokens, group_offsets: np.ndarray
) -> pa.StructArray:
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(side.group << ID_BITS | side.ids, return_counts=True)
        for side in (a, b)
    )
    a_group = a_keys >> ID_BITS
    b_sizes = np.bincount(b_keys >> ID_BITS)
    fanout = b_sizes[a_group]
    b_idx = np.arange(fanout.sum())
    b_idx += (b_sizes.cumsum()[a_group] - fanout.cumsum()).repeat(fanout)
    text_idx = np.arange(len(group_offsets))
    group_to_text = text_idx[:-1].repeat(np.diff(group_offsets))
    text_a_keys = group_to_text[a_group] << ID_BITS | a_keys & _ID_MASK
    keys = text_a_keys.repeat(fanout) << ID_BITS | b_keys[b_idx] & _ID_MASK
    order = np.argsort(keys)
    keys = keys[order]
    counts = (a_counts.repeat(fanout) * b_counts[b_idx])[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    pair_text_idx, pairs = np.divmod(keys[run_starts], 1 << 2 * ID_BITS)
    totals = np.add.reduceat(counts, run_starts)
    return _to_struct_of_lists(
        np.searchsorted(pair_text_idx, text_idx), pairs=pairs, times=totals
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_struct_of_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_to_list_array(offsets, v) for v in fields.values()], list(fields)
    )
