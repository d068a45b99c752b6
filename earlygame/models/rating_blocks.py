"""Distributed optimiser state for skill ratings, stored as account blocks and match blocks.

The mapping of accounts to matches never changes, so it is shuffled only once. As in MLlib's ALS,
the blocks are cached RDDs of arrays that preserve their partitioner. Each step then shuffles only
numeric arrays: ratings to the match blocks that need them, and gradient contributions back.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace as Block

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.models.passes import column, freeze_worker_gc
from earlygame.operators.joins import HOT_SHARE
from earlygame.sources.storage import scratch_table, get_scratch_folder

# Target number of appearances per match block, which bounds a task's memory.
APPEARANCES_PER_BLOCK = 1 << 19
# Appearances are distributed over all cores, provided each gets roughly this many or more.
MIN_APPEARANCES_PER_BLOCK = 1 << 15
CHECKPOINT_INTERVAL = 10
# Curvature that a typical match adds to a rating; scales each account's step by its match count.
MATCH_CURVATURE = 0.15
RATING_SCHEMA = "account_id BIGINT, matches BIGINT, wins BIGINT, rating DOUBLE"
_APPEARANCE_COLUMNS = ("match_id", "account_id", "home", "won", "sign")


class RatingBlocks:
    """Block-partitioned ratings, initially 0, for the accounts in a materialised appearances table.

    An account's `vectors` hold its preconditioned gradient, followed by each of the last
    `history_size` steps and the resulting gradient difference, newest first.
    """

    def __init__(self, played: DataFrame, history_size: int):
        spark = played.sparkSession
        num_rows = played.count()
        get_scratch_folder(spark)
        parallelism = min(
            math.ceil(num_rows / MIN_APPEARANCES_PER_BLOCK),
            spark.sparkContext.defaultParallelism,
        )
        num_blocks = max(math.ceil(num_rows / APPEARANCES_PER_BLOCK), parallelism, 1)
        # Partitioning by match spreads out hot accounts. The few hot matches are salted by account.
        is_hot = F.col("count") > max(num_rows * HOT_SHARE, MIN_APPEARANCES_PER_BLOCK)
        hot_match_ids = [
            row[0] for row in played.groupBy("match_id").count().where(is_hot).collect()
        ]
        salt = F.when(F.col("match_id").isin(hot_match_ids), F.col("account_id"))
        partition_keys = {
            "block": F.xxhash64("match_id", salt),
            "home": F.xxhash64("account_id"),
        }
        packed_df = (
            played.withColumns(
                {
                    name: F.pmod(key, F.lit(num_blocks))
                    for name, key in partition_keys.items()
                }
            )
            .fillna({"won": False, "sign": 0})
            .repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(_pack_appearances, "block BIGINT, played BINARY")
        )
        blocks = packed_df.rdd.map(
            lambda row: (row.block, _build_match_block(*row, np.sort(hot_match_ids)))
        )
        self._matches = _persist_blocks(blocks.partitionBy(num_blocks))
        account_stats = (
            self._matches.values().flatMap(_emit_account_stats).groupByKey(num_blocks)
        )
        self._accounts = _persist_blocks(account_stats.mapValues(_build_account_block))
        self._spark = spark
        self._count = num_blocks
        self._crowds = len(hot_match_ids)
        self._memory = history_size
        self._moves = 0
        self._outdated = []

    def dot_products(self) -> tuple[np.ndarray, float]:
        """Return the Gram matrix of the vectors and the norm of the unscaled gradient."""
        num_vectors = 1 + 2 * min(self._moves, self._memory)
        sums = (
            self._accounts.values()
            .map(_dot_products)
            .fold(np.zeros(1 + num_vectors**2), np.add)
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        return sums[1:].reshape(num_vectors, num_vectors), sums[0] ** 0.5

    def move(self, coeffs: np.ndarray) -> None:
        """Update the ratings by a linear combination of the vectors and recompute the gradient."""
        ratings = self._accounts.flatMap(lambda pair: _emit_ratings(*pair, coeffs))
        margins = (
            self._met(self._matches, ratings)
            .values()
            .map(lambda joined: _compute_margins(*joined))
        )
        hot_margins = np.zeros(self._crowds)
        if self._crowds:
            hot_margins = margins.map(
                partial(_sum_split_match_margins, self._crowds)
            ).fold(hot_margins, np.add)
        gradients = margins.flatMap(lambda found: _emit_gradients(*found, hot_margins))
        history_size = self._memory
        updated = self._met(self._accounts, gradients).mapValues(
            lambda joined: _update_account_block(*joined, coeffs, history_size)
        )
        self._outdated.append(self._accounts)
        self._accounts, self._moves = _persist_blocks(updated), self._moves + 1
        if self._moves % CHECKPOINT_INTERVAL == 0:
            self._accounts.checkpoint()

    def table(self) -> DataFrame:
        """Return each account's match count, win count and rating as a materialised table."""
        rows = self._accounts.values().flatMap(_to_account_rows)
        return scratch_table(
            self._spark.createDataFrame(rows, RATING_SCHEMA, verifySchema=False)
        )

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        for blocks in (self._matches, self._accounts, *self._outdated):
            blocks.unpersist()

    def _met(self, blocks: RDD, messages: RDD) -> RDD:
        """Join each block with its incoming messages, concatenated in sender order."""
        cogrouped = blocks.cogroup(messages.partitionBy(self._count), self._count)
        return cogrouped.mapValues(
            lambda groups: (*groups[0], _concat_messages(groups[1]))
        )


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _concat_messages(messages: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    freeze_worker_gc()
    return np.hstack([payload for _, payload in sorted(messages)])


def _pack_appearances(played: pa.Table) -> pa.Table:
    played = played.sort_by(
        [(name, "ascending") for name in ("home", "account_id", "match_id")]
    )
    matrix = np.array([column(played, name) for name in _APPEARANCE_COLUMNS], np.int64)
    return pa.table({"block": played["block"][:1], "played": [matrix.tobytes()]})


def _build_match_block(block_id: int, played: bytes, crowds: np.ndarray) -> Block:
    """Encode appearances as local match and account indices, sorted by account block (`homes`)."""
    match_id, account_id, account_block_id, won, sign = np.frombuffer(
        played, np.int64
    ).reshape(5, -1)
    unique_match_ids, match_indices = np.unique(match_id, return_inverse=True)
    is_first = np.append(True, account_id[1:] != account_id[:-1])
    account_block_ids, offsets = np.unique(
        account_block_id[is_first], return_index=True
    )
    hot_indices = np.flatnonzero(np.isin(unique_match_ids, crowds))
    return Block(
        number=block_id,
        match=match_indices.astype(np.int32),
        account=is_first.cumsum(dtype=np.int32) - 1,
        won=won.astype(bool),
        sign=sign.astype(np.int8),
        account_ids=account_id[is_first],
        homes=account_block_ids.tolist(),
        firsts=offsets,
        crowded=hot_indices,
        crowd=np.searchsorted(crowds, unique_match_ids[hot_indices]),
    )


def _route_to_account_blocks(matches: Block, values: np.ndarray) -> Iterator[tuple]:
    """Split `values`, with one column per account in `matches`, into a message per account block."""
    for account_block_id, payload in zip(
        matches.homes, np.split(values, matches.firsts[1:], axis=-1)
    ):
        yield account_block_id, (matches.number, payload)


def _emit_account_stats(matches: Block) -> Iterator[tuple]:
    bincount_weights = (None, matches.won, matches.sign)
    sums = (
        np.bincount(matches.account, values).astype(np.int64)
        for values in bincount_weights
    )
    return _route_to_account_blocks(matches, np.array([matches.account_ids, *sums]))


def _build_account_block(introductions: Iterable[tuple[int, np.ndarray]]) -> Block:
    """Build an account block; `wanted` holds the local account indices each match block needs."""
    senders = sorted(
        (match_block_id, payload.shape[1]) for match_block_id, payload in introductions
    )
    account_ids, *sums = _concat_messages(introductions)
    unique_ids, account_indices = np.unique(account_ids, return_inverse=True)
    matches, wins, signs = (
        np.bincount(account_indices, values).astype(np.int64) for values in sums
    )
    return Block(
        ids=unique_ids,
        matches=matches,
        wins=wins,
        senders=senders,
        wanted=account_indices.astype(np.int32),
        rating=np.zeros(len(unique_ids)),
        vectors=np.array([-signs / 2 * _preconditioner(matches)]),
    )


def _preconditioner(matches: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(1 + MATCH_CURVATURE * matches)


def _dot_products(accounts: Block) -> np.ndarray:
    gradient = accounts.vectors[0] / _preconditioner(accounts.matches)
    return np.append(gradient @ gradient, accounts.vectors @ accounts.vectors.T)


def _emit_ratings(
    account_block_id: int, accounts: Block, coeffs: np.ndarray
) -> Iterator[tuple]:
    rating = accounts.rating + coeffs @ accounts.vectors * _preconditioner(
        accounts.matches
    )
    match_block_ids, sizes = zip(*accounts.senders)
    for match_block_id, payload in zip(
        match_block_ids, np.split(rating[accounts.wanted], np.cumsum(sizes))
    ):
        yield match_block_id, (account_block_id, payload)


def _compute_margins(matches: Block, ratings: np.ndarray) -> tuple[Block, np.ndarray]:
    return matches, np.bincount(matches.match, matches.sign * ratings[matches.account])


def _sum_split_match_margins(
    crowds: int, found: tuple[Block, np.ndarray]
) -> np.ndarray:
    matches, margins = found
    return np.bincount(matches.crowd, margins[matches.crowded], crowds)


def _emit_gradients(
    matches: Block, margins: np.ndarray, hot_margins: np.ndarray
) -> Iterator[tuple]:
    margins[matches.crowded] = hot_margins[matches.crowd]
    residuals = np.exp(-np.logaddexp(0, margins))
    return _route_to_account_blocks(
        matches, np.bincount(matches.account, matches.sign * residuals[matches.match])
    )


def _update_account_block(
    accounts: Block, neg_gradients: np.ndarray, coeffs: np.ndarray, history_size: int
) -> Block:
    scale = _preconditioner(accounts.matches)
    vectors = accounts.vectors
    rating = accounts.rating + (step := coeffs @ vectors) * scale
    gradient = (rating - np.bincount(accounts.wanted, neg_gradients)) * scale
    vectors = np.vstack(
        [gradient, step, gradient - vectors[0], vectors[1 : 2 * history_size - 1]]
    )
    return Block(**vars(accounts) | {"rating": rating, "vectors": vectors})


def _to_account_rows(accounts: Block) -> Iterator[tuple]:
    columns = accounts.ids, accounts.matches, accounts.wins, accounts.rating
    return zip(*(values.tolist() for values in columns))
