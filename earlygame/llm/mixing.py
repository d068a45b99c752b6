"""Temperature-based source mixing: rebalance token shares across sources and resample the corpus."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.llm.bisection import bisect
from earlygame.llm.corpus import text_or_empty, split_words
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.operators.joins import lookup_join


@dataclass(frozen=True)
class MixTarget:
    """Target settings for the source mixture.

    entropy: target entropy of the source weights, as a fraction of the uniform entropy.
    max_epochs: maximum number of passes over a source. Takes precedence over `entropy`.
    budget: token budget of the mixture, as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "need an entropy in [0, 1] and a budget in (0, max_epochs]"
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Return the exponent closest to 1 that meets the target, given the source count per size.

        Lowering the exponent from 1 to 0 increases both the entropy and the epochs of small sources.
        """
        shares = sizes / (sizes @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy < self.entropy * np.log(source_counts.sum()) - 1e-12

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget * compute_weights(exponent) / shares
            ).max() <= self.max_epochs

        return max(
            bisect(is_below_target_entropy, 0.0, 1.0),
            bisect(is_within_max_epochs, 0.0, 1.0),
        )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Resample documents to the target mix, returning one row per draw. Each word counts as a token.

    A source with n documents is hash-partitioned into about sqrt(n) blocks. Each epoch reads the
    blocks in a new random order until the source's token budget is reached, to within half a
    document. Sample counts within a source therefore differ by at most one, and no window
    partition holds more than one block of documents.

    Adds `n_tokens`, the source's `weight`, `epoch`, `block` and `position`. `position` ranges from
    0 to 1 within each source, so any contiguous range of rows sorted by it has the target mix.

    A null source is treated as its own source. Null or empty texts have zero tokens and are sampled
    along with adjacent documents, but a source with no tokens gets no weight and is dropped.
    Duplicate rows and rows with a null id are treated as ordinary documents.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    rows = passthrough.rows.withColumns(
        {
            "origin": F.struct("source"),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
            "n_tokens": F.size(split_words(text_or_empty())).cast("long"),
        }
    )
    token_counts = stage_to_disk(rows.select("origin", "draw", "n_tokens"))
    source_plan = stage_to_disk(_build_source_plan(token_counts, target))

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, source_plan, "origin", by="draw")
        return joined.withColumn("block", F.pmod("draw", "blocks"))

    schedule = stage_to_disk(_build_block_schedule(assign_blocks(token_counts), seed))
    midpoint = F.col("block_start") + F.col("earlier") + F.col("n_tokens") / 2
    mixed = (
        assign_blocks(rows)
        .withColumn(
            "earlier",
            _exclusive_running_sum("n_tokens", ["origin", "block"], [F.col("draw")]),
        )
        .join(schedule, ["origin", "block"])
        .withColumn("position", midpoint / F.col("budget"))
        .where("position <= 1")
    )
    return passthrough.restore(
        mixed, "n_tokens", "weight", "epoch", "block", "position"
    )


def _build_source_plan(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's weight, token budget and block count.

    Only the histogram of source sizes is collected to solve for the exponent. It stays small
    because a corpus of T tokens has at most sqrt(2T) distinct source sizes.
    """
    sources = stage_to_disk(
        token_counts.groupBy("origin")
        .agg(
            F.sum("n_tokens").alias("supply"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        )
        .where("supply > 0")
    )
    histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = target.exponent(sizes, counts) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("supply", exponent), F.lit(float(sizes**exponent @ counts))
    )
    budget = F.round(weight * float(target.budget * (sizes @ counts))).cast("long")
    return sources.withColumns({"weight": weight, "budget": budget}).where("budget > 0")


def _build_block_schedule(token_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the starting token offset of each block within its source, for every epoch."""
    epochs = F.sequence(F.lit(0), F.expr("int((budget - 1) div supply)"))
    order = [F.xxhash64(F.lit(seed), "origin", "epoch", "block"), F.col("block")]
    start = F.col("epoch") * F.col("supply") + _exclusive_running_sum(
        "tokens", ["origin", "epoch"], order
    )
    return (
        token_counts.groupBy("origin", "block", "supply", "budget")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block_start", start)
        .where("block_start <= budget")
        .select("origin", "block", "epoch", "block_start")
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
