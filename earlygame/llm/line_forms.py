"""Find recurring line patterns in the leaves of a template tree, ignoring variable fields.

A pattern (`form`) is a distinct token sequence. Two patterns in the same leaf are similar if they
differ in at most `slack` fields. A pattern is recurring if it and its similar patterns together
occur in at least `quorum` texts.

The result is exact but avoids an all-pairs comparison within each leaf. By the pigeonhole
principle, similar patterns match on at least one of any slack + 1 disjoint field sets, so each set
serves as a blocking key. A pattern is first compared only with the first and last pattern in each
of its buckets, which resolves a template regardless of how many variants it has. Buckets with
unresolved patterns are then rebucketed by their patterns' rarest fields, and only the patterns that
remain unresolved are compared with every other member of those small buckets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, record
from earlygame.operators.joins import HotKeys, salted_join

Stage = Callable[[DataFrame], DataFrame]
# Number of fields per band that are hashed into the bucket key.
_FIELDS_PER_BAND = 4
# Up to this bucket size, comparing each pattern with the first and last covers all pairs.
_SMALL_GROUP_SIZE = 3


def find_recurring_patterns(
    lines: DataFrame, max_quorum: int, stage: Stage
) -> DataFrame:
    """Return each recurring `form`, its variable field positions (`variables`) and `owner` text.

    `lines` must be materialised and contain a unique `line` id, the text hash as `holder`, and the
    line's `form` with its `leaf`, `fields`, `slack` and `quorum` (at most `max_quorum`).
    """
    patterns = stage(_aggregate_patterns(lines, max_quorum))
    exact_repeats = patterns.where("size(holders) >= quorum")
    matches = exact_repeats.select(
        "form", "quorum", "holders", F.array().alias("variables")
    )
    shapes = stage(_select_comparable_patterns(lines, patterns))
    recurring = None
    for assign_buckets in (
        _bucket_by_bands,
        lambda df: stage(_bucket_by_rarest_fields(df)),
    ):
        bucketed = assign_buckets(shapes)
        hot_keys = HotKeys.find(bucketed, "bucket")
        members = stage(
            hot_keys.join(bucketed, _find_shared_buckets(bucketed), by="form").drop(
                "rank"
            )
        )
        endpoint_pairs = members.where("form != first").withColumn(
            "other", F.explode(F.array("first", "last"))
        )
        matches = matches.union(_find_similar_pairs(endpoint_pairs, shapes, stage))
        recurring = _merge_decisions(recurring, matches, stage)
        interior_members = members.where(
            f"members > {_SMALL_GROUP_SIZE} AND form NOT IN (first, last)"
        )
        unresolved = stage(
            interior_members.select("form", "bucket").join(
                recurring, "form", "left_anti"
            )
        )
        if unresolved.isEmpty():
            return recurring
        members_to_rebucket = hot_keys.join(
            members, unresolved.select("bucket").distinct(), by="form"
        )
        shapes = stage(
            shapes.join(members_to_rebucket.select("form"), "form", "left_semi")
        )
    remaining_pairs = hot_keys.join(
        members, unresolved.withColumnRenamed("form", "other"), by="form"
    )
    return _merge_decisions(
        recurring,
        matches.union(_find_similar_pairs(remaining_pairs, shapes, stage)),
        stage,
    )


def _aggregate_patterns(lines: DataFrame, max_quorum: int) -> DataFrame:
    """Return each pattern with one line id and enough of its lowest `holders` for any quorum."""
    group_cols = ("form", "leaf", "slack", "quorum")
    text_hash_rank = F.row_number().over(Window.partitionBy("form").orderBy("holder"))
    return (
        lines.groupBy(*group_cols, "holder")
        .agg(F.min("line").alias("line"))
        .withColumn("turn", text_hash_rank)
        .where(F.col("turn") <= max(max_quorum, 1))
        .groupBy(*group_cols)
        .agg(F.min("line").alias("line"), F.collect_list("holder").alias("holders"))
    )


def _select_comparable_patterns(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Select the patterns that allow variable fields and share a leaf, and attach their fields.

    `rank` is derived from a pattern's lowest text hash, so the first pattern in a bucket has the
    bucket's lowest text hash.
    """
    variable_patterns = patterns.where("slack > 0")
    shared_leaves = (
        variable_patterns.groupBy("leaf")
        .agg(F.count("*").alias("in_leaf"))
        .where("in_leaf > 1")
    )
    rank = (
        F.array_min("holders")
        .bitwiseXOR(F.shiftrightunsigned("form", 40))
        .alias("rank")
    )
    return (
        salted_join(variable_patterns, shared_leaves, "leaf", by="form")
        .join(lines.where("slack > 0").select("line", "fields"), "line")
        .select("form", "leaf", "in_leaf", "slack", "quorum", "holders", rank, "fields")
    )


def _bucket_by_bands(shapes: DataFrame) -> DataFrame:
    """Bucket patterns by slack + 1 bands, filled round-robin so no common phrase dominates a band.

    A leaf with few patterns forms a single bucket.
    """
    band = F.col("strand")
    n_bands = F.col("slack") + 1
    is_large_leaf = F.col("in_leaf") > _SMALL_GROUP_SIZE
    band_fields = (F.get("fields", band + i * n_bands) for i in range(_FIELDS_PER_BAND))
    exploded_bands = F.explode_outer(
        F.when(is_large_leaf, F.sequence(F.lit(0), "slack"))
    )
    bucket = F.xxhash64("leaf", band, *band_fields).alias("bucket")
    return shapes.withColumn("strand", exploded_bands).select("form", "rank", bucket)


def _bucket_by_rarest_fields(shapes: DataFrame) -> DataFrame:
    """Prefix filter: in any global order, similar patterns share one of their first slack + 1 fields."""
    field_rows = shapes.select(
        "*", F.posexplode("fields").alias("place", "value")
    ).select(
        "form", "rank", "slack", F.xxhash64("leaf", "place", "value").alias("bucket")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("form").orderBy("count", "bucket")
    )
    return (
        salted_join(
            field_rows, field_rows.groupBy("bucket").count(), "bucket", by="form"
        )
        .withColumn("turn", frequency_rank)
        .where("turn <= slack + 1 AND count > 1")
        .select("form", "rank", "bucket")
    )


def _find_shared_buckets(bucketed: DataFrame) -> DataFrame:
    endpoints = F.min_by("form", "rank").alias("first"), F.max_by("form", "rank").alias(
        "last"
    )
    return (
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("members"), *endpoints)
        .where("members > 1")
    )


def _find_similar_pairs(
    candidates: DataFrame, shapes: DataFrame, stage: Stage
) -> DataFrame:
    """Emit both sides of each similar pair with their combined holders and differing positions."""
    pairs = stage(candidates.select("form", "other").where("form != other").distinct())
    other_patterns = shapes.selectExpr(
        "form AS other", "holders AS its_holders", "fields AS its_fields"
    )
    diff_positions = F.expr(
        "filter(sequence(0, size(fields) - 1), at -> fields[at] != its_fields[at])"
    )
    both_sides = explode_structs(record(form=F.col(name)) for name in ("form", "other"))
    return stage(
        salted_join(pairs, other_patterns, "other", by="form")
        .join(shapes, "form")
        .withColumn("variables", diff_positions)
        .where("size(variables) <= slack")
        .select(
            both_sides,
            "quorum",
            F.concat("holders", "its_holders").alias("holders"),
            "variables",
        )
    )


def _merge_decisions(
    previous: DataFrame | None, matches: DataFrame, stage: Stage
) -> DataFrame:
    """Union the previous results with any other patterns that `matches` now shows to recur."""
    if previous is None:
        return stage(_decide_recurring_patterns(matches))
    joined = salted_join(
        matches, previous.select("form", "owner"), "form", "holders", how="left"
    )
    return previous.union(
        stage(_decide_recurring_patterns(joined.where("owner IS NULL")))
    )


def _decide_recurring_patterns(matches: DataFrame) -> DataFrame:
    """Keep patterns that reach their quorum, taking `variables` from the closest match found."""
    closest_diff = F.min(F.struct(F.size("variables"), "variables"))["variables"].alias(
        "variables"
    )
    return (
        matches.withColumn("holder", F.explode("holders"))
        .groupBy("form", "quorum")
        .agg(
            F.count_distinct("holder").alias("texts"),
            F.min("holder").alias("owner"),
            closest_diff,
        )
        .where("texts >= quorum")
        .select("form", "owner", "variables")
    )
