"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import record
from earlygame.llm import probminhash
from earlygame.llm.characters import combine_hashes, apply_text_udf
from earlygame.llm.corpus import text_digest, text_or_empty
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.operators.graphs import connected_components
from earlygame.operators.joins import lookup_join, salted_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    threshold: minimum probability Jaccard similarity, computed over shingles of `width` words.
    bands, band_size: texts that match on every register of any band are candidates for verification.
        The defaults miss one in 17,000 pairs at exactly 0.8, and one in four million at 0.85.
    block_texts, block_chars: buckets that exceed either limit are split into blocks and verified by
        multiple tasks. These only control how work is partitioned and do not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_size: int = 6
    block_texts: int = 256
    block_chars: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, text `digest`, `class_id`, `class_size` and `is_representative` for each row.

    A cluster is a connected component of the near-duplicate graph. Its `class_id` is the id of its
    representative, the member with the lowest id (nulls last, ties broken by digest). Duplicate
    rows are all counted and get the same result. Texts shorter than one shingle match only if all
    their words match, so null texts and texts with no words form one cluster. Other columns are
    ignored. Very long texts are compared in full, using memory linear in their length.

    Identical texts are deduplicated before the search. Candidate pairs are never materialized: each
    task receives one or two blocks of a bucket and returns fewer edges than it has texts.
    """
    rows = PassthroughColumns(docs, "doc_id", "text").rows.withColumn(
        "digest", text_digest()
    )
    hashed = stage_to_disk(
        rows.select(
            "doc_id", "digest", _text_cost(similarity), _lsh_band_keys(similarity)
        )
    )
    bucket_members = stage_to_disk(_find_shared_buckets(hashed, similarity))
    texts = stage_to_disk(_select_candidate_texts(rows, bucket_members))
    block_tiles = bucket_members.withColumns(
        {"tile": _assign_block("blocks"), "root": F.col("digest")}
    )
    roots = connected_components(_find_verified_edges(block_tiles, texts, similarity))
    large_buckets = stage_to_disk(
        _with_roots(bucket_members.where("blocks > 1"), roots)
    )
    if not large_buckets.isEmpty():
        cross_tiles = _tiles_across_blocks(
            _filter_linkable_candidates(large_buckets, texts, similarity), similarity
        )
        roots = connected_components(
            roots.union(_find_verified_edges(cross_tiles, texts, similarity))
        )
    return _build_cluster_membership(hashed.select("doc_id", "digest"), roots)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one representative row per cluster, preserving all columns."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    clusters = cluster_near_duplicates(docs, similarity)
    representatives = clusters.where("is_representative").select(
        F.struct("doc_id", "digest").alias("key")
    )
    keyed = passthrough.rows.withColumn(
        "key", record(doc_id=F.col("doc_id"), digest=text_digest())
    )
    return passthrough.restore(
        keyed.dropDuplicates(["key"]).join(representatives, "key", "left_semi")
    )


def _text_cost(similarity: SimilarityConfig) -> Column:
    """Return a text's cost toward the block size limit, clamped so any two texts fit in one block."""
    min_cost, max_cost = (
        F.lit(similarity.block_chars // n_texts)
        for n_texts in (similarity.block_texts, 2)
    )
    return F.least(F.greatest(F.length(text_or_empty()), min_cost), max_cost).alias(
        "load"
    )


def _lsh_band_keys(similarity: SimilarityConfig) -> Column:
    """Return one LSH bucket key per band of a text's signature."""
    bands = similarity.bands
    band_size = similarity.band_size

    def compute_band_keys(texts: list[str]) -> pa.Array:
        shingles = probminhash.weighted_shingles(texts, similarity.width)
        registers = probminhash.compute_signatures(shingles, bands * band_size).reshape(
            -1, bands, band_size
        )
        hashes = combine_hashes(
            [*np.moveaxis(registers, 2, 0), np.arange(bands, dtype=np.uint64)]
        )
        offsets = np.arange(0, hashes.size + 1, bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, hashes.ravel().view(np.int64))

    return apply_text_udf(compute_band_keys, "array<long>").alias("buckets")


def _find_shared_buckets(hashed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text and shared bucket, with the bucket's block count.

    Similar texts collide in many bands, so single-block buckets with identical members are
    deduplicated.
    """
    bucket_members = hashed.dropDuplicates(["digest"]).select(
        "digest", "load", F.explode("buckets").alias("bucket")
    )
    n_blocks = F.ceil(F.sum("load") / similarity.block_chars).alias("blocks")
    members_hash = F.bit_xor(F.xxhash64("digest")).alias("members")
    buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), n_blocks, members_hash)
        .where("texts > 1")
        .groupBy("blocks", F.expr("if(blocks = 1, members, bucket)"))
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks")
    )
    return salted_join(bucket_members, buckets, "bucket", by="digest")


def _select_candidate_texts(rows: DataFrame, seats: DataFrame) -> DataFrame:
    """Return the distinct texts that appear in `seats`, the bucket membership table."""
    texts = rows.select(
        "doc_id", "digest", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    candidates = lookup_join(
        texts, stage_to_disk(seats.select("digest").distinct()), "digest", by="doc_id"
    )
    return candidates.drop("doc_id").dropDuplicates(["digest"])


def _assign_block(n_blocks: Column | str) -> Column:
    """Hash a text to a block, differently per bucket, so large clusters connect across buckets."""
    return F.pmod(F.xxhash64("bucket", "digest"), n_blocks)


def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = texts.join(roots.toDF("digest", "root"), "digest", "left")
    return joined.withColumn("root", F.coalesce("root", "digest"))


def _filter_linkable_candidates(
    large_buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the large-bucket members that could have a near duplicate in another cluster.

    The total weight of shared shingles is an upper bound on similarity. One aggregation by shingle
    therefore prunes, without pairwise comparison, the many texts that collide only because of a
    common passage.
    """

    def extract_shingles(batch: list[str]) -> pa.Array:
        shingles = probminhash.weighted_shingles(batch, similarity.width)
        keys, weights = map(np.concatenate, zip(*shingles))
        offsets = np.cumsum(
            [0, *(len(text_shingles.keys) for text_shingles in shingles)],
            dtype=np.int32,
        )
        entries = pa.StructArray.from_arrays(
            [keys.view(np.int64), weights], ["key", "weight"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    members = large_buckets.select(
        "digest", F.xxhash64("root").alias("class")
    ).distinct()
    exploded_shingles = F.inline_outer(
        apply_text_udf(extract_shingles, "array<struct<key: long, weight: double>>")
    )
    shingles = stage_to_disk(
        members.join(texts, "digest").select("digest", "class", exploded_shingles)
    )
    shingle_flags = shingles.groupBy("key").agg(
        (F.min("class") != F.max("class")).alias("several")
    )
    linkable = (
        salted_join(shingles, shingle_flags.where("several"), "key", by="digest")
        .groupBy("digest")
        .agg(F.sum("weight").alias("shared"))
        .where(F.col("shared") >= similarity.threshold - 1e-6)
    )
    return stage_to_disk(large_buckets.join(linkable, "digest", "left_semi"))


def _tiles_across_blocks(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group the remaining comparisons in multi-block buckets into tiles (pairs of blocks).

    `seats` holds the bucket memberships. Texts in a bucket's largest cluster are already connected.
    Only texts in the minor clusters are compared, against the largest cluster and each other, so
    the cost of a very large cluster is linear in its size.
    """
    cluster_loads = seats.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    unresolved_buckets = (
        cluster_loads.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("main"),
            F.ceil(F.max("load") / similarity.block_chars).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / similarity.block_chars).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )
    is_minor = F.col("root") != F.col("main")
    n_minor_blocks = F.col("stray_blocks")
    block = F.when(is_minor, _assign_block(n_minor_blocks)).otherwise(
        n_minor_blocks + _assign_block("main_blocks")
    )
    n_partners = F.when(is_minor, n_minor_blocks + F.col("main_blocks")).otherwise(
        n_minor_blocks
    )
    tile = F.array(F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        salted_join(seats, unresolved_buckets, "bucket", by="digest")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select("bucket", tile.alias("tile"), "digest", "root")
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the cluster roots of similar texts in the same tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("root", "ascending"), ("digest", "ascending")])
        roots = tile["root"].combine_chunks()
        shingles = probminhash.weighted_shingles(
            tile["text"].to_pylist(), similarity.width
        )
        cluster_ids = roots.dictionary_encode().indices.to_numpy()
        edges = probminhash.find_spanning_edges(
            shingles, cluster_ids, similarity.threshold
        )
        src, dst = np.array(list(edges), int).reshape(-1, 2).T
        return pa.table({"one": roots.take(src), "other": roots.take(dst)})

    return (
        tiles.select("bucket", "tile", "digest", "root")
        .join(texts, "digest")
        .groupBy("bucket", "tile")
        .applyInArrow(verify_tile, "one BINARY, other BINARY")
        .distinct()
    )


def _build_cluster_membership(members: DataFrame, roots: DataFrame) -> DataFrame:
    digest_stats = members.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    texts = stage_to_disk(_with_roots(digest_stats, roots))
    sort_key = F.struct(F.isnull("first").alias("unnamed"), "first", "digest")
    clusters = texts.groupBy("root").agg(
        F.min(sort_key).alias("head"), F.sum("n").alias("size")
    )
    labelled = salted_join(
        texts.select("digest", "root"), clusters, "root", by="digest"
    )
    return salted_join(members, labelled, "digest", by="doc_id").selectExpr(
        "doc_id",
        "digest",
        "head.first AS class_id",
        "size AS class_size",
        "doc_id <=> head.first AND digest = head.digest AS is_representative",
    )
