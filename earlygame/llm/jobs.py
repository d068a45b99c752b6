"""Jobs that run each operator on a corpus directory and return a compact per-document result.

Large outputs such as spans and token ids include digests to make runs easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.llm import centroids, quality, secret_scan, sharding, toxicity
from earlygame.llm.byte_pairs import BytePairTokenizer, token_summary_columns
from earlygame.llm.corpus import (
    is_held_out,
    read_documents,
    read_embeddings,
    read_training_labels,
    text_or_empty,
)
from earlygame.llm.fingerprints import signature_to_hex, fingerprint_texts
from earlygame.llm.license_scan import scan_licenses
from earlygame.llm.line_templates import drop_template_lines
from earlygame.llm.mixing import MixTarget, mix_sources
from earlygame.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from earlygame.llm.personal_data import RECOGNIZERS, find_personal_data
from earlygame.llm.token_alignment import align_tokens
from earlygame.llm.token_links import count_links
from earlygame.llm.tokenizer_pair import TokenizerPair


def template_line_dedup(
    spark: SparkSession, data_dir: str, min_texts: int = 3
) -> DataFrame:
    """Remove lines whose template recurs across documents and list the dropped templates."""
    return drop_template_lines(read_documents(spark, data_dir), min_texts).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("dropped_templates").alias("n_dropped_lines"),
        "dropped_templates",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels.

    `predicted` uses the default threshold; `rejected` uses the per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    scored = toxicity.fit_toxicity_classifier(
        docs, read_training_labels(spark, data_dir)
    ).judge(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, samples: int = 64
) -> DataFrame:
    """Compute a fingerprint of each document's word counts."""
    signatures = fingerprint_texts(read_documents(spark, data_dir), samples=samples)
    return signatures.select(
        "doc_id", signature_to_hex(F.col("signature")).alias("fingerprint")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest of rule-based matches."""
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.find_secrets(docs, secret_scan.fit_tagger(docs))
    return scanned.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), list(secret_scan.RULES))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer.load(spark, rank_file)
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id", *token_summary_columns()
    )


def temperature_mixture(
    spark: SparkSession,
    data_dir: str,
    entropy: float = MixTarget.entropy,
    max_epochs: float = MixTarget.max_epochs,
    budget: float = MixTarget.budget,
) -> DataFrame:
    """Build a sampling schedule that rebalances sources, with one row per document and epoch."""
    mixed = mix_sources(
        read_documents(spark, data_dir), MixTarget(entropy, max_epochs, budget)
    )
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = SimilarityConfig.threshold
) -> DataFrame:
    """Cluster exact and near duplicates and flag the document to keep in each cluster."""
    docs = read_documents(spark, data_dir)
    return cluster_near_duplicates(docs, SimilarityConfig(threshold)).drop("digest")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in each document, with counts and a digest of the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    scanned = find_personal_data(read_documents(spark, data_dir))
    top_score = F.array_max("personal_data.score").alias("top_score")
    return scanned.select(
        "doc_id",
        *_span_summary_columns(F.col("personal_data"), high_confidence_kinds),
        top_score,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes quality and outlier filters."""
    text_stats = quality.add_text_statistics(read_documents(spark, data_dir)).drop(
        "text"
    )
    return quality.classify_quality(text_stats).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Build a manifest of byte-balanced shards with each document's position and checksum.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would move
    every shard boundary.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return sharding.assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def centroid_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 8,
    iterations: int = 10,
    dimensions: int = 64,
    seed: int = 3,
) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, and cluster and total inertia."""
    points = centroids.quantize_embeddings(read_embeddings(spark, data_dir), dimensions)
    clustering = centroids.cluster_points(points, clusters, iterations, seed)
    centroid_csv = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    summaries = clustering.clusters.select(
        "cluster",
        "cluster_inertia",
        "inertia",
        F.sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    assignments = clustering.members.join(F.broadcast(summaries), "cluster")
    return assignments.select("vec_id", "cluster", "distance", *summaries.columns[1:])


def license_labels(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Detect each document's licenses by exact phrase matching and fuzzy notice matching.

    `score` is 1 for a phrase match, otherwise the highest containment among matched notices, or 0
    if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrases = F.col("phrases")
    notices = F.col("notices")
    max_containment = F.coalesce(F.array_max(notices["containment"]), F.lit(0.0))
    return scan_licenses(read_documents(spark, data_dir), threshold).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).cast("long").alias("first_word"),
        F.array_max(phrases["word"]).cast("long").alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(F.concat(phrases["label"], notices["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output per document and report how frequent its token links are."""
    tokenizers = TokenizerPair.load(spark, a_file, b_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    summaries = align_tokens(read_documents(spark, data_dir), tokenizers).select(
        "doc_id",
        F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        digest.alias("groups_sha256"),
        "links",
    )
    return count_links(summaries).documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
