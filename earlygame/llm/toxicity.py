"""Score texts for toxicity with a convolutional classifier and filter by per-language threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.llm.characters import apply_text_udf
from earlygame.llm.corpus import text_or_empty
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.llm.text_cnn import TrainingConfig
from earlygame.operators.joins import lookup_join
from earlygame.session import broadcast_with_code
from earlygame.sources.storage import create_local_table

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A broadcast `TextCnn`, and a table of thresholds by `language`."""

    model: Broadcast
    thresholds: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `score` (based only on the full text), the language's `threshold`, and `rejected`.

        A null text is scored as empty. A null language is treated as its own language, and those
        without a threshold use the default. Rows are scored independently, including duplicates.
        Long texts are not truncated; time and memory are linear in text length.
        """
        passthrough = PassthroughColumns(docs, "doc_id", "text", "lang")
        rows = passthrough.rows.withColumn("language", F.struct("lang"))
        scored = (
            lookup_join(rows, self.thresholds, "language", by="doc_id", how="left")
            .withColumn("score", _predict_toxicity(self.model))
            .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
        )
        return passthrough.restore(scored, "score", "threshold", "rejected")

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `judge` rejects, preserving the input columns."""
        passthrough = PassthroughColumns(docs, "doc_id", "text", "lang")
        return passthrough.restore(self.judge(passthrough.rows).where("NOT rejected"))


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_chars: int = 8_000_000,
    min_per_label: int = 10,
    training: TrainingConfig = TrainingConfig(),
    folds: int = 2,
) -> ToxicityClassifier:
    """Train on the documents that `labels` marks as `toxic` 0 or 1, and calibrate by language.

    The network is trained on a hash-based sample of at most `max_texts` distinct, untruncated texts
    and `max_chars` characters per label; texts over 5% of `max_chars` are excluded. Thresholds are
    calibrated on all labelled documents, and a language needs `min_per_label` examples of each
    label to get its own. A network is overconfident on its training data, so calibration uses
    out-of-fold scores for the sampled texts, from `folds` additional networks.

    Null labels and null ids are ignored, and an id with conflicting labels counts as toxic.
    Unless both labels are present, all texts get the same score: 0.5 if there are no labels at all.
    """
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = stage_to_disk(
        grouped_labels.agg(
            F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
        )
    )
    rows = PassthroughColumns(docs, "doc_id", "text", "lang").rows
    texts = rows.select(
        "doc_id", "lang", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    labelled = stage_to_disk(lookup_join(texts, doc_labels, "doc_id", by="text"))
    sample = _sample_training_data(labelled, max_texts, max_chars).to_pydict()
    network, oof_scores = training.cross_fit(sample["text"], sample["toxic"], folds)
    model = broadcast_with_code(docs.sparkSession, network)
    oof_scores_df = create_local_table(
        docs.sparkSession,
        zip(sample["draw"], oof_scores.tolist()),
        "draw BIGINT, unseen DOUBLE",
    )
    scored = (
        labelled.withColumn("draw", _draw())
        .join(F.broadcast(oof_scores_df), "draw", "left")
        .select(
            "lang",
            "toxic",
            F.coalesce("unseen", _predict_toxicity(model)).alias("score"),
        )
    )
    return ToxicityClassifier(
        model, stage_to_disk(calibrate_thresholds(scored, min_per_label))
    )


def calibrate_thresholds(scored: DataFrame, min_per_label: int) -> DataFrame:
    """Return the threshold with the best F1 per `language`; ties go to the closest to the default.

    Scores are first aggregated into bins of 0.01, so the search covers only 100 bins per language.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    grouped = scored.groupBy(
        F.struct("lang").alias("language"), score_bin.alias("step")
    )
    counts = stage_to_disk(
        grouped.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(_THRESHOLD_STEPS - 1)))
    zero_counts = (
        counts.select("language").distinct().select("*", all_bins, F.lit(0), F.lit(0))
    )
    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy(F.desc("step"))
    total_toxic = F.sum("toxic").over(language_window)
    total_texts = F.sum("texts").over(language_window)
    true_positives = F.sum("toxic").over(cumulative_window)
    predicted_positives = F.sum("texts").over(cumulative_window)
    threshold = F.col("step") / _THRESHOLD_STEPS
    ranking_key = F.struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "step")
    return (
        counts.union(zero_counts)
        .select(
            "language",
            "step",
            F.least(total_toxic, total_texts - total_toxic).alias("rarer"),
            F.try_divide(2 * true_positives, predicted_positives + total_toxic).alias(
                "f1"
            ),
        )
        .where((F.col("rarer") >= min_per_label) & (F.col("step") > 0))
        .groupBy("language")
        .agg(F.max_by(threshold, ranking_key).alias("threshold"))
    )


def _predict_toxicity(model: Broadcast) -> Column:
    return apply_text_udf(lambda texts: pa.array(model.value.scores(texts)), "double")


def _draw() -> Column:
    return F.xxhash64("text", "toxic")


def _sample_training_data(
    labelled: DataFrame, max_texts: int, max_chars: int
) -> pa.Table:
    """Sample each label using only hashes and lengths, so only the sampled texts are collected."""
    examples = labelled.select(_draw().alias("draw"), "toxic", "text")
    lengths = examples.select("draw", "toxic", F.length("text").alias("chars"))
    lengths = stage_to_disk(lengths.where(F.col("chars") <= max_chars // 20).distinct())
    sampled_hashes = []
    for label in (0, 1):
        candidates = (
            lengths.where(F.col("toxic") == label).orderBy("draw").take(max_texts)
        )
        cumulative_chars = np.cumsum([row.chars for row in candidates])
        sampled_hashes += [
            [row.draw]
            for row, total in zip(candidates, cumulative_chars)
            if total <= max_chars
        ]
    hashes_df = F.broadcast(
        create_local_table(labelled.sparkSession, sampled_hashes, "draw BIGINT")
    )
    return (
        examples.join(hashes_df, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
