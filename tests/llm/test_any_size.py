"""Test that results are unchanged when lookup tables are too large to broadcast."""

import pandas as pd
import pytest

from earlygame.llm.mixing import mix_sources
from earlygame.llm.near_duplicates import cluster_near_duplicates
from earlygame.llm.quality import classify_quality, add_text_statistics
from earlygame.llm.text_cnn import TrainingConfig
from earlygame.llm.toxicity import fit_toxicity_classifier
from earlygame.operators import joins
from earlygame.sources.storage import scratch_table
from tests.llm import made_up_corpus as corpus


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """A corpus with most rows in one source and a third in one cluster of exact and near duplicates."""
    original = corpus.prose(120, "family")
    duplicates = [original] * 30 + [
        f"{original} {corpus.prose(3, seed)}" for seed in range(30)
    ]
    rows = corpus.make_rows(
        duplicates + [corpus.prose(80, seed) for seed in range(100)]
    )
    rows += corpus.make_rows(
        [corpus.prose(90, -seed) for seed in range(1, 12)], "de", "news", 500
    )
    return scratch_table(
        corpus.with_colliding_columns(
            corpus.documents(spark, rows + corpus.edge_case_rows())
        )
    )


def toxicity(docs):
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    classifier = fit_toxicity_classifier(
        docs, labels_df, max_chars=100_000, training=TrainingConfig(steps=10)
    )
    return classifier.judge(docs).select(
        "doc_id", "n_chars", "rejected", "threshold", "score"
    )


def mixture(docs):
    return mix_sources(docs).select("doc_id", "epoch", "block", "position", "weight")


def near_duplicates(docs):
    return cluster_near_duplicates(docs).drop("digest")


def quality(docs):
    return classify_quality(add_text_statistics(docs)).select(
        "doc_id", "word_chars", "kept", "distance"
    )


def in_order(df) -> pd.DataFrame:
    return df.toPandas().sort_values(df.columns, ignore_index=True)


@pytest.mark.parametrize("operator", [toxicity, mixture, near_duplicates, quality])
def test_results_are_independent_of_join_strategy_and_partitioning(
    skewed_docs, spark_settings, monkeypatch, operator
):
    broadcast_result = in_order(operator(skewed_docs))
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", -1)
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert len(broadcast_result) > 100
    pd.testing.assert_frame_equal(
        in_order(operator(skewed_docs.coalesce(1))), broadcast_result
    )
