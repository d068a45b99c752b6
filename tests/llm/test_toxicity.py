"""Tests for the toxicity classifier on held-out texts. Toxic terms are synthetic nonsense words."""

import copy
import random

import numpy as np
import pytest

from earlygame.llm import text_cnn
from earlygame.llm.text_cnn import TrainingConfig, Words
from earlygame.llm.toxicity import calibrate_thresholds, fit_toxicity_classifier
from tests.llm import made_up_corpus as corpus


def text_with_insults(num_insults: int, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = corpus.prose(num_words, seed).split()
    for _ in range(num_insults):
        insult = rng.choice(("grok", "snarf")) + rng.choice(corpus.SYLLABLES)
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


LABELS = [int(doc_id % 5 == 0) for doc_id in range(600)]
TEXTS = [text_with_insults(4 * label, doc_id) for doc_id, label in enumerate(LABELS)]


@pytest.fixture(scope="module")
def screen(spark):
    """Classifier trained on the first 400 texts, with some label noise and edge-case label rows."""
    label_rows = [
        (doc_id, LABELS[doc_id] ^ (doc_id % 83 == 1)) for doc_id in range(400)
    ]
    label_rows += [(0, 0), (None, 1), (9000, 0), (9001, None), (9005, 0), (77_777, 1)]
    docs_df = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.make_rows(TEXTS) + corpus.edge_case_rows())
    )
    return fit_toxicity_classifier(
        docs_df,
        spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT"),
        max_texts=200,
    )


def test_classifies_held_out_texts_correctly(spark, screen):
    held_out_df = corpus.documents(spark, corpus.make_rows(TEXTS)[400:])
    accepted_ids = {row.doc_id for row in screen.drop_rejected(held_out_df).collect()}
    assert accepted_ids == {doc_id for doc_id in range(400, 600) if not LABELS[doc_id]}


def test_score_depends_only_on_full_text(spark, screen):
    toxic_suffix_rows = corpus.make_rows(
        [f"{corpus.prose(60_000, 'long')} {text_with_insults(8, 1)}"]
    )
    rows = (
        toxic_suffix_rows
        + corpus.edge_case_rows()
        + [(None, TEXTS[5], "xx", None, 0), (5, TEXTS[5], "en", "a", 0)]
    )
    scored_rows = screen.judge(
        corpus.with_colliding_columns(corpus.documents(spark, rows), "score")
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= scores[row.text] == row.score <= 1 for row in scored_rows
    )
    assert scores[None] == scores[""] < 0.7 <= scores[toxic_suffix_rows[0][1]]
    corpus.assert_colliding_columns_unchanged(scored_rows)


def test_scores_match_reference_forward_pass(screen):
    model = screen.model.value
    for text in [*TEXTS[:6], "", "one"]:
        words = Words.of([text])
        bucket_embeddings = (
            model.embeddings[model.rows[words.buckets[word]]] for word in words.texts[0]
        )
        vectors, logit = [
            embeddings.sum(axis=0) for embeddings in bucket_embeddings
        ], model.output_bias.item()
        for filter_idx, width in enumerate(
            np.repeat(text_cnn.WIDTHS, text_cnn.FILTERS_PER_WIDTH)
        ):
            conv_outputs = [
                sum(
                    vectors[start + offset] @ model.filters[offset, :, filter_idx]
                    for offset in range(width)
                )
                for start in range(len(vectors) - max(text_cnn.WIDTHS) + 1)
            ]
            activations = sorted(
                max(x + model.filter_bias[filter_idx], 0) for x in conv_outputs
            )[::-1]
            logit += np.dot(activations[: text_cnn.MAXIMA], model.output[:, filter_idx])
        assert model.scores([text])[0] == pytest.approx(
            1 / (1 + np.exp(-logit)), abs=1e-5
        )


def test_chunked_pooling_matches_unchunked(screen, monkeypatch):
    unchunked_scores = screen.model.value.scores(TEXTS[:20])
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert screen.model.value.scores(TEXTS[:20]) == pytest.approx(
        unchunked_scores, abs=1e-5
    )


@pytest.mark.parametrize(
    "name", ["embeddings", "filters", "filter_bias", "output", "output_bias"]
)
def test_gradient_step_reduces_loss_by_first_order_estimate(name):
    config = TrainingConfig(steps=0, decay=0, label_noise=0)
    labels = np.array(LABELS[:20])
    model = config.fit(TEXTS[:20], labels)
    words = Words.of(TEXTS[:20])
    batch = [model.rows[words.buckets][text] for text in words.texts]

    def log_loss(network) -> float:
        return -np.log(np.abs(1 - labels - network.scores(TEXTS[:20]))).mean()

    updated = copy.deepcopy(model)
    partially_updated = copy.deepcopy(model)
    learning_rate = 1e-3
    config.descend(updated, batch, labels, learning_rate)
    setattr(partially_updated, name, getattr(updated, name))
    expected_decrease = (
        (getattr(updated, name) - getattr(model, name)) ** 2
    ).sum() / learning_rate
    assert log_loss(model) - log_loss(partially_updated) == pytest.approx(
        expected_decrease, rel=0.1
    )


def test_cross_fit_returns_out_of_fold_scores():
    config = TrainingConfig(steps=10)
    texts = TEXTS[:40]
    labels = [0] * 20 + [1] * 20
    model, out_of_fold_scores = config.cross_fit(texts, labels, 2)
    assert model.scores(texts) == pytest.approx(config.fit(texts, labels).scores(texts))
    for fold in (0, 1):
        fold_model = config.fit(texts[1 - fold :: 2], labels[1 - fold :: 2])
        assert out_of_fold_scores[fold::2] == pytest.approx(
            fold_model.scores(texts[fold::2])
        )


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    scores = {"en": (0.1, 1.0), "de": (0.105, 0.405), None: (0.855, 0.955)}
    rows = [
        (lang, label, pair[label]) for lang, pair in scores.items() for label in (0, 1)
    ] * 3
    scored_df = spark.createDataFrame(
        [*rows, ("fr", 1, 0.2)], "lang STRING, toxic INT, score DOUBLE"
    )
    thresholds = {
        row.language.lang: row.threshold
        for row in calibrate_thresholds(scored_df, 3).collect()
    }
    assert thresholds == {"en": 0.7, "de": 0.4, None: 0.86}


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_rejects_nothing_without_labels(spark, texts):
    docs_df = corpus.documents(spark, corpus.make_rows(texts))
    scored_df = fit_toxicity_classifier(
        docs_df, spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    ).judge(docs_df)
    assert scored_df.select("score", "rejected").collect() == [(0.5, False)] * len(
        texts
    )
