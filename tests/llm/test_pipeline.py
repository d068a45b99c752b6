"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from earlygame.llm.corpus import LABELS_SCHEMA
from earlygame.llm.shuffles import stage_to_disk
from tests.llm import made_up_corpus as corpus
from tests.llm.test_byte_pairs import reference_token_ids
from tests.llm.test_toxicity import text_with_insults

TOXIC_IDS = set(range(0, 300, 5))
DUPLICATE_CLUSTER_IDS = range(1000, 1006)
DUPLICATE_PAIR_IDS = range(2000, 2002)


def make_near_duplicate(seed: str, variant: int) -> str:
    """Build a six-line text with a word replaced in two lines and a word inserted in another."""
    lines = [
        corpus.prose(40 + 10 * line, f"{seed} {line}").split() for line in range(6)
    ]
    lines[variant % 6][9] = lines[(variant + 2) % 6][20] = corpus.prose(1, variant)
    lines[(variant + 3) % 6].insert(30, "ok")
    return "\n".join(map(" ".join, lines))


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    corpus.documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    texts = [
        f"{text_with_insults(4 * (n in TOXIC_IDS), n)}\nPage {n} of our site"
        for n in range(300)
    ]
    rows = corpus.make_rows(texts[:270]) + corpus.make_rows(
        texts[270:], source="rare", first_id=270
    )
    for seed, doc_ids in (
        ("family", DUPLICATE_CLUSTER_IDS),
        ("pair", DUPLICATE_PAIR_IDS),
    ):
        rows += corpus.make_rows(
            [make_near_duplicate(seed, n) for n in doc_ids], first_id=doc_ids[0]
        )
    labels = [(doc_id, 1, int(doc_id in TOXIC_IDS)) for doc_id in range(250)]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], labels)
    docs = corpus.documents(spark, rows + corpus.edge_case_rows())
    docs = corpus.with_colliding_columns(docs, "score", "n_lines", "epoch")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_to_disk(stage(spark, docs, corpus_dir))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_removes_only_toxic_documents(results):
    retained_ids = {row.doc_id for row in results["toxicity"]}
    assert (
        set(range(300)) - retained_ids == TOXIC_IDS
        and {None, 9000, 9001, *DUPLICATE_CLUSTER_IDS} <= retained_ids
    )


def test_removes_boilerplate_from_all_but_one_document(results):
    assert len(results["line_dedup"]) == len(results["toxicity"])
    assert sum("our site" in (row.text or "") for row in results["line_dedup"]) == 1
    assert all(
        row.n_chars == len(row.text) for row in results["line_dedup"] if row.text
    )


def test_keeps_one_intact_document_per_duplicate_cluster(results):
    retained = sorted(
        row[:2]
        for row in results["near_dedup"]
        if row.doc_id in (*DUPLICATE_CLUSTER_IDS, *DUPLICATE_PAIR_IDS)
    )
    assert retained == [
        (1000, make_near_duplicate("family", 1000)),
        (2000, make_near_duplicate("pair", 2000)),
    ]
    assert {row.doc_id for row in results["near_dedup"]} >= set(range(300)) - TOXIC_IDS


def test_upsamples_small_source_and_tokenizes_every_sampled_row(results):
    before, after = (
        Counter(row.source for row in results[s]) for s in ("near_dedup", "mixing")
    )
    assert before["rare"] < after["rare"] <= 4 * before["rare"]
    texts = [(row.doc_id, row.text or "") for row in results["mixing"]]
    expected = [
        (n, hashlib.sha256(t.encode()).hexdigest(), *reference_token_ids(t))
        for n, t in texts
    ]
    actual = [
        (row.doc_id, row.decoded_sha256, *row.token_ids) for row in results["tokenize"]
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(results, name):
    corpus.assert_colliding_columns_unchanged(results[name])
    assert {row[-3:] for row in results[name]} == {("score", "n_lines", "epoch")}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
