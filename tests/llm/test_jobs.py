"""Test job output digests, accuracy and query plans on the sample corpus."""

import hashlib
import re
import zlib

import pandas as pd
import pytest

from earlygame.__main__ import main
from earlygame.llm import jobs
from tests.llm.test_byte_pairs import reference_token_ids
from tests.llm.test_line_templates import reference_drop_templates
from tests.llm.test_personal_data import REFERENCE_RULES, reference_spans
from tests.llm.test_quality import reference_statistics


@pytest.fixture(scope="module")
def texts(sample_logs) -> dict[int, str]:
    docs = pd.read_parquet(f"{sample_logs}/documents.parquet")
    return dict(zip(docs.doc_id, docs.text))


@pytest.fixture(scope="module")
def labels(sample_logs) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_logs}/labels.parquet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def span_report(spans: list[tuple], kinds) -> tuple:
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def collect_without_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    return df.collect()


def test_template_line_dedup(spark, sample_logs, texts):
    actual = collect_without_python_udfs(jobs.template_line_dedup(spark, sample_logs))
    cleaned = reference_drop_templates(set(texts.values()))
    assert {row.doc_id: row.text for row in actual} == {
        n: cleaned[t] for n, t in texts.items()
    }


def test_personal_data_spans(spark, sample_logs, texts):
    actual = {
        r[0]: r[1:6]
        for r in collect_without_python_udfs(
            jobs.personal_data_spans(spark, sample_logs)
        )
    }
    assert actual == {
        n: span_report(reference_spans(text), REFERENCE_RULES)
        for n, text in texts.items()
    }


def test_token_round_trip(spark, sample_logs, texts):
    actual = {
        row[0]: row[1:] for row in jobs.token_round_trip(spark, sample_logs).collect()
    }
    for doc_id, text in texts.items():
        ids = reference_token_ids(text)
        assert actual[doc_id] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


def test_quality_verdicts_match_unseen_labels(spark, sample_logs, texts, labels):
    actual = collect_without_python_udfs(jobs.quality_verdicts(spark, sample_logs))
    assert {row[0]: row[1:7] for row in actual} == {
        n: reference_statistics(t) for n, t in texts.items()
    }
    labeled = pd.DataFrame(
        [row.asDict() for row in actual if not row.base_failed]
    ).merge(labels)
    assert labeled.kept[labeled.quality == 1].mean() > 0.99
    assert labeled.kept[labeled.quality == 0].mean() < 0.05


def test_toxicity_of_held_out_documents(spark, sample_logs, texts, labels):
    actual = jobs.toxicity_scores(spark, sample_logs).toPandas()
    held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in texts}
    assert dict(zip(actual.doc_id, actual.held_out)) == held_out
    assert (actual.predicted == (actual.score >= 0.7)).all()
    test_set = actual[actual.held_out].merge(labels)
    for flagged in (test_set.predicted, test_set.rejected):
        assert (
            flagged[test_set.toxic == 1].mean() > 0.8
            and flagged[test_set.toxic == 0].mean() < 0.03
        )


def test_balanced_shards(spark, sample_logs, texts):
    actual = collect_without_python_udfs(jobs.balanced_shards(spark, sample_logs))
    expected = {
        n: (len(t.encode()) + 16, zlib.crc32(t.encode())) for n, t in texts.items()
    }
    assert {row[0]: row[1:3] for row in actual} == expected
    assert {row.shard for row in actual} == set(range(40))


def test_document_fingerprints_cli(spark, sample_logs, texts, tmp_path):
    main(
        [
            "document_fingerprints",
            sample_logs,
            "samples=8",
            "--result",
            f"{tmp_path}/r",
        ],
        [jobs],
    )
    fingerprints = dict(spark.read.parquet(f"{tmp_path}/r").collect())
    assert len({(text, fingerprints[n]) for n, text in texts.items()}) == len(
        set(texts.values())
    )
