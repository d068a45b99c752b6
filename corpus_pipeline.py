"""Five-stage pipeline from raw documents to the token ids of a training mixture.

Each stage takes a session, the previous stage's output and the corpus directory, and its result is
materialized. All but the last stage preserve their input columns. Handling of null, empty and
duplicate rows is documented by the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.llm.byte_pairs import BytePairTokenizer, token_summary_columns
from earlygame.llm.corpus import read_documents, read_training_labels
from earlygame.llm.line_templates import drop_template_lines
from earlygame.llm.mixing import mix_sources
from earlygame.llm.near_duplicates import drop_near_duplicates
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.llm.toxicity import fit_toxicity_classifier


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return fit_toxicity_classifier(
        docs, read_training_labels(spark, sf_dir)
    ).drop_rejected(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. No rows are dropped; null text stays null.

    Each template is retained in one document and its near-duplicates. Otherwise a near-duplicate
    group would lose its shared content before the next stage could detect it and pick a row to keep.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    cleaned = drop_template_lines(passthrough.rows, keep_one=True)
    return passthrough.restore(
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near-duplicates; texts with no words form one group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; repeated documents keep their id."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return passthrough.restore(mix_sources(passthrough.rows))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (empty for null text), with digests of the ids and decoded bytes."""
    tokenized = BytePairTokenizer.load(spark).round_trip(docs)
    return tokenized.select(
        "doc_id", "lang", "source", "token_ids", *token_summary_columns()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_disk(stage(spark, docs, sf_dir))
    return docs
