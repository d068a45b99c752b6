"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.llm.corpus import DOCUMENTS_SCHEMA

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi lö ñu".split()
# Intermediate column names used by the operators, plus names that need escaping.
COLLIDING_COLUMNS = (
    "digest salt key cell number line tokens form words lines scope x0 points language origin draw "
    "blocks budget root bucket both term version carried_0 doomed a.b"
).split()


def prose(num_words: int, seed) -> str:
    """Generate text from random words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_rows(texts, lang="en", source="web", first_id=0) -> list[tuple]:
    return [
        (first_id + i, text, lang, source, len(text or ""))
        for i, text in enumerate(texts)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9005, prose(70, "twice"), "en", "web", 0)
    return [
        (9000, None, "en", "web", None),
        (9001, "", "en", "web", 0),
        (9002, " \t\r\n\n ", "en", None, 6),
        (9003, "İstanbul 😀 naïve ß x\n\nend\x0b", None, "web", 0),
        (9004, prose(60_000, "long"), "de", "books", 0),
        duplicate_row,
        duplicate_row,
        (9005, prose(70, "same id"), "en", "web", 0),
        (None, prose(70, "no id"), None, None, None),
    ]


def documents(spark, rows, num_partitions=3) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def with_colliding_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with intermediate and output columns, each set to its own name."""
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)),
    )


def assert_colliding_columns_unchanged(rows) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert len(set(rows[0].__fields__)) == len(rows[0])
