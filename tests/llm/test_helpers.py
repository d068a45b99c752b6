"""Tests for array expressions and word hashing."""

from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from earlygame.llm.arrays import count_not_above, prefix_sums
from earlygame.llm.characters import CharacterBuffer


@pytest.mark.parametrize(
    "boundaries", [[], [3], [-(2**63), -4, 0, 0, 7, 8, 11, 2**63 - 1]]
)
def test_binary_search(spark, boundaries):
    actual = (
        spark.range(-6, 14).select(count_not_above(boundaries, F.col("id"))).collect()
    )
    assert [row[0] for row in actual] == [
        bisect_right(boundaries, n) for n in range(-6, 14)
    ]


def test_prefix_sums_for_varying_array_lengths(spark):
    values = F.expr("slice(sequence(1, 40), 1, int(id))")
    actual = spark.range(35).select(prefix_sums(values)).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(range(1, n + 1))) for n in range(35)
    ]


def test_word_and_token_spans_and_position_independent_hashes():
    texts = ["Añb, x😀y", "", "İ zz AÑB,"]
    buffer = CharacterBuffer(texts)
    joined = "\n".join(texts)
    assert [joined[start:end] for start, end in zip(*buffer.words())] == joined.split()
    assert [
        joined[start:end] for start, end in zip(*buffer.tokens())
    ] == "Añb , x 😀 y İ zz AÑB ,".split()
    hashes = buffer.hashes(*buffer.words())
    assert hashes[0] == hashes[-1] and len(set(hashes)) == 4
