"""Test template line removal against a reference parser that compares all line pairs in a leaf."""

import random
import re
from collections import Counter, defaultdict

import pytest

from earlygame.llm.line_templates import drop_template_lines
from tests.llm import made_up_corpus as corpus


def reference_drop_templates(texts: set[str]) -> dict[str, str]:
    def tokenize(line):
        words = re.findall(r"[^ \t-\r]+", line)
        masked = ["<*>" if re.search("[0-9]", word) else word for word in words]
        return tuple(masked if any(map(str.isalpha, "".join(masked))) else words)

    leaves = defaultdict(lambda: defaultdict(set))
    for text in texts:
        for tokens in filter(None, map(tokenize, text.split("\n"))):
            leaves[len(tokens), tokens[:2]][tokens].add(text)

    def should_keep(line):
        tokens, matching_texts = tokenize(line), set()
        for candidate, candidate_texts in leaves[len(tokens), tokens[:2]].items():
            if 10 * sum(
                left == right for left, right in zip(tokens, candidate)
            ) >= 7 * len(tokens):
                matching_texts |= candidate_texts
        return len(matching_texts) < (2 if len(tokens) > 50 else 3)

    return {text: "\n".join(filter(should_keep, text.split("\n"))) for text in texts}


def run_drop_templates(spark, texts, **options) -> list:
    docs = corpus.documents(spark, corpus.make_rows(texts))
    return sorted(drop_template_lines(docs, **options).collect())


def test_random_and_edge_case_rows_match_reference(spark):
    rng = random.Random(4)
    base_lines = [
        corpus.prose(length, length).split()
        for length in (1, 2, 3, 4, 6, 9, 18, 19, 40, 90)
    ]

    def make_line():
        replacements = ["a", "b", "7", "x9", corpus.prose(1, rng.random())]
        return " ".join(
            rng.choice(replacements) if rng.random() < 0.15 else w
            for w in rng.choice(base_lines)
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 5))) for _ in range(120)
    ]
    rows = corpus.make_rows(texts) + corpus.edge_case_rows()
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows), "n_lines")
    actual = drop_template_lines(docs).collect()
    expected = reference_drop_templates({row[1] for row in rows} - {None})
    assert Counter(row[:2] for row in actual) == Counter(
        (r[0], expected.get(r[1])) for r in rows
    )
    assert 30 < sum(text != expected[text] for text in texts) < 120
    corpus.assert_colliding_columns_unchanged(actual)


def test_masks_names_and_numbers_and_counts_exact_duplicates_once(spark):
    bodies = [corpus.prose(12, seed) for seed in range(3)]
    posts = [
        f"Posted by {name} on the forum at {hour}:15\n{body}\n\n{hour} 22"
        for name, hour, body in zip(("Ann", "Bo", "Cy"), (9, 10, 11), bodies)
    ]
    duplicates = ["said once\nsaid once\nsaid once"] * 5
    actual = run_drop_templates(spark, posts + duplicates)
    assert [row.text for row in actual] == [
        f"{t}\n\n{9 + n} 22" for n, t in enumerate(bodies)
    ] + duplicates
    assert actual[0].dropped_templates == ["Posted by <*> on the forum at <*>"]
    assert [row.n_lines for row in actual] == [4] * 3 + [3] * 5


def test_detects_template_despite_unrelated_lines_in_leaf(spark):
    bylines = [
        f"Written by {name} on the forum about cats and dogs"
        for name in ("Ann", "Bo", "Cy")
    ]
    unrelated = [f"Written by Ann {corpus.prose(7, seed)}" for seed in range(5)]
    actual = run_drop_templates(spark, bylines + unrelated)
    assert [row.text for row in actual] == [""] * 3 + unrelated
    assert actual[0].dropped_templates == [
        "Written by <*> on the forum about cats and dogs"
    ]


@pytest.mark.parametrize(("fields", "words"), [(8, "abcdef"), (14, "abc")])
def test_large_leaf_with_borderline_similarity_matches_reference(spark, fields, words):
    rng = random.Random(fields)
    texts = ["same start " + " ".join(rng.choices(words, k=fields)) for _ in range(400)]
    expected = reference_drop_templates(set(texts))
    assert [row.text for row in run_drop_templates(spark, texts)] == [
        expected[text] for text in texts
    ]
    assert 80 < sum(map(bool, expected.values())) < 320


def make_line_variant(length: int, positions, replacement: str) -> str:
    base_words = corpus.prose(length, "stock").split()
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(base_words)
    )


def test_long_lines_are_compared_token_by_token(spark):
    similar_cases = {
        40: range(3, 40, 6),
        200: range(5, 200, 33),
        5000: range(4, 5000, 4),
    }
    # Threshold cases: exactly 70% of tokens are constant in the first, just under 70% in the second.
    cases = similar_cases | {100: range(10, 100, 3), 101: range(10, 101, 3)}
    texts = [
        "\n".join(
            make_line_variant(length, positions, name)
            for length, positions in cases.items()
        )
        for name in ("Ann", "Bo", "Cy", "Cy")
    ]
    actual = run_drop_templates(spark, texts)
    expected = reference_drop_templates(set(texts))
    assert [row.text for row in actual] == [expected[text] for text in texts]
    assert [row.text for row in actual] == [text.split("\n")[-1] for text in texts]
    templates = [
        make_line_variant(length, positions, "<*>")
        for length, positions in cases.items()
    ]
    assert all(row.dropped_templates == templates[:-1] for row in actual)


@pytest.mark.parametrize("keep_one", [False, True])
def test_drops_long_line_shared_by_two_distinct_texts(spark, keep_one):
    long_line = corpus.prose(51, "passage")
    short_line = corpus.prose(50, "shorter")
    bodies = {
        name: f"{corpus.prose(300, name)}\n{short_line}" for name in ("Ann", "Bo")
    }
    pair = [
        f"{long_line}\n{text}\n{make_line_variant(86, [9, 40], name)}"
        for name, text in bodies.items()
    ]
    duplicates = [corpus.prose(80, "copied")] * 2
    actual = [
        row.text
        for row in run_drop_templates(spark, pair + duplicates, keep_one=keep_one)
    ]
    keep_one_outcomes = [[pair[0], bodies["Bo"]], [bodies["Ann"], pair[1]]]
    assert actual[:2] in (keep_one_outcomes if keep_one else [list(bodies.values())])
    assert actual[2:] == duplicates


@pytest.mark.parametrize("keep_one", [False, True])
def test_drops_line_shared_by_all_documents(spark, keep_one):
    texts = [f"All rights reserved.\n{corpus.prose(9, seed)}" for seed in range(600)]
    actual = run_drop_templates(
        spark, [*texts, "All rights reserved."], keep_one=keep_one
    )
    assert len(actual) == 601
    assert sum("rights" in row.text for row in actual) == keep_one


def test_empty_input(spark):
    assert run_drop_templates(spark, []) == []


def test_near_duplicates_drop_same_templates_when_less_similar_document_keeps_their_lines(
    spark,
):
    def make_variant(cluster: int, *changed_lines: int) -> str:
        seeds = (f"{cluster} {line} {line in changed_lines}" for line in range(20))
        return "\n".join(corpus.prose(30, seed) for seed in seeds)

    texts = [
        make_variant(cluster, *edits)
        for cluster in range(12)
        for edits in ((), (0, 1), (16, 17, 18, 19))
    ]
    actual = run_drop_templates(spark, texts, keep_one=True)
    originals, near_duplicates = (
        [row.dropped_templates for row in actual[offset::3]] for offset in (0, 1)
    )
    assert originals == near_duplicates
