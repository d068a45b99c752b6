"""Test PII detection against reference regexes. All addresses and numbers here are synthetic."""

import random
import re

from earlygame.llm.personal_data import find_personal_data
from tests.llm import made_up_corpus as corpus


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(spark, texts) -> list[list[tuple]]:
    rows = sorted(
        find_personal_data(corpus.documents(spark, corpus.make_rows(texts))).collect()
    )
    return [
        [(s.kind, row.text[s.start : s.end], s.score) for s in row[-1]] for row in rows
    ]


def test_random_and_edge_case_texts_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        *"..--  @+()a7😀é\n_",
        "256",
        "0012",
        "10.2",
        "x@y.z",
        "4111 1111 1111 1111",
        "+44 20",
    ]
    texts = [
        "".join(rng.choices(fragments + ["1.2.3.4", "5550123"], k=40))
        for _ in range(600)
    ]
    docs = corpus.documents(spark, corpus.make_rows(texts) + corpus.edge_case_rows())
    actual = find_personal_data(
        corpus.with_colliding_columns(docs, "personal_data")
    ).collect()
    for row in actual:
        spans = [span[:3] for span in row.personal_data if span.kind in REFERENCE_RULES]
        assert spans == reference_spans(row.text or "")
    assert {span.kind for row in actual for span in row.personal_data} >= set(
        REFERENCE_RULES
    )
    assert len(actual) == docs.count()
    corpus.assert_colliding_columns_unchanged(actual)


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "Konto DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "Konto DE89370400440532013001": [],
        "my Amex is 3782 822463 10005": [("short_card", "3782 822463 10005", 0.65)],
        "my Amex is 3782 822463 10006": [],
        "it weighs 378222246310005 or 378282246310005": [],
        "Téléphone: (555) 010-0123": [("local_phone", "(555) 010-0123", 0.65)],
        "pages 555 010-0123": [],
        "call +1 (555) 010-0123": [("phone", "+1 (555) 010-0123", 1.0)],
        "filed as 123-45-6789": [("ssn", "123-45-6789", 0.5)],
        "order 123-45-6789": [],
        "ssn 000-45-6789": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
    }
    assert dict(zip(cases, detect_pii(spark, cases))) == cases


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 200_000,
        "a" * 400_000 + "@",
        "x@" + "b." * 100_000,
        "é a@b.cd" * 30_000,
    ]
    assert [len(spans) for spans in detect_pii(spark, texts)] == [0, 0, 1, 30_000]


def test_empty_input(spark):
    assert detect_pii(spark, []) == []
