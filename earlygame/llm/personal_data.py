"""Detect personal data (PII) using regex matching, validation and context-based scoring.

The patterns use possessive quantifiers and avoid restarting inside a run that has already failed to
match, so they run in linear time and constant stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import flag, record
from earlygame.llm.arrays import let, prefix_sums
from earlygame.llm.corpus import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Context words that raise the score for each PII type, in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = "mail email contact kontakt courriel correo"
_IP_CONTEXT_WORDS = "ip address host client login adresse dirección"
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel call mobile fax telefon handy téléphone teléfono móvil"
)
_BANK_CONTEXT_WORDS = "iban account bank transfer konto compte cuenta"
_SSN_CONTEXT_WORDS = "ssn social taxpayer"
# Context words that lower the score because they suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = "version build isbn sku serial order invoice tracking dummy"


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII type.

    hint: cheap prefilter regex; texts that do not match it are skipped.
    confirms: validator that each match must pass. Substrings of a rejected match are not retried.
    score: base confidence of a validated match, before the context adjustment.
    certain: whether to report validated matches regardless of their score.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: str
    certain: bool = False


def passes_luhn(number: Column) -> Column:
    """Check whether the digits of `number` pass the Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(
        F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), 0)), luhn_value
    )
    return F.aggregate(values, F.lit(0), lambda acc, x: (acc + x) % 10) == 0


def passes_mod_97(account: Column) -> Column:
    """Check the IBAN checksum: with the first four characters moved to the end, mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.regexp_count(match, F.lit("[0-9]")).between(
        min_digits, max_digits
    )


def _card_number_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000")


RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=F.isnotnull,
        score=0.9,
        context_words=_EMAIL_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_has_valid_octets,
        score=0.6,
        context_words=_IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="card",
        hint="[0-9][0-9 -]{15}",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=_card_number_validator(16, 19),
        score=0.8,
        context_words=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=_digit_count_validator(8, 15),
        score=0.7,
        context_words=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        confirms=passes_mod_97,
        score=0.9,
        context_words=_BANK_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="short_card",
        hint="[0-9][0-9 -]{12}",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=_card_number_validator(13, 15),
        score=0.3,
        context_words=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]-[0-9]{2}-",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_valid_ssn,
        score=0.5,
        context_words=_SSN_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]{3}",
        pattern=r"(?<![\w+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /.-])[0-9]{3}(?:[ .-]?[0-9])++(?!\w)",
        confirms=_digit_count_validator(7, 12),
        score=0.3,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `personal_data`, an array of (kind, start, end, score) ordered by recognizer, then start.

    Offsets are in code points, and `end` is exclusive. Spans of the same kind never overlap, but
    spans of different kinds may. Null or empty texts have no spans. Rows are processed independently
    without a shuffle, so duplicates are preserved and nulls in other columns have no effect.
    """
    text = text_or_empty()
    spans = F.concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    return docs.withColumn("personal_data", spans)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark's regex functions do not return offsets for all matches, so offsets are computed as prefix
    sums of the match and gap lengths.
    """

    def build_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            span = record(
                kind=F.lit(recognizer.kind),
                start=end - F.length(matches[index]),
                end=end,
                score=_score_match(recognizer, gaps[index], gaps[index + 1]),
            )
            return F.when(recognizer.confirms(matches[index]), span)

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            F.transform(prefix_sums(strides), build_span),
            lambda span: span["score"] >= threshold,
        )

    segments = record(
        matches=F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        gaps=F.split(text, recognizer.pattern),
    )
    return F.when(text.rlike(recognizer.hint), let(segments, build_spans)).otherwise(
        F.array()
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )

    def context_contains_any(words: str) -> Column:
        return flag(context.rlike(rf"(?iU)\b(?:{words.replace(' ', '|')})\b"))

    evidence = context_contains_any(recognizer.context_words) - context_contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 2)
    return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))
