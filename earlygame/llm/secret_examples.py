"""Generate labeled synthetic files for training the secret tagger.

Real credentials must not be collected, so every secret here is randomly generated. Secrets are
embedded in config, code and prose alongside similar-looking non-secret values (hard negatives).
"""

import random
import string
import uuid
from collections.abc import Sequence

TaggedExample = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = "0123456789abcdef"
# Common provider-specific token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "SG.",
)
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apiKey access_key auth credential "
    "client_secret private_key session_key DB_PASS SECRET_KEY AUTH_TOKEN Passwort contraseña"
).split()
_NON_SECRET_NAMES = (
    "host port user name version id request_id email url path timeout commit checksum date phone "
    "region mode LOG_LEVEL className build card"
).split()
_PLACEHOLDERS = "null None true <hidden> ${VALUE} ******** os.environ required".split()
# Vocabulary for generating code identifiers.
_IDENTIFIER_WORDS = (
    "get set read write parse build load make to from is has user file data item list map node "
    "value index count size type buffer stream config client server handler factory error result "
    "model table query event time format check encoded default max min int float byte text row"
).split()
_ACRONYMS = "HTTP JSON XML URL SQL ID IO UTF SHA API CSV UI DB".split()
_IDENTIFIER_NUMBERS = "1 2 3 4 8 16 32 64 128 256 2020".split()
# Code and comment lines without secrets; each {} is filled with an identifier.
_STATEMENT_TEMPLATES = (
    "class {}({}):",
    "def {}(self, {}: {}) -> {}:",
    "from {}.{} import {}, {}",
    "{} = {}.{}({}, {}={})",
    "return {}({})",
    "if {} is not None and {} == {}.{}:",
    "public static {} {}({} {}) throws {}",
    "const {} = new {}();",
    '"{}",',
    '{}["{}"] = "{}"',
    ">>> {}.{}({})",
    "# Use the {} of this {} with `{}`, see {}.",
    "{} : {}, optional",
)
# Line templates per file type, with placeholders for a name ({n}) and its value ({v}).
_CONFIG_TEMPLATES = (
    "{n}={v}",
    "{n} = {v}",
    "{n}: {v}",
    "export {n}={v}",
    '  "{n}": "{v}",',
    "{n} {v}",
)
_CODE_TEMPLATES = (
    '{n} = "{v}"',
    "{n} = '{v}';",
    'connect({n}="{v}")',
    "run --{n} {v}",
    "<{n}>{v}</{n}>",
)
_PROSE_TEMPLATES = (
    "the {n} is {v}",
    "my {n} is {v}.",
    "{n}={v}",
    '{n} = "{v}"',
    "{n}: {v},",
    "use {n} {v}",
)
_ALWAYS_SECRET_TEMPLATES = (
    "Authorization: Bearer {v}",
    "postgres://admin:{v}@db.example.com/main",
)


class ExampleGenerator:
    """Generates labeled files, deterministically for a given seed and background texts."""

    def __init__(self, background_texts: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._prose = [
            words for text in background_texts if (words := text.split())
        ] or [["and", "so"]]

    def file(self) -> TaggedExample:
        """Generate a short file of a random type and return its text and secret spans."""
        templates = self._random.choice(
            (_CONFIG_TEMPLATES, _CODE_TEMPLATES, _PROSE_TEMPLATES, _PROSE_TEMPLATES)
        )
        lines = [self._line(templates) for _ in range(self._random.randint(1, 6))]
        if templates is _CODE_TEMPLATES or self._random.random() < 0.2:
            lines += [
                (self._statement(), []) for _ in range(self._random.randint(2, 12))
            ]
            self._random.shuffle(lines)
        if self._random.random() < 0.03:
            lines += self._key_block()
        text, spans = "", []
        for line, line_spans in lines:
            spans += [(len(text) + start, len(text) + end) for start, end in line_spans]
            text += line + "\n"
        return text, spans

    def _line(self, templates: Sequence[str]) -> TaggedExample:
        choice = self._random.choice
        random_value = self._random.random()
        is_secret = random_value < 0.35
        if random_value < 0.25:
            template = choice(templates)
            name = choice(_SECRET_NAMES)
            value = self._secret()
        elif random_value < 0.28:
            template = choice(_ALWAYS_SECRET_TEMPLATES)
            name = ""
            value = self._secret()
        elif is_secret:
            template = "{v}"
            name = ""
            value = self._issued_token()
        elif random_value < 0.45:
            value = choice((choice(_PLACEHOLDERS), choice(choice(self._prose))))
            template = choice(templates)
            name = choice(_SECRET_NAMES)
        else:
            template = choice((choice(templates), "{v}"))
            name = choice(_NON_SECRET_NAMES)
            value = self._harmless()
        prefix, suffix = template.replace("{n}", name).split("{v}")
        if templates is _PROSE_TEMPLATES:
            prefix = f"{self._words()} {prefix}".lstrip()
            suffix = f"{suffix} {self._words()}"
        return prefix + value + suffix, (
            [(len(prefix), len(prefix + value))] if is_secret else []
        )

    def _statement(self) -> str:
        template = self._random.choice(_STATEMENT_TEMPLATES)
        return template.format(
            *(self._identifier() for _ in range(template.count("{}")))
        )

    def _identifier(self) -> str:
        """Generate an identifier in a common case style, sometimes with an acronym or a number."""
        words = self._random.choices(_IDENTIFIER_WORDS, k=self._random.randint(1, 4))
        parts = [word.title() for word in words]
        for extras in (_ACRONYMS, _IDENTIFIER_NUMBERS):
            if self._random.random() < 0.25:
                parts.insert(
                    self._random.randint(1, len(parts)), self._random.choice(extras)
                )
        pascal, snake = "".join(parts), "_".join(parts)
        camel = parts[0].lower() + "".join(parts[1:])
        return self._one_of(
            pascal, pascal, camel, pascal.upper(), snake.lower(), snake.upper()
        )

    def _key_block(self) -> list[TaggedExample]:
        body = [(self._draw(_BASE64, 64), [(0, 64)]) for _ in range(4)]
        return [
            ("-----BEGIN PRIVATE KEY-----", []),
            *body,
            ("-----END PRIVATE KEY-----", []),
        ]

    def _issued_token(self) -> str:
        return self._one_of(
            self._random.choice(_TOKEN_PREFIXES) + self._draw(_ALPHANUMERIC, 20, 48),
            self._random.choice(_TOKEN_PREFIXES)
            + self._draw(_ALPHANUMERIC + "-_", 24, 48),
            "AKIA" + self._draw(string.ascii_uppercase + "234567", 16),
            "eyJ" + ".".join(self._draw(_ALPHANUMERIC, 16, 44) for _ in range(3)),
        )

    def _secret(self) -> str:
        stem = self._draw(string.ascii_lowercase, 5, 9)
        return self._one_of(
            self._issued_token(),
            self._draw(_HEX, 14, 64),
            self._draw(_ALPHANUMERIC, 10, 40),
            self._draw(_BASE64, 22, 43) + self._one_of("", "=", "=="),
            self._one_of(stem, stem.title())
            + self._digits(1, 4)
            + self._one_of("", "!", "#", "$"),
        )

    def _harmless(self) -> str:
        word = self._draw(string.ascii_lowercase, 3, 9)
        digits = self._digits
        return self._one_of(
            self._words(),
            digits(1, 19),
            ".".join(digits(1, 3) for _ in range(self._random.randint(2, 4))),
            f"{digits(4)}-{digits(2)}-{digits(2)}",
            f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            f"{word}{self._one_of('', '.')}{digits(1, 3)}@{word[::-1]}{digits(0, 1)}.example.org",
            f"https://www.example.com/{word}/page{digits(1, 3)}.html",
            str(uuid.UUID(int=self._random.getrandbits(128))),
            self._draw(_HEX, 7),
            self._identifier(),
        )

    def _words(self) -> str:
        words = self._random.choice(self._prose)
        start = self._random.randrange(len(words))
        return " ".join(words[start : start + self._random.randint(0, 20)])

    def _one_of(self, *options: str) -> str:
        return self._random.choice(options)

    def _digits(self, min_len: int, max_len: int | None = None) -> str:
        return self._draw(string.digits, min_len, max_len)

    def _draw(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_len, max_len or min_len)
            )
        )
