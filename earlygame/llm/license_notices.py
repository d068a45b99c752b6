"""Notice templates and phrases used for license detection."""

import re
import string
from dataclasses import dataclass
from itertools import pairwise

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, text.translate(_TO_LOWER))


def word_pairs(text: str) -> frozenset[str]:
    """Return the set of word bigrams, which capture word order where unigrams would not."""
    return frozenset(map(" ".join, pairwise(words(text))))


@dataclass(frozen=True)
class NoticeTemplate:
    """A license notice. Words in braces distinguish it from similar licenses and are required."""

    label: str
    text: str

    def __post_init__(self):
        if not self.tokens:
            raise ValueError(f"the notice for {self.label} needs at least two words")

    @property
    def tokens(self) -> frozenset[str]:
        """The word bigrams to match against."""
        return word_pairs(self.text)

    @property
    def required(self) -> frozenset[str]:
        """The tokens that every match must contain."""
        return frozenset().union(*map(word_pairs, re.findall(r"\{(.*?)\}", self.text)))


# Phrases that identify a license when their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU licenses as (label, name, version, SPDX identifier).
_GNU_LICENSES = (
    ("gpl-2", "General", "2", "GPL-2.0"),
    ("gpl-3", "General", "3", "GPL-3.0"),
    ("lgpl-2.1", "Lesser General", "2.1", "LGPL-2.1"),
    ("lgpl-3", "Lesser General", "3", "LGPL-3.0"),
    ("agpl-3", "Affero General", "3", "AGPL-3.0"),
)
# Creative Commons licenses (short name to full name) and their common versions.
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")
# SPDX identifiers for the remaining licenses.
_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "cc0": "CC0-1.0",
}
# Standard license statements and the opening sentences of the full license texts.
_LICENSE_STATEMENTS = (
    ("mit", "licensed under the terms of the {MIT License}"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("apache-2", "Licensed under the {Apache License}, Version {2.0}"),
    ("apache-2", "under the {Apache 2.0} License"),
    ("apache-2", "http://www.{apache.org}/licenses/{LICENSE-2.0}"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mpl-2",
        "Source Code Form is subject to the terms of the {Mozilla Public} License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and {unencumbered software} released into the public domain",
    ),
    ("cc0", "{CC0 1.0} Universal"),
    ("gfdl", "under the terms of the {GNU Free Documentation} License"),
    ("all-rights-reserved", "All rights reserved"),
)


def _build_standard_notices() -> list[tuple[str, str]]:
    notices = list(_LICENSE_STATEMENTS)
    spdx_ids = dict(_SPDX_IDS)
    for label, name, version, spdx_id in _GNU_LICENSES:
        spdx_ids[label] = spdx_id
        header = (
            f"you can redistribute it and/or modify it under the terms of the {{GNU {name}}} "
            "Public License as published by the Free Software Foundation, either "
            f"{{version {version}}} of the License"
        )
        statement = f"under the {{GNU {name}}} Public License, {{version {version}}}"
        notices += [(label, header), (label, statement)]
    for short_name, name in _CC_LICENSES.items():
        for version in _CC_VERSIONS:
            aliases = (
                f"CC {short_name}",
                f"Creative Commons {name}",
                f"org/licenses/{short_name}",
            )
            notices += [
                (f"cc-{short_name}", f"{{{alias} {version}}}") for alias in aliases
            ]
    spdx_tags = (
        (label, f"{{SPDX-License-Identifier: {name}}}")
        for label, name in spdx_ids.items()
    )
    return [*notices, *spdx_tags]


NOTICES = tuple(NoticeTemplate(*notice) for notice in _build_standard_notices())
