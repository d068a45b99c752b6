"""Extract links and text from stored HTML.

Full pages are scanned with regular expressions in the JVM. Only the short extracted fragments are
sent to Python, which has the HTML entity table. Quantifiers are possessive throughout, so long or
malformed pages take linear time and cannot overflow the regex engine's stack.
"""

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
_TAG = rf"</?[a-z]{_TAG_REST}"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{tag}{_NAME_END}.*?(?:</{tag}|\z)" for tag in ("script", "style")
)
_ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)")


def _find_all(page: Column, target_pattern: str) -> Column:
    """Find `target_pattern` matches in document order, outside comments, scripts and other tags."""
    pattern = f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|({target_pattern})|{_TAG}"
    return F.array_remove(F.regexp_extract_all(page, F.lit(pattern), 1), "")


def extract_start_tags(page: Column, tag_name: str) -> Column:
    """Return an array of the start tags of all elements with the given tag name."""
    return _find_all(page, f"<{tag_name}{_NAME_END}{_TAG_REST}")


def extract_paragraphs(page: Column) -> Column:
    """Return an array of `<p>` elements, each from its start tag up to `</p>` or the next `<p>`."""
    content = f"(?:[^<]++|{_COMMENT}|(?!</?p{_NAME_END})(?:{_TAG}|<))*+"
    return _find_all(page, f"<p{_NAME_END}{_TAG_REST}{content}")


def extract_attribute(element: Column, attr_name: str) -> Column:
    """Return the decoded value of an attribute in an element's start tag; null if it is absent."""
    target = rf"{attr_name}(?![^\s/>=])"
    other = rf"(?!{target}){_ATTRIBUTE_NAME}(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    pattern = rf"(?is)\A<[^\s/>]++(?:[\s/]++|{other})*+{target}(?:\s*+=\s*+({_ATTRIBUTE_VALUE}))?"
    quoted = F.regexp_extract(element, pattern, 1)
    value = F.regexp_replace(quoted, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    return _decode_attribute(F.when(element.rlike(pattern), value))


def extract_text(element: Column) -> Column:
    """Return an element's decoded text with tags and comments stripped."""
    return _decode_text(F.regexp_replace(element, f"(?is){_COMMENT}|{_TAG}", ""))


def _unescape(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
    """
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@F.pandas_udf(StringType())
def _decode_text(texts: pd.Series) -> pd.Series:
    return texts.map(_unescape, na_action="ignore")


@F.pandas_udf(StringType())
def _decode_attribute(values: pd.Series) -> pd.Series:
    """Decode only complete entities, so that `&copy=2` in a query string is preserved."""

    def decode(match: re.Match) -> str:
        return (
            _unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
        )

    return values.map(
        lambda value: _ENTITY_IN_ATTRIBUTE.sub(decode, value), na_action="ignore"
    )
