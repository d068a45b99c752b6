"""Strict parsing of individual CSV lines.

Spark's built-in CSV functions repair stray quotes and accept padded or fractional integers. A
delivery with such lines must be quarantined instead, so these expressions return null for them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if a quote is stray or unclosed."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"), fields)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; null if the result is empty."""
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(stripped, F.lit('""'), F.lit('"')), F.lit(""))


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to a boolean or integer; null unless it is a plain literal that fits the type."""
    pattern = "(?i:true|false)" if isinstance(data_type, BooleanType) else "-?[0-9]++"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
