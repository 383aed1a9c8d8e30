"""Parsing and lossless escaping of fields in comma-delimited text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when
from pyspark.sql.types import DataType

from cardscreen.functions.numbers import parse_decimal, parse_integer
from cardscreen.schemas import DOUBLE, INT, TEXT

DELIMITER = ","
NULL_MARKER = r"\N"

# Octal escapes, as in PostgreSQL's COPY text format, for field and line delimiters, and for
# the byte order mark, which readers strip. The backslash is escaped first and unescaped last.
_ESCAPES = [
    ("\\", r"\134"),
    (",", r"\054"),
    ("\n", r"\012"),
    ("\r", r"\015"),
    ("\ufeff", r"\357\273\277"),
]

_PARSERS = {TEXT: lambda text: text, INT: parse_integer, DOUBLE: parse_decimal}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    return _PARSERS[data_type](text)


def null_if_marked(field: Column) -> Column:
    """Return the field, or null if it equals the null marker."""
    return when(field != NULL_MARKER, field)


def escape_field(value: Column) -> Column:
    """Escape a value so it has no commas or line breaks, encoding null as the null marker."""
    field = value.cast("string")
    for raw, escaped in _ESCAPES:
        field = replace(field, lit(raw), lit(escaped))
    return coalesce(field, lit(NULL_MARKER))


def unescape_field(field: Column) -> Column:
    """Decode a field produced by :func:`escape_field`."""
    value = null_if_marked(field)
    for raw, escaped in reversed(_ESCAPES):
        value = replace(value, lit(escaped), lit(raw))
    return value
