"""Column expressions for splitting a CSV line into fields.

``from_csv`` needs the field count up front and does not expose a line's actual count. The loaders
need that count and map fields using each file's own header, so they work on an array instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

QUOTE = '"'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def clean_line(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def clean_header(line: Column) -> Column:
    """Strip the byte-order mark and trailing carriage return from a header line."""
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    return (octet_length(line) - octet_length(replace(line, lit(QUOTE)))) % 2 == 1


def split_fields(line: Column, separator: str = ",", quoting: bool = True) -> Column:
    """Split a line into an array of untrimmed fields.

    With ``quoting``, a double-quoted field may contain separators and escaped (doubled) quotes.
    """
    sep_pattern = re.escape(separator)
    plain_fields = split(line, sep_pattern)
    if not quoting:
        return plain_fields
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field_pattern = rf'("(?:[^"]++|"")*+"|[^{sep_pattern}]*+){sep_pattern}'
    fields = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    return when(line.contains(QUOTE), transform(fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner, lit(QUOTE * 2), lit(QUOTE))
    return when(field.startswith(QUOTE) & field.endswith(QUOTE), unescaped).otherwise(
        field
    )
