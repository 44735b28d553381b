"""Strict parsers from feed strings to typed values. Invalid input yields null.

Spark's casts are lenient: they trim whitespace and accept ``1e3``, ``NaN`` or a bare year as a
date. Each value's format is therefore validated with a regex first, leaving only the range check
to the cast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from epimart.schemas import COUNT, DATE, DECIMAL, SMALL_COUNT, TEXT, TIME

ISO_DATE = "yyyy-MM-dd"

# Counts that have passed through a floating-point column are written as "6.0".
WHOLE_NUMBER = r"\A-?[0-9]+(\.0)?\z"
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
GROUPED_NUMBER = r"\A-?[0-9]{1,3}(,[0-9]{3})++(\.0)?\z"

# Maps each datetime format symbol to its component name and regex.
_FORMAT_SYMBOLS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
}
_ISO_LAYOUT = "{year}-{month}-{day} {hour}:{minute}:{second}"


def parse_count(text: Column, data_type: DataType = COUNT) -> Column:
    """Parse an integer that fits ``data_type``, allowing a leading minus and a trailing ``.0``."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(WHOLE_NUMBER), digits.try_cast(data_type.simpleString()))


def strip_thousands_separators(text: Column) -> Column:
    """Strip commas from correctly grouped counts such as ``1,204``. Leave other values unchanged."""
    return when(text.rlike(GROUPED_NUMBER), replace(text, lit(","))).otherwise(text)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number with no exponent or thousands separators."""
    return when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_time(text: Column, formats: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first of ``formats`` that yields a valid value.

    Formats use Spark's symbols ``yyyy MM M dd d HH H mm ss``; all other characters are literals.
    Unlike ``try_to_timestamp``, this is independent of the session time zone and avoids the cost
    of an exception for every value that matches one of the later formats.
    """
    return coalesce(
        *(_to_iso_layout(text, fmt).try_cast("timestamp_ntz") for fmt in formats)
    )


def normalize_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a date using the first format that yields a valid one. Exports write it in ISO format."""
    return parse_time(text, formats).cast("date")


def parse_value(
    text: Column, data_type: DataType, time_formats: Sequence[str]
) -> Column:
    """Parse a string as any supported feed type. Empty strings always become null."""
    if data_type == TEXT:
        return when(text != "", text)
    if data_type in (COUNT, SMALL_COUNT):
        return parse_count(text, data_type)
    if data_type == DECIMAL:
        return parse_decimal(text)
    if data_type == DATE:
        return normalize_date(text, time_formats)
    if data_type == TIME:
        return parse_time(text, time_formats)
    raise ValueError(f"a feed cannot hold {data_type.simpleString()} values")


def _to_iso_layout(text: Column, time_format: str) -> Column:
    """Reformat a string matching ``time_format`` as ``year-month-day hour:minute:second``, else null."""
    pattern = ""
    parts = {"hour": "0", "minute": "0", "second": "0"}
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|.", time_format):
        if token in _FORMAT_SYMBOLS:
            part, digit_pattern = _FORMAT_SYMBOLS[token]
            pattern += f"(?<{part}>{digit_pattern})"
            parts[part] = "${" + part + "}"
        else:
            pattern += re.escape(token)
    if not parts.keys() >= {"year", "month", "day"}:
        raise ValueError(f"the format {time_format!r} needs yyyy, M or MM, and d or dd")
    pattern = rf"\A{pattern}\z"
    if time_format.startswith(ISO_DATE):
        return when(text.rlike(pattern), text)
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, _ISO_LAYOUT.format(**parts))
    )
