"""Tests for column expressions, using deliberately malformed synthetic input."""

import csv
import io
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from epimart.functions.fields import (
    has_unclosed_quote,
    clean_header,
    clean_line,
    split_fields,
)
from epimart.functions.lists import array_median, split_distinct
from epimart.functions.locations import is_aggregate_code
from epimart.functions.parsing import (
    normalize_date,
    parse_count,
    parse_decimal,
    parse_time,
)
from epimart.functions.ratios import per_capita
from epimart.sources.feeds import DAILY_REPORT_TIME_FORMATS


@pytest.fixture
def check(spark):
    """Assert that an expression over the ``value`` column maps each input to its expected output."""

    def assert_mapping(expression, expected):
        df = spark.createDataFrame(pa.table({"value": list(expected)}))
        assert dict(df.select("value", expression).collect()) == expected

    return assert_mapping


def test_parse_count_accepts_only_64_bit_integers(check):
    valid = {
        "6": 6,
        "6.0": 6,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
    }
    invalid = [
        "6.00",
        "6.5",
        "6.",
        "+6",
        " 6",
        "6\n",
        "1e3",
        "-",
        "",
        "٦",
        str(2**63),
        None,
    ]
    check(parse_count(col("value")), valid | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_plain_notation(check):
    invalid = ["1e3", "NaN", "Infinity", "1.2.3", "1,5", "1.5d", "1.5 "]
    check(
        parse_decimal(col("value")), {"-0.25": -0.25, "3": 3.0} | dict.fromkeys(invalid)
    )


def test_normalize_date_uses_first_format_yielding_valid_date(check):
    valid = {
        "01/02/2021": date(2021, 2, 1),
        "1/2/2021": date(2021, 2, 1),
        "2/13/2021": date(2021, 2, 13),
        "2020-02-29": date(2020, 2, 29),
    }
    invalid = [
        "31/02/2021",
        "2021-02-29",
        "2021-3-4",
        "2021",
        "2021-03-04 10:00:00",
        "0000-01-01",
    ]
    formats = ["d/M/yyyy", "M/d/yyyy", "yyyy-MM-dd"]
    check(normalize_date(col("value"), formats), valid | dict.fromkeys(invalid))


def test_parse_time_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_times = ["2021-03-14 02:30:00", "2021-03-14T02:30:00", "3/14/2021 2:30"]
    expected = dict.fromkeys(dst_gap_times, datetime(2021, 3, 14, 2, 30))
    invalid = [
        "2021-03-14",
        "2021-03-14 24:00:00",
        "2021-03-14 02:30:00Z",
        "3/14/21 2:30",
    ]
    check(
        parse_time(col("value"), DAILY_REPORT_TIME_FORMATS),
        expected | dict.fromkeys(invalid),
    )


def test_normalize_date_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="needs yyyy"):
        normalize_date(col("value"), ["d/M/yy"])


def test_split_fields_round_trips_stdlib_csv_output(check):
    rng, expected = random.Random(3), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"\\ é😀', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    check(split_fields(col("value")), expected)


def test_split_fields_handles_very_long_quoted_field(check):
    check(
        split_fields(col("value")),
        {'"' + 'a,""' * 50_000 + '",b': ['a,"' * 50_000, "b"]},
    )


def test_separator_and_quoting_are_configurable(check):
    check(split_fields(col("value"), "|"), {'a,b|"c|d"|': ["a,b", "c|d", ""]})
    check(split_fields(col("value"), quoting=False), {'"a,b"': ['"a', 'b"']})


def test_strips_bom_and_trailing_cr_and_detects_unclosed_quotes(check):
    check(
        clean_header(col("value")), {"\ufeffa,b\r": "a,b", "a\ufeff\r\r": "a\ufeff\r"}
    )
    check(clean_line(col("value")), {"a \r": "a ", "\r": "", "a\rb": "a\rb"})
    check(has_unclosed_quote(col("value")), {'"a,b': True, '"a""b"': False, "": False})


def test_split_distinct_trims_and_drops_empty_and_duplicate_items(check):
    check(
        split_distinct("value"),
        {" A/B ,, b,A/B,a/b": ["A/B", "b", "a/b"], " , ": [], None: None},
    )


def test_is_aggregate_code_excludes_countries(check):
    expected = {
        "OWID_WRL": True,
        "OWID_ZZZ": False,
        "owid_WRL": False,
        "OWIDX": False,
        None: None,
    }
    check(is_aggregate_code("value"), expected)


def test_per_capita_requires_positive_population(spark):
    df = spark.sql("VALUES (5, 200), (5, 0), (5, -1), (5, NULL), (NULL, 9)").toDF(
        "n", "population"
    )
    assert [row[0] for row in df.select(per_capita("n", 100)).collect()] == [2.5] + [
        None
    ] * 4


def test_array_median_averages_middle_values_for_even_length(spark):
    df = spark.sql("VALUES (array(9, 1, 4)), (array(9, 1, 4, 1)), (array())").toDF(
        "values"
    )
    assert [row[0] for row in df.select(array_median(col("values"))).collect()] == [
        4,
        2.5,
        None,
    ]
