"""CSV feed definitions: schemas, named CSV formats and date formats."""

import enum
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import translate
from pyspark.sql.types import StructType

from epimart import schemas
from epimart.functions.parsing import ISO_DATE
from epimart.schemas import COUNT, DATE, DECIMAL, TEXT, TIME, schema_of


class FieldCountPolicy(enum.Enum):
    """Allowed field count per line, relative to the header (or schema, for positional formats)."""

    EXACT = enum.auto()
    NO_EXTRA = enum.auto()
    ANY = enum.auto()


def exact_name(name: Column) -> Column:
    return name


def lower_case_name(name: Column) -> Column:
    """Lowercase an ASCII column name, avoiding seconds of Unicode table loading per executor."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def snake_case_name(name: Column) -> Column:
    """Convert a name like ``Male(Individuals Vaccinated)`` to ``male_individuals_vaccinated``."""
    return translate(lower_case_name(name), " ()", "__")


@dataclass(frozen=True)
class CsvFormat:
    """Reusable CSV parsing options.

    Line 1 is always treated as a header. ``header_names`` converts a header name to a column name.
    If it is set, fields are mapped using each file's own header; otherwise, by position.

    ``null_words`` are parsed as null in non-string columns. ``grouped_digits`` allows commas as
    thousands separators in counts.
    """

    field_count: FieldCountPolicy
    header_names: Callable[[Column], Column] | None = None
    separator: str = ","
    quoting: bool = True
    null_words: tuple[str, ...] = ()
    grouped_digits: bool = False


STRICT = CsvFormat(FieldCountPolicy.EXACT)
RAGGED = CsvFormat(FieldCountPolicy.ANY)
BY_HEADER = CsvFormat(FieldCountPolicy.NO_EXTRA, exact_name)
BY_HEADER_CASE_INSENSITIVE = CsvFormat(FieldCountPolicy.NO_EXTRA, lower_case_name)
BY_HEADER_SNAKE_CASE = CsvFormat(FieldCountPolicy.NO_EXTRA, snake_case_name)


@dataclass(frozen=True)
class Feed:
    """Schema and parsing configuration for one type of source file.

    ``former_names`` maps a column to a legacy header name, used as a fallback when the current
    field is missing or empty.
    """

    name: str
    schema: StructType
    csv_format: CsvFormat
    time_formats: tuple[str, ...] = (ISO_DATE,)
    former_names: Mapping[str, str] = field(default_factory=dict)


DAILY_REPORT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "M/d/yyyy H:mm",
)
ISO_OR_DAY_FIRST = (ISO_DATE, "d/M/yyyy")
ISO_OR_MONTH_FIRST = (ISO_DATE, "M/d/yyyy")

_PUBLISHED_VACCINATION_METRICS = schema_of(
    date=DATE,
    total_vaccinations=COUNT,
    total_vaccinations_per_hundred=DECIMAL,
    daily_vaccinations_raw=COUNT,
    daily_vaccinations=DECIMAL,
    daily_vaccinations_per_million=DECIMAL,
    people_vaccinated=COUNT,
    people_vaccinated_per_hundred=DECIMAL,
    people_fully_vaccinated=COUNT,
    people_fully_vaccinated_per_hundred=DECIMAL,
)

GLOBAL_CASES = Feed(
    "global_cases", schemas.CASE_REPORT, RAGGED, DAILY_REPORT_TIME_FORMATS
)

INDIA_CASES = Feed(
    "india_cases",
    schema_of(
        province_state=TEXT,
        country_region=TEXT,
        last_update=TIME,
        confirmed=COUNT,
        deaths=COUNT,
        recovered=COUNT,
        active=COUNT,
        code=TEXT,
    ),
    RAGGED,
    ("dd-MM-yyyy HH:mm",),
)

US_CASES = Feed(
    "us_cases",
    schema_of(
        province_state=TEXT,
        country_region=TEXT,
        last_update=TIME,
        lat=DECIMAL,
        long_=DECIMAL,
        confirmed=COUNT,
        deaths=COUNT,
        recovered=COUNT,
        active=COUNT,
        incident_rate=DECIMAL,
        total_test_results=COUNT,
        people_hospitalized=COUNT,
        case_fatality_ratio=DECIMAL,
        testing_rate=DECIMAL,
        hospitalization_rate=DECIMAL,
    ),
    BY_HEADER_CASE_INSENSITIVE,
    DAILY_REPORT_TIME_FORMATS,
    former_names={
        "total_test_results": "people_tested",
        "case_fatality_ratio": "mortality_rate",
    },
)

INDIA_VACCINATIONS = Feed(
    "india_vaccinations",
    schemas.INDIA_VACCINATIONS,
    BY_HEADER_SNAKE_CASE,
    ISO_OR_DAY_FIRST,
)

VACCINATIONS = Feed(
    "vaccinations",
    schema_of(schema_of(location=TEXT, iso_code=TEXT), _PUBLISHED_VACCINATION_METRICS),
    STRICT,
)

US_VACCINATIONS = Feed(
    "us_vaccinations",
    schema_of(
        schema_of(location=TEXT),
        _PUBLISHED_VACCINATION_METRICS,
        total_distributed=COUNT,
        total_distributed_per_hundred=DECIMAL,
        share_doses_used=DECIMAL,
    ),
    BY_HEADER,
    ISO_OR_MONTH_FIRST,
)

COUNTRY_DATA = Feed(
    "country_data",
    schema_of(schemas.COUNTRY_VACCINATIONS, total_boosters=COUNT),
    BY_HEADER,
    ISO_OR_DAY_FIRST,
)

# Reads the same files as COUNTRY_DATA, for the table without a total_boosters column.
COUNTRY_VACCINATIONS = replace(
    COUNTRY_DATA,
    schema=schemas.COUNTRY_VACCINATIONS,
    csv_format=BY_HEADER_CASE_INSENSITIVE,
)

BY_AGE = Feed(
    "by_age",
    schema_of(
        location=TEXT,
        date=DATE,
        age_group=TEXT,
        people_vaccinated_per_hundred=DECIMAL,
        people_fully_vaccinated_per_hundred=DECIMAL,
    ),
    STRICT,
)

BY_MANUFACTURER = Feed(
    "by_manufacturer",
    schema_of(location=TEXT, date=DATE, vaccine=TEXT, total_vaccinations=COUNT),
    STRICT,
)

LOCATIONS = Feed(
    "locations",
    schema_of(
        location=TEXT,
        iso_code=TEXT,
        vaccines=TEXT,
        last_observation_date=DATE,
        source_name=TEXT,
        source_website=TEXT,
    ),
    BY_HEADER,
    ISO_OR_DAY_FIRST,
)

ALL_FEEDS = (
    GLOBAL_CASES,
    INDIA_CASES,
    US_CASES,
    INDIA_VACCINATIONS,
    VACCINATIONS,
    US_VACCINATIONS,
    COUNTRY_DATA,
    BY_AGE,
    BY_MANUFACTURER,
    LOCATIONS,
)
