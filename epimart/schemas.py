"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
SMALL_COUNT = IntegerType()
DECIMAL = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Composite key of a place that reports cases. All columns are nullable; comparisons are null-safe.
PLACE = ("country_region", "province_state", "admin2")
STATE = ("country_region", "province_state")
COUNTRY = ("country_region",)
LOCATION = ("location",)
SERIES = ("series_scope", *PLACE)
CASE_COUNTS = ("confirmed", "deaths", "recovered", "active")
VACCINATION_COUNTS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
)

CASE_REPORT = schema_of(
    admin2=TEXT,
    province_state=TEXT,
    country_region=TEXT,
    last_update=TIME,
    lat=DECIMAL,
    long_=DECIMAL,
    confirmed=COUNT,
    deaths=COUNT,
    recovered=COUNT,
    active=COUNT,
)

GLOBAL_CASES = schema_of(schema_of(report_date=DATE), CASE_REPORT)

STAGED_LINES = schema_of(
    file_path=TEXT,
    line_no=COUNT,
    feed=TEXT,
    file_date=DATE,
    landed_at=TIME,
    line_text=TEXT,
)

COUNTRY_VACCINATIONS = schema_of(
    location=TEXT,
    date=DATE,
    vaccine=TEXT,
    source_url=TEXT,
    total_vaccinations=COUNT,
    people_vaccinated=COUNT,
    people_fully_vaccinated=COUNT,
)

US_VACCINATIONS = schema_of(
    location=TEXT,
    date=DATE,
    total_vaccinations=COUNT,
    total_distributed=COUNT,
    people_vaccinated=COUNT,
    people_fully_vaccinated=COUNT,
)

INDIA_VACCINATIONS = schema_of(
    updated_on=DATE,
    state=TEXT,
    total_doses_administered=COUNT,
    total_sessions_conducted=COUNT,
    total_sites=COUNT,
    first_dose_administered=COUNT,
    second_dose_administered=COUNT,
    male_individuals_vaccinated=COUNT,
    female_individuals_vaccinated=COUNT,
    total_covaxin_administered=COUNT,
    total_covishield_administered=COUNT,
    total_individuals_vaccinated=COUNT,
)

DOSE_RECORDS = schema_of(
    dose_id=COUNT,
    person_id=COUNT,
    location=TEXT,
    site_id=COUNT,
    vaccine=TEXT,
    doses_required=SMALL_COUNT,
    age=SMALL_COUNT,
    sex=TEXT,
    given_at=TIME,
    received_at=TIME,
)

STATE_CODES = schema_of(
    province_state=TEXT, country_region=TEXT, code=TEXT, population=COUNT
)

LOCATION_POPULATION = schema_of(
    location=TEXT,
    iso_code=TEXT,
    continent=TEXT,
    parent_location=TEXT,
    population=COUNT,
)

COUNTRY_LOOKUP = schema_of(row_no=COUNT, country_name=TEXT, region=TEXT, image_url=TEXT)

COUNTRY_RECODES = schema_of(old_name=TEXT, new_name=TEXT)

# None means the publisher controls the columns, so the schema is inferred from the table's files.
INPUT_TABLES: dict[str, StructType | None] = {
    "global_cases": GLOBAL_CASES,
    "staged_lines": STAGED_LINES,
    "case_series": None,
    "country_vaccinations": COUNTRY_VACCINATIONS,
    "us_vaccinations": US_VACCINATIONS,
    "india_vaccinations": INDIA_VACCINATIONS,
    "combined_daily": None,
    "dose_records": DOSE_RECORDS,
    "state_codes": STATE_CODES,
    "location_population": LOCATION_POPULATION,
    "country_lookup": COUNTRY_LOOKUP,
    "country_recodes": COUNTRY_RECODES,
}


class SchemaError(ValueError):
    """Raised when a table or DataFrame does not have the expected schema."""
