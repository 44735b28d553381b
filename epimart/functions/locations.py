"""Country names and location codes used by the feeds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

INDIA = "India"
# The case reports and the vaccination feeds use different names for the same country.
US = "US"
US_LOCATION = "United States"

# This prefix marks subnational areas, continents and the world, but also countries without an ISO
# code. Jobs accept those countries' codes through ``country_codes``.
AGGREGATE_PREFIX = "OWID_"
COUNTRIES_WITH_PREFIX = ("OWID_ZZZ",)


def is_aggregate_code(
    code_col: str,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
    prefix: str = AGGREGATE_PREFIX,
) -> Column:
    """Check whether a code identifies an area that overlaps countries. Null for a null code."""
    return col(code_col).startswith(prefix) & ~col(code_col).isin(*country_codes)


def to_vaccination_location(country_col: str) -> Column:
    """Map a case report's country name to the location name used in the vaccination feeds."""
    return when(col(country_col) == US, US_LOCATION).otherwise(col(country_col))


def is_valid_coordinate(lat_col: str = "lat", lon_col: str = "long_") -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return col(lat_col).between(-90, 90) & col(lon_col).between(-180, 180)
