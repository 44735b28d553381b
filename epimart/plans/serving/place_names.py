"""Place name normalization, so that each place has one canonical name on the dashboards.

Totals are forward-filled, so a single report under a spelling variant or a former name would
otherwise be counted as a separate place indefinitely.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from epimart.functions.locations import INDIA, US
from epimart.operators.aggregates import count_rows
from epimart.operators.columns import union_by_name, where_present
from epimart.operators.graphs import resolve_chains
from epimart.operators.joins import join_spread
from epimart.operators.recoding import (
    build_recode_rules,
    recode_values,
    find_spelling_variants,
)
from epimart.schemas import INPUT_TABLES, PLACE
from epimart.sources.inputs import read_table
from epimart.storage.scratch import checkpoint_result
from epimart.storage.table import MissingTableError, empty_frame

# A spelling in a manually maintained reference table outweighs any number of reports.
_REFERENCE_NAME_WEIGHT = 1 << 40
_NAME_COLUMNS = (
    ("country_vaccinations", "location", 1),
    ("us_vaccinations", "location", 1),
    ("india_vaccinations", "state", 1),
    ("location_population", "location", _REFERENCE_NAME_WEIGHT),
    ("state_codes", "province_state", _REFERENCE_NAME_WEIGHT),
)


@dataclass(frozen=True)
class PlaceNames:
    """Distinct ``places`` from the case reports, and two ``old_name`` to ``new_name`` mappings."""

    places: DataFrame
    spellings: DataFrame
    former_countries: DataFrame

    def usual(self, df: DataFrame, column: str) -> DataFrame:
        """Map variants in case, whitespace or Unicode form to the canonical spelling."""
        return recode_values(df, column, self.spellings)

    def current_country(self, df: DataFrame, column: str) -> DataFrame:
        """Normalize spellings with ``usual``, then map former country names to current ones."""
        return recode_values(self.usual(df, column), column, self.former_countries)

    def rename_places(self, reports: DataFrame) -> DataFrame:
        """Normalize all place columns of the case reports, joining the reports only once."""
        normalized = self.places.select(struct(*PLACE).alias("sent"), *PLACE)
        normalized = self.current_country(normalized, "country_region")
        normalized = self.usual(self.usual(normalized, "province_state"), "admin2")
        changed = normalized.withColumn("usual", struct(*PLACE)).filter("usual <> sent")
        renames = checkpoint_result(changed.select("sent.*", "usual"))
        return (
            join_spread(reports, renames, PLACE, "left", null_safe=True)
            .withColumns(
                {column: coalesce(f"usual.{column}", column) for column in PLACE}
            )
            .drop("usual")
        )


def build_place_name_mappings(spark: SparkSession, data_dir: str) -> PlaceNames:
    """Derive canonical spellings from all inputs, so that cases and doses share the same area keys.

    Former names come from ``country_recodes``, if that table exists in the input directory.
    """
    try:
        recodes = read_table(spark, data_dir, "country_recodes")
    except MissingTableError:
        recodes = empty_frame(spark, INPUT_TABLES["country_recodes"])
    places = checkpoint_result(
        count_rows(read_table(spark, data_dir, "global_cases"), *PLACE)
    )
    dashboard_names = spark.tvf.explode(lit([INDIA, US])).select(
        "*", lit(_REFERENCE_NAME_WEIGHT << 10)
    )
    weighted_names = [
        dashboard_names,
        places.select(explode(array(*PLACE)), "row_count"),
        recodes.select(explode(array("old_name", "new_name")), lit(0)),
        *(
            read_table(spark, data_dir, t).select(c, lit(w))
            for t, c, w in _NAME_COLUMNS
        ),
    ]
    names = union_by_name(df.toDF("name", "weight") for df in weighted_names)
    variants = find_spelling_variants(names, ["name"], col("weight"))
    spellings = checkpoint_result(
        variants.select("name", "usual.name").toDF("old_name", "new_name")
    )

    pairs = recodes.select("old_name", "new_name").toDF("node", "target")
    pairs = recode_values(recode_values(pairs, "node", spellings), "target", spellings)
    # Never recode India or the US: their dashboards filter reports on these exact names.
    rules = build_recode_rules(
        pairs.filter(~col("node").isin(INDIA, US)).toDF("old_name", "new_name")
    )
    edges = where_present(rules, "new_name").selectExpr(
        "old_name AS node", "new_name AS target"
    )
    former_countries = resolve_chains(edges).selectExpr(
        "node AS old_name", "target AS new_name"
    )
    return PlaceNames(places, spellings, former_countries)
