"""Stage, audit and profile feed files independently of loading them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    min_by,
    size,
    sort_array,
    split,
    struct,
    when,
)

from epimart.functions.fields import has_unclosed_quote, clean_line, split_fields
from epimart.functions.parsing import PLAIN_NUMBER, WHOLE_NUMBER, normalize_date
from epimart.operators.aggregates import count_rows
from epimart.schemas import TEXT, schema_of
from epimart.sinks.tables import replace_table_as, written_by_outcome
from epimart.sources.feeds import ALL_FEEDS, COUNTRY_DATA
from epimart.sources.inputs import read_landed_lines, read_loadable_lines, read_feed
from epimart.sources.lines import (
    REJECTED,
    audit_by_file,
    classify_lines,
    file_headers,
    join_by_file,
    rejected_lines,
    with_outcome,
)
from epimart.sources.stage import WholeFileStage
from epimart.storage.warehouse import Warehouse

# Minimum percentage of a column's values that must match a type for it to be inferred.
MIN_TYPE_MATCH_PERCENT = 95


def stage_gzip_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Stage each raw file as one gzip file under its feed, and return the stage manifest.

    Already staged files are skipped, unless ``reset`` clears the stage first.
    """
    warehouse = Warehouse(spark, output_dir)
    stage = WholeFileStage(warehouse.stages / "raw_files")
    if reset:
        stage.reset()
    stage.land(read_landed_lines(spark, data_dir))
    return replace_table_as(stage.manifest(), warehouse.audit("stage_manifest"))


def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every staged line as loaded or rejected, and quarantine rejects with their reason."""
    warehouse = Warehouse(spark, output_dir)
    quarantine = warehouse.quarantine("all_feeds")
    lines = classify_lines(read_loadable_lines(spark, data_dir), ALL_FEEDS)
    with written_by_outcome(with_outcome(lines), quarantine.path) as output:
        audit = replace_table_as(
            audit_by_file(output.rows), warehouse.audit("all_feeds")
        )
        output.replace(quarantine, rejected_lines(lines).schema, REJECTED)
    return audit


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each feed column from all its values, tolerating a few malformed ones.

    Only lines with as many fields as their header are used, since others may be misaligned.
    """
    lines = read_loadable_lines(spark, data_dir)
    headers = file_headers(lines).withColumn("column_name", split_fields(col("header")))
    text = clean_line(col("line_text"))
    field_count_matches = size("value") == size("column_name")
    records = lines.filter(
        (col("line_no") != 1) & (text != "") & ~has_unclosed_quote(text)
    )
    field_values = (
        join_by_file(records, headers.select("file_path", "column_name"), "inner")
        .withColumn("value", split_fields(text))
        .select(
            "feed",
            inline(when(field_count_matches, arrays_zip("column_name", "value"))),
        )
    )
    header_columns = headers.select("feed", explode("column_name").alias("column_name"))
    value, value_type = col("value"), col("shape")
    narrowest_type = (
        when(value.rlike(WHOLE_NUMBER), "whole")
        .when(value.rlike(PLAIN_NUMBER), "fraction")
        .when(normalize_date(value).isNotNull(), "date")
        .when(value != "", "text")
    )
    type_counts = (
        field_values.unionByName(header_columns, allowMissingColumns=True)
        .withColumn("shape", narrowest_type)
        .groupBy("feed", "column_name")
        .agg(
            count(value_type).alias("value_count"),
            count_if(value_type.isin("whole", "fraction")).alias("number_count"),
            count_if(value_type == "whole").alias("whole_count"),
            count_if(value_type == "date").alias("date_count"),
        )
    )

    def meets_threshold(count_col: str) -> Column:
        return (col(count_col) > 0) & (
            col(count_col) * 100 >= col("value_count") * MIN_TYPE_MATCH_PERCENT
        )

    return type_counts.withColumn(
        "inferred_type",
        when(meets_threshold("whole_count"), "bigint")
        .when(meets_threshold("number_count"), "double")
        .when(meets_threshold("date_count"), "date")
        .otherwise("string"),
    )


def country_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date string in the per-country files with its parsed ISO date.

    ``iso_date`` is null for an empty or unparseable date.
    """
    text_feed = replace(COUNTRY_DATA, schema=schema_of(date=TEXT))
    raw_date_counts = count_rows(
        read_feed(spark, data_dir, text_feed).toDF("written_as"), "written_as"
    )
    parsed_date = normalize_date(col("written_as"), COUNTRY_DATA.time_formats)
    return raw_date_counts.withColumn("iso_date", parsed_date.cast("string"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's header variants, and how they differ from the header of its earliest file.

    A variant with no added or missing columns is a reordering, which a positional load would miss.
    """
    variants = (
        file_headers(read_loadable_lines(spark, data_dir))
        .groupBy("feed", "header")
        .agg(
            count("*").alias("file_count"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
            F.min(struct("file_date", "file_path")).alias("first_file"),
        )
    )
    baselines = variants.groupBy("feed").agg(
        min_by("header", "first_file").alias("baseline")
    )

    def diff_headers(left_col: str, right_col: str) -> Column:
        left_only_names = array_except(split(left_col, ","), split(right_col, ","))
        return array_join(sort_array(left_only_names), ",")

    return (
        variants.join(baselines, "feed")
        .withColumns(
            {
                "added_columns": diff_headers("header", "baseline"),
                "missing_columns": diff_headers("baseline", "header"),
                "is_baseline": col("header") == col("baseline"),
            }
        )
        .drop("first_file", "baseline")
    )
