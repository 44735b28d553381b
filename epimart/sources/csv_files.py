"""Readers for raw source CSV files, plain or gzipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from epimart.functions.fields import split_fields
from epimart.functions.parsing import ISO_DATE
from epimart.operators.joins import join_spread
from epimart.schemas import TEXT, SchemaError, schema_of
from epimart.sources.feeds import CsvFormat, Feed, FieldCountPolicy
from epimart.sources.lines import (
    REJECT_REASONS,
    accepted_rows,
    file_headers,
    parse_lines,
)
from epimart.storage.scratch import checkpoint_result


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read well-formed CSV files with identical headers. Without a schema, types are inferred.

    Fails on malformed lines or mismatched headers; use ``load_csv`` for such files. Disable
    ``multi_line`` if no quoted field contains a newline, so that large files are splittable.
    """
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", multiLine=multi_line
    )
    rows = reader.csv(path, schema, inferSchema=schema is None)
    # Spark's header validation fails on unnamed columns and is unnecessary for a single file.
    return reader.csv(path, rows.schema, enforceSchema=len(rows.inputFiles()) == 1)


def read_lines(
    spark: SparkSession, path: str | list[str], pattern: str | None = None
) -> DataFrame:
    """Recursively read text files with line numbers from ``path``, which may be a glob or a list.

    ``pattern`` is a regex matched against the full path; non-matching files are never opened.
    Returns ``file_path``, ``line_no``, ``landed_at`` and ``line_text``. Large files are split into
    blocks, so a first pass counts the lines in each block to compute line number offsets.
    """
    files = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if pattern:
        files = files.filter(col("_metadata.file_path").rlike(rf"\A(?:{pattern})\z"))
    # A block is always read in file order, so the generated IDs are stable across task retries.
    lines = files.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("value").alias("line_text"),
        monotonically_increasing_id().alias("serial"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    block_offsets = checkpoint_result(
        lines.groupBy("file_path", "block")
        .agg(
            F.min("serial").alias("first_serial"), F.max("serial").alias("last_serial")
        )
        .withColumn(
            "last_line_no",
            expr("sum(last_serial - first_serial + 1)").over(file_window),
        )
    )
    is_serial_in_range = expr("serial BETWEEN first_serial AND last_serial")
    mismatch_error = raise_error(
        format_string("%s was read differently the second time", "file_path")
    )
    line_no = when(is_serial_in_range, expr("last_line_no - last_serial + serial"))
    return join_spread(lines, block_offsets, ["file_path", "block"], "left").select(
        "file_path",
        line_no.otherwise(mismatch_error).alias("line_no"),
        "landed_at",
        "line_text",
    )


def load_csv(
    spark: SparkSession, path: str, feed: Feed, pattern: str | None = None
) -> DataFrame:
    """Parse files in a feed's format, returning every line with typed columns and a ``verdict``."""
    return parse_lines(
        read_lines(spark, path, pattern).withColumn("feed", lit(feed.name)), feed
    )


def csv_glob_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    time_formats: Sequence[str] = (ISO_DATE,),
    max_columns: int = 10_000,
) -> DataFrame:
    """Union the files matching a glob, parsing each with its own header. Fails on invalid lines.

    Spark's built-in reader would apply the first file's header to every file. Without a schema, the
    result has a string column for each distinct header name, in alphabetical order. More than
    ``max_columns`` names raises an error, as this usually means the files have no header row.
    """
    lines = read_lines(spark, path).withColumn("feed", lit("files"))
    schema = schema or _infer_string_schema(lines, max_columns)

    # Parse into positional column names, since header names may collide with line metadata columns.
    def to_positional_name(name: Column) -> Column:
        return format_string("column_%d", array_position(lit(schema.names), name))

    columns = {f"column_{i}": field.dataType for i, field in enumerate(schema, start=1)}
    csv_format = CsvFormat(FieldCountPolicy.NO_EXTRA, header_names=to_positional_name)
    feed = Feed("files", schema_of(**columns), csv_format, tuple(time_formats))
    parsed = parse_lines(lines, feed)
    error_message = format_string(
        "%s in line %d of %s", "verdict", "line_no", "file_path"
    )
    verdict = when(col("verdict").isin(*REJECT_REASONS), raise_error(error_message))
    validated = parsed.withColumn("verdict", verdict.otherwise(col("verdict")))
    return accepted_rows(validated, list(columns)).toDF(*schema.names)


def _infer_string_schema(lines: DataFrame, max_columns: int) -> StructType:
    names = file_headers(lines).select(
        explode(split_fields(col("header"))).alias("name")
    )
    distinct_names = names.filter(col("name") != "").distinct().take(max_columns + 1)
    if not 0 < len(distinct_names) <= max_columns:
        raise SchemaError(f"the headers must name between 1 and {max_columns} columns")
    return schema_of(
        **{name: TEXT for name in sorted(row.name for row in distinct_names)}
    )
