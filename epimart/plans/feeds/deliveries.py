"""Checks for late, missing and duplicate feed deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    md5,
    struct,
    to_date,
    unhex,
)

from epimart.functions.fields import clean_line
from epimart.operators.joins import join_null_safe
from epimart.operators.series import complete_calendar
from epimart.sources.feeds import ALL_FEEDS
from epimart.sources.inputs import read_loadable_lines
from epimart.sources.lines import LOADED, classify_lines


def feed_deliveries(spark: SparkSession, data_dir: str, due_days: int = 1) -> DataFrame:
    """Count total, late and header-only files per feed and day.

    A file is late if it lands more than ``due_days`` after its file date. Missing days between a
    feed's first and last file are zero-filled, so gaps in the charts can be traced to the sender.
    """
    count_exprs = {
        "files": count("*"),
        "late_files": count_if(datediff(to_date("landed_at"), "file_date") > due_days),
        "header_only_files": count_if(col("last_line") == 1),
    }
    return (
        read_loadable_lines(spark, data_dir)
        .groupBy("feed", "file_date", "file_path")
        .agg(F.min("landed_at").alias("landed_at"), F.max("line_no").alias("last_line"))
        .groupBy("feed", "file_date")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("landed_at").alias("last_landed_at"),
        )
        .transform(complete_calendar, ["feed"], "file_date")
        .fillna(0, list(count_exprs))
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that fully or partially duplicate an earlier file from the same feed.

    Loads identify files by path, so each duplicate line is loaded twice. Rejected lines, such as a
    header repeated within a file, are excluded. A line is attributed only to the file that
    delivered it first, and only its hash is shuffled.
    """
    text = clean_line(col("line_text"))
    line_key = ["feed", "digest"]
    deliveries = (
        classify_lines(read_loadable_lines(spark, data_dir), ALL_FEEDS)
        .filter(col("verdict") == LOADED)
        .groupBy("feed", unhex(md5(text)).alias("digest"), "file_path")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    first_file = F.min(struct("landed_at", "file_path"))["file_path"].alias(
        "first_sent_in"
    )
    duplicates = (
        deliveries.groupBy(*line_key)
        .agg(first_file, count("*").alias("files"))
        .filter("files > 1")
    )
    return (
        join_null_safe(deliveries, duplicates, line_key, "inner")
        .filter(col("file_path") != col("first_sent_in"))
        .groupBy("feed", "file_path", "first_sent_in")
        .agg(count("*").alias("repeated_lines"))
    )
