"""Recoding names with a manually maintained mapping, and finding candidates for that mapping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collate,
    collect_set,
    count_distinct,
    explode,
    levenshtein,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    transform,
    trim,
    when,
)

from epimart.operators.columns import where_present
from epimart.operators.joins import join_null_safe, join_spread

NAMES_PER_BLOCK = 1000
SALTS_PER_TASK = 4


def build_recode_rules(recodes: DataFrame) -> DataFrame:
    """Build one rule per ``old_name`` from ``old_name`` and ``new_name`` pairs.

    Identity mappings and pairs containing a null are ignored. ``choices`` counts the distinct new
    names. If there is more than one, the rule is ambiguous and its ``new_name`` is null.
    """
    choices = count_distinct("new_name")
    return (
        recodes.filter(col("old_name") != col("new_name"))
        .groupBy("old_name")
        .agg(
            when(choices == 1, F.min("new_name")).alias("new_name"),
            choices.alias("choices"),
        )
    )


def recode_values(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Apply unambiguous rules to ``column`` without chaining them. Other values are unchanged."""
    lookup = (
        where_present(rules, "new_name")
        .select("old_name", "new_name")
        .toDF(column, "_new")
    )
    return (
        join_spread(df, lookup, [column], "left")
        .withColumn(column, coalesce("_new", column))
        .select(*df.columns)
    )


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return the non-canonical spellings of a multi-column name, with their ``row_count``.

    Spellings are grouped if they differ only in case, surrounding spaces or Unicode form. The
    canonical spelling, returned as ``usual``, has the highest row count weighted by ``weight``;
    ties go to the spelling that sorts last.
    """
    norm_cols = {
        f"_folded_{name}": collate(trim(name), "UNICODE_CI") for name in columns
    }
    counts_df = df.groupBy(*columns).agg(F.sum(lit(weight)).alias("row_count"))
    spellings = counts_df.withColumns({**norm_cols, "_own": struct(*columns)})
    canonical = F.max(struct("row_count", "_own"))["_own"].alias("usual")
    return (
        join_null_safe(
            spellings,
            spellings.groupBy(*norm_cols).agg(canonical),
            list(norm_cols),
            "inner",
        )
        .filter(col("_own") != col("usual"))
        .select(*columns, "row_count", "usual")
    )


def suggest_nearest_names(
    df: DataFrame,
    column: str,
    reference_df: DataFrame,
    names_per_block: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Return distinct rows with the nearest ``suggested_name`` to ``column`` and its ``distance``.

    ``reference_df`` has a single column of names. Matching uses Levenshtein distance, ignoring case
    and surrounding spaces; ties go to the name that sorts first. The search is exact: names are
    grouped into blocks of bounded size, each block yields its best match for a row, and the closest
    of those is selected. Input rows are salted, and the blocks are replicated for every salt.
    """

    def normalize(name: str) -> Column:
        return lower(trim(name))

    def score_candidate(candidate: Column) -> Column:
        distance = levenshtein("_comparable", candidate["comparable"])
        return struct(
            distance.alias("distance"), candidate["name"].alias("suggested_name")
        )

    names_df = where_present(reference_df.toDF("name"), "name")
    num_blocks = max(1, math.ceil(names_df.count() / names_per_block))
    candidate = struct("name", normalize("name").alias("comparable"))
    block_id = pmod(F.hash("name"), lit(num_blocks)).alias("_block")
    blocks_df = names_df.groupBy(block_id).agg(collect_set(candidate).alias("_entries"))
    # This stage is CPU-heavy for its input size, so set the partition count instead of using AQE.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = SALTS_PER_TASK * num_partitions
    join_keys = ["_block", "_salt"]
    replicated_df = blocks_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    probe_df = (
        df.withColumn("_comparable", normalize(column))
        .withColumn("_salt", pmod(F.hash(column), lit(num_salts)))
        .withColumn("_block", explode(sequence(lit(0), lit(num_blocks - 1))))
    )
    return (
        probe_df.repartition(num_partitions, *join_keys)
        .join(replicated_df, join_keys, "left")
        .groupBy(*df.columns)
        .agg(F.min(array_min(transform("_entries", score_candidate))).alias("_best"))
        .select(*df.columns, "_best.suggested_name", "_best.distance")
    )
