"""Joins between fact tables and lookup tables.

Lookups grow with the facts, so their size is checked before broadcasting. Use ``join_spread`` for
raw facts, which can be arbitrarily skewed. Facts already aggregated to one row per key or day have
no hot keys, and a regular join can reuse their partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    last,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from epimart.functions.names import quoted
from epimart.operators.aggregates import count_rows, group_max
from epimart.operators.columns import union_by_name, where_present
from epimart.storage.scratch import checkpoint_result

BROADCAST_LIMIT_BYTES = 32 << 20
# Rows are counted per hash bucket of the join key, and salts are allocated by bucket size.
BUCKETS = 65_536
SALTS = 8_192
# Each salt replicates the key's lookup rows, which does not pay off for fewer fact rows than this.
ROWS_PER_SALT = 500


def join_spread(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run a skew-resistant inner, left, semi or anti join.

    Broadcast the lookup if it fits within ``limit_bytes``, to avoid shuffling the facts. Otherwise,
    fall back to ``join_salted``. The size check scans the lookup an extra time, so materialize an
    expensive lookup with ``checkpoint_result`` first.
    """
    if _fits_broadcast(lookup, limit_bytes):
        return _join(facts, broadcast(lookup), keys, how, null_safe)
    return join_salted(facts, lookup, keys, how, null_safe=null_safe)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join, for a lookup that is comparable in size to the facts.

    Facts with hot keys are salted by input partition ID, which also separates exact duplicates, and
    their lookup rows are replicated for every salt. If given, ``counted`` is used to detect hot
    keys; it should have the same keys as the facts and be cheaper to scan.
    """
    num_salts = _salt_count(facts if counted is None else counted, keys)
    salted_df = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(salted_df, replicated_df, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of the left side.

    If ``tasks`` is set, both sides use that many partitions regardless of their compressed size.
    """
    if tasks is None:
        return _join(left, right, keys, how, null_safe=True)
    # Struct equality also treats null fields as equal and, unlike <=>, reuses this partitioning.
    left, right = (
        df.withColumn("_keys", struct(*keys)).repartition(tasks, "_keys")
        for df in (left, right)
    )
    return _join(left, right.drop(*keys).hint("merge"), ["_keys"], how).drop("_keys")


def enrich_inner(
    facts: DataFrame, dimension: DataFrame, key: str, dimension_key: str | None = None
) -> DataFrame:
    """Inner join to a dimension. Unmatched facts are dropped; duplicate dimension keys fan out."""
    lookup = dimension.withColumnRenamed(dimension_key or key, key)
    return join_spread(facts, lookup, [key], "inner")


def lookup_left(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    default: str | None = None,
    hot_keys: bool = False,
) -> DataFrame:
    """Left join to a lookup, filling nulls in the added string columns with ``default`` if given.

    Set ``hot_keys`` if the number of facts per key is unbounded.
    """
    joined_df = (join_spread if hot_keys else _join)(facts, lookup, keys, "left")
    lookup_cols = [name for name in lookup.columns if name not in keys]
    return joined_df if default is None else joined_df.fillna(default, lookup_cols)


def unmatched_rows(
    facts: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Return the facts with no match in the lookup, including those with a null key."""
    return join_spread(
        facts, lookup.select(lookup_key or key).toDF(key), [key], "left_anti"
    )


def missing_keys(
    facts: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Return the distinct non-null fact keys missing from the lookup, with their ``row_count``."""
    lookup_keys_df = lookup.select(lookup_key or key).toDF(key)
    return count_rows(where_present(facts, key), key).join(
        lookup_keys_df, key, "left_anti"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time: str, keep_null_keys: bool = False
) -> DataFrame:
    """Return the latest rows per key, including ties and duplicates. Null times are dropped.

    The maximum time per key is aggregated and joined back. A ranking window would send all of a
    key's tied rows to one task, and their number is unbounded.
    """
    valid_df = where_present(df, time, *([] if keep_null_keys else keys))
    max_times_df = checkpoint_result(group_max(valid_df, keys, [time]))
    return join_spread(
        valid_df, max_times_df, [*keys, time], "left_semi", null_safe=True
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    history_time: str,
) -> DataFrame:
    """Join each fact to its key's latest ``history`` row at or before its time, with no age limit.

    ``history`` must have one row per key and time. Both sides are unioned and forward-filled per
    key, which avoids joining each fact to its entire history.
    """
    history_cols = [name for name in history.columns if name not in keys]
    entries_df = where_present(history, *keys, history_time).select(
        *keys, col(history_time).alias(time), struct(*history_cols).alias("_entry")
    )
    is_fact = col("_entry").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([facts, entries_df])
        .withColumn("_last", last("_entry", ignorenulls=True).over(window))
        .filter(is_fact)
        .select(*facts.columns, "_last.*")
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, returning the left columns in order, then the right non-key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _fits_broadcast(lookup: DataFrame, limit_bytes: int) -> bool:
    """Check that broadcasts are enabled and the lookup, cast to strings, fits within the limit.

    Spark's size estimate is unreliable here: it uses the full table size for a filtered lookup,
    and the on-disk size for a highly compressed one.
    """
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    size_bytes = lookup.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def _salt_count(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count per key (1 unless it is hot). Collects at most ``BUCKETS`` counts."""
    keys_sql = ", ".join(f"string({quoted(key)})" for key in keys)
    bucket = f"pmod(xxhash64({keys_sql}), {BUCKETS})"
    bucket_sizes = dict(facts.groupBy(expr(bucket)).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = defaultdict(list)
    for bucket_id, size in bucket_sizes.items():
        if (num_salts := math.ceil(size / max(total_rows / SALTS, ROWS_PER_SALT))) > 1:
            hot_buckets[num_salts].append(str(bucket_id))
    cases = (
        when(expr(f"{bucket} IN ({', '.join(hot_buckets[n])})"), n) for n in hot_buckets
    )
    return coalesce(*cases, lit(1))
