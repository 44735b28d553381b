"""Daily time series.

A series has one row per key and date, as produced by ``daily_series`` or ``group_max``. Both
pre-aggregate hot keys before the shuffle, so a window partition holds at most one row per calendar
day, regardless of how many reports a key has.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from epimart.operators.aggregates import max_columns, sum_columns
from epimart.operators.columns import where_present

# Once a total reaches this size, a change by this factor between reports is implausible.
SETTLED_TOTAL, FAR_OFF = 50, 5.0
# Each window sorts all rows in its task, and sorting this many takes tens of MB.
ROWS_PER_TASK = 250_000
# Aggregating this many weeks uses about as much memory as buffering the reports of a file split.
WEEKS_PER_TASK = 750_000
# Shuffles with up to this many partitions write rows directly; larger ones buffer and sort them.
BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"
# Number of key hash buckets in which reports are counted to detect hot keys.
KEY_BUCKETS = 1_024


def daily_max(
    reports: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]
) -> DataFrame:
    """Return the maximum of each column per key and non-null date.

    Eagerly counts the reports to choose the number of partitions.
    """
    weekly_df, _ = _pack_weeks(reports, keys, date, columns)
    return _unpack_weeks(weekly_df, keys, date)


def daily_series(
    reports: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``daily_max`` partitioned by key, so that windows need no further shuffle."""
    weekly_df, num_partitions = _pack_weeks(reports, keys, date, columns)
    return _unpack_weeks(weekly_df.repartition(num_partitions, *keys), keys, date)


def estimate_window_partitions(reports: DataFrame) -> int:
    """Estimate the partition count that keeps the number of series rows per task bounded.

    Spark would size partitions by compressed shuffle bytes. A series uses many times that once
    unpacked and sorted, and as much again for each window with a different ordering.
    """
    return _partitions_for_rows(reports.sparkSession, reports.count())


def _partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def _pack_weeks(
    reports: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return daily maxima packed into one row per key and week, and a partition count for them.

    Packing saves space because the keys are larger than the counts. Reports are repartitioned
    before grouping, since map-side aggregation would hold an entry for nearly every row of a file
    split unless the files happen to be sorted.
    """

    def aggregate_day(slot: int) -> Column:
        max_exprs = (
            f"max(if(_slot = {slot}, {c}, NULL)) AS {c}" for c in (date, *columns)
        )
        return expr(f"struct({', '.join(max_exprs)})")

    df, row_count = _preaggregate_hot_keys(reports, keys, date, columns)
    num_partitions = _partitions_for_rows(reports.sparkSession, row_count)
    weekday = pmod(unix_date(date), lit(7))
    week = date_sub(date, weekday)
    weekly_df = (
        df.withColumn("_week", week)
        .repartition(
            _estimate_grouping_partitions(reports, keys, week, num_partitions),
            *keys,
            "_week",
        )
        .withColumn("_slot", weekday)
        .groupBy(*keys, "_week")
        .agg(array(*map(aggregate_day, range(7))).alias("_days"))
    )
    return weekly_df, num_partitions


def _estimate_grouping_partitions(
    reports: DataFrame, keys: Sequence[str], week: Column, max_partitions: int
) -> int:
    """Choose the grouping partition count, going below ``max_partitions`` if that saves memory.

    Above the bypass merge threshold, a scan task buffers every report in its file split. An
    aggregation task holds only one entry per key and week, so fewer, larger partitions use less
    memory, up to ``WEEKS_PER_TASK``.
    """
    sc = reports.sparkSession.sparkContext
    bypass_threshold = int(sc.getConf().get(BYPASS_MERGE_THRESHOLD_KEY, "200"))
    if not sc.defaultParallelism <= bypass_threshold < max_partitions:
        return max_partitions
    num_groups = reports.agg(approx_count_distinct(xxhash64(*keys, week))).first()[0]
    return (
        bypass_threshold
        if num_groups <= bypass_threshold * WEEKS_PER_TASK
        else max_partitions
    )


def _preaggregate_hot_keys(
    reports: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the reports with hot keys pre-aggregated by day, and the original row count."""
    df = reports.select(*keys, date, *columns)
    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    threshold = 2 * row_count / KEY_BUCKETS + ROWS_PER_TASK
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]:
        is_hot = bucket.isin(hot_buckets)
        daily_df = (
            df.filter(is_hot)
            .groupBy(*keys, unix_date(date))
            .agg(*max_columns(date, *columns))
        )
        df = df.filter(~is_hot).union(daily_df.select(*df.columns))
    return df, row_count


def _unpack_weeks(weekly_df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    return where_present(weekly_df.select(*keys, inline("_days")), date)


def timeline(keys: Sequence[str], date: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by date."""
    return Window.partitionBy(*keys).orderBy(date)


def _descending_window(keys: Sequence[str], date: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc(date))


def cumulative_window(keys: Sequence[str], date: str) -> WindowSpec:
    """Return a window over a key's rows up to and including the current row."""
    return timeline(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def date_range_window(
    keys: Sequence[str], date: str, start: int, end: int
) -> WindowSpec:
    """Return a window over a key's rows dated ``start`` to ``end`` days after the current row."""
    return Window.partitionBy(*keys).orderBy(unix_date(date)).rangeBetween(start, end)


def has_previous_day(keys: Sequence[str], date: str) -> Column:
    """Check whether the key has a row for the previous calendar day; null on its first row."""
    return datediff(date, lag(date).over(timeline(keys, date))) == 1


def change_since_previous(
    keys: Sequence[str], date: str, total: str, newest_first: bool = False
) -> Column:
    """Return the difference from the key's previous non-null total, across any date gap.

    ``newest_first`` gives the same values, and saves a sort after ``lower_to_later_values``.
    """
    offset_fn, window_fn = (
        ("lead", _descending_window) if newest_first else ("lag", timeline)
    )
    return col(total) - expr(f"{offset_fn}({total}) IGNORE NULLS").over(
        window_fn(keys, date)
    )


def daily_change_raw(
    series: DataFrame, keys: Sequence[str], date: str, total: str, into: str
) -> DataFrame:
    """Add the day-over-day change in a total; null unless both days have a value."""
    delta = col(total) - lag(total).over(timeline(keys, date))
    return series.withColumn(into, when(has_previous_day(keys, date), delta))


def weekly_changes(
    series: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    date: str,
    changes: Mapping[str, str],
) -> DataFrame:
    """Sum the changes in each key's totals per group and ``week_start`` (Monday).

    ``changes`` maps each total column to its output column. A change across a gap is assigned to
    the week of the later date, and a key's first value does not count as a change.
    """
    deltas = {
        into: change_since_previous(keys, date, total)
        for total, into in changes.items()
    }
    return (
        where_present(series.withColumns(deltas), *deltas)
        .groupBy(*group_keys, trunc(date, "week").alias("week_start"))
        .agg(*sum_columns(*deltas))
    )


def drop_isolated_errors(
    series: DataFrame, keys: Sequence[str], date: str, total: str
) -> DataFrame:
    """Drop isolated outliers: totals below the previous value or above the next one.

    Such a row is treated as a swapped value or typo if its neighbours are non-decreasing; a
    sustained decrease is a revision and is kept. The last total has no next value, so it is dropped
    only if it differs from the previous one by roughly an order of magnitude.
    """
    value, window = col(total), timeline(keys, date)
    prev_total = lag(total).over(window)
    next_total = lead(total).over(window)
    is_isolated = (prev_total <= next_total) & ~value.between(prev_total, next_total)
    is_extreme = (prev_total >= SETTLED_TOTAL) & ~value.between(
        prev_total / FAR_OFF, prev_total * FAR_OFF
    )
    is_error = when(next_total.isNull(), is_extreme).otherwise(is_isolated)
    return (
        series.withColumn("_is_error", is_error)
        .filter("_is_error IS NOT TRUE")
        .drop("_is_error")
    )


def lower_to_later_values(
    series: DataFrame, keys: Sequence[str], date: str, total: str, into: str
) -> DataFrame:
    """Add the minimum total reported on or after each day, giving a non-decreasing series."""
    window = _descending_window(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.withColumn(into, F.min(total).over(window))


def complete_calendar(
    series: DataFrame, keys: Sequence[str], date: str, until: Column | None = None
) -> DataFrame:
    """Fill each key's missing dates with null-valued rows, up to its last date or ``until``."""
    next_date = lead(date).over(timeline(keys, date))
    end_date = coalesce(date_sub(next_date, 1), col(date) if until is None else until)
    offset = col("_offset")

    def fill_column(name: str) -> Column:
        if name in keys:
            return col(name)
        value = date_add(date, offset) if name == date else when(offset == 0, col(name))
        return value.alias(name)

    return (
        series.withColumn("_span", datediff(end_date, date))
        .withColumn("_offset", explode(sequence(lit(0), "_span")))
        .select(*map(fill_column, series.columns))
    )


def spread_over_gaps(
    series: DataFrame,
    keys: Sequence[str],
    date: str,
    total: str,
    into: str,
    trim: bool = True,
) -> DataFrame:
    """Add daily changes by linearly interpolating between each key's non-null totals.

    The change between two totals is divided evenly over the days after the earlier one, up to and
    including the later one. The first day's change is null. Days before the first total or after
    the last also have a null change, and are dropped unless ``trim`` is false.
    """
    window = timeline(keys, date)
    observation = when(col(total).isNotNull(), struct(date, total))
    before, after = col("_before"), col("_after")
    is_between_totals = coalesce("_before", "_known").isNotNull() & after.isNotNull()
    return (
        complete_calendar(series, keys, date)
        .withColumn("_known", observation)
        .withColumns(
            {
                "_before": expr("lag(_known) IGNORE NULLS").over(window),
                "_after": coalesce(
                    "_known", expr("lead(_known) IGNORE NULLS").over(window)
                ),
            }
        )
        .filter(is_between_totals if trim else lit(True))
        .withColumn(
            into, (after[total] - before[total]) / datediff(after[date], before[date])
        )
        .drop("_known", "_before", "_after")
    )


def smooth_7day(
    series: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    into: str,
    days: int = 7,
) -> DataFrame:
    """Add a trailing moving average over the last ``days`` days, ignoring missing values."""
    window = date_range_window(keys, date, 1 - days, 0)
    # Unlike avg, sum is exact for integers, so a huge typo and its correction cancel out.
    mean = try_divide(F.sum(value).over(window), count(value).over(window))
    return series.withColumn(into, mean)


def as_changes(
    series: DataFrame, keys: Sequence[str], date: str, totals: Sequence[str]
) -> DataFrame:
    """Convert totals to deltas. The first value is kept, so the deltas sum to the last total."""
    return series.withColumns(
        {
            name: coalesce(change_since_previous(keys, date, name), name)
            for name in totals
        }
    )


def accumulate(
    changes: DataFrame,
    keys: Sequence[str],
    date: str,
    totals: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Convert deltas to running totals for every calendar day; null before the first delta."""
    return complete_calendar(changes, keys, date, until).withColumns(
        {name: F.sum(name).over(cumulative_window(keys, date)) for name in totals}
    )


def carried_totals(
    series: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    date: str,
    totals: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Sum cumulative totals per group and day, forward-filling each member's last known value.

    Member deltas are summed per day and then accumulated. This is equivalent to forward-filling
    every member, but needs a daily row only per group rather than per member.
    """
    changes = (
        as_changes(series, keys, date, totals)
        .groupBy(*group_keys, date)
        .agg(*sum_columns(*totals))
    )
    return accumulate(changes, group_keys, date, totals, until).fillna(0, list(totals))


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: str, continues_run: Column, into: str
) -> DataFrame:
    """Assign 1-based run IDs per key. A new run starts wherever ``continues_run`` is not true."""
    start_flag = when(continues_run, 0).otherwise(1)
    return df.withColumn(into, start_flag).withColumn(
        into, F.sum(into).over(cumulative_window(keys, order_by))
    )
