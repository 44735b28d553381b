"""Parse numbered CSV lines into typed rows and validate each line.

The input has ``feed``, ``file_path``, ``line_no`` and ``line_text`` columns, with any row order and
partitioning. Lines are parsed within their existing partitions; only headers are shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from epimart.functions.fields import (
    has_unclosed_quote,
    clean_header,
    clean_line,
    split_fields,
)
from epimart.functions.names import quoted
from epimart.functions.parsing import parse_value, strip_thousands_separators
from epimart.operators.joins import join_spread
from epimart.schemas import COUNT, DATE, SMALL_COUNT, TEXT, TIME
from epimart.sources.feeds import CsvFormat, Feed, FieldCountPolicy
from epimart.storage.scratch import checkpoint_result

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"
# Rejection reasons, in order of precedence.
REJECT_REASONS = BAD_QUOTE, BAD_FIELD_COUNT, BAD_VALUE = (
    "bad_quote",
    "bad_field_count",
    "bad_value",
)


def parse_lines(
    lines: DataFrame, feed: Feed, headers: DataFrame | None = None
) -> DataFrame:
    """Add the feed's typed columns and a ``verdict`` to each line.

    The verdict is ``loaded``, ``skipped`` for a header or blank line, or one of ``REJECT_REASONS``.
    ``headers`` is an optional copy of the lines from which the header rows are cheaper to read.
    """
    raw_values = _raw_field_columns(feed)
    typed_columns = {
        column.name: parse_value(raw_value, column.dataType, feed.time_formats)
        for column, raw_value in zip(feed.schema, raw_values)
    }
    # Including a higher-order function makes Spark generate many small methods for the conversions.
    # For a wide feed, a single fused method is too large to JIT-compile and runs much slower.
    non_empty_count = size(F.filter(array(*raw_values), lambda value: value != ""))
    parsed_count = expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in typed_columns)
    )
    verdict = _classify_line([feed], has_misfit=parsed_count < col("_given"))
    # The generator blocks predicate pushdown. If pushed below the parsing, a filter on the verdict
    # would split the line again for every field it references.
    result = inline(
        array(struct(*map(quoted, typed_columns), verdict.alias("verdict")))
    )
    parsed = _bind_fields(lines, [feed], headers).withColumns(
        {**typed_columns, "_given": non_empty_count}
    )
    return parsed.select(*lines.columns, result)


def classify_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add only the ``verdict`` column of ``parse_lines``, for multiple feeds in a single pass."""
    parse_specs = list(
        dict.fromkeys(spec for feed in feeds for spec in _column_parse_args(feed))
    )

    def is_invalid_value(raw_value: Column, spec_index: Column) -> Column:
        checks = (
            when(spec_index == i, parse_value(raw_value, *spec).isNull())
            for i, spec in enumerate(parse_specs)
        )
        return (raw_value != "") & coalesce(*checks)

    raw_values = _dispatch_by_feed(feeds, lambda feed: array(*_raw_field_columns(feed)))
    spec_indices = _dispatch_by_feed(
        feeds,
        lambda feed: lit(
            [parse_specs.index(spec) for spec in _column_parse_args(feed)]
        ),
    )
    has_invalid_value = array_contains(
        zip_with(raw_values, spec_indices, is_invalid_value), True
    )
    feed_lines = lines.filter(col("feed").isin([feed.name for feed in feeds]))
    verdict = explode(array(_classify_line(feeds, col("_misfit")))).alias("verdict")
    return (
        _bind_fields(feed_lines, feeds)
        .withColumn("_misfit", has_invalid_value)
        .select(*lines.columns, verdict)
    )


def accepted_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from the lines that passed validation."""
    return parsed.filter(col("verdict") == LOADED).selectExpr(*map(quoted, columns))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their feed, file path, line number, text and reason."""
    return parsed.filter(col("verdict").isin(*REJECT_REASONS)).selectExpr(
        "feed", "file_path", "line_no", "line_text", "verdict AS reason"
    )


def audit_by_file(parsed: DataFrame) -> DataFrame:
    """Count the lines read, loaded and rejected (by reason) for each file."""
    verdict = col("verdict")
    return parsed.groupBy("file_path", "feed").agg(
        count_if(verdict != SKIPPED).alias("lines_read"),
        count_if(verdict == LOADED).alias("lines_loaded"),
        *(count_if(verdict == reason).alias(reason) for reason in REJECT_REASONS),
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Prepare classified lines for writing by adding ``reason`` and ``outcome`` columns.

    The outcome is ``loaded``, ``skipped`` or ``rejected``. ``line_no`` and ``line_text`` are set to
    null unless the line was rejected.
    """
    is_rejected = col("verdict").isin(*REJECT_REASONS)
    return parsed.withColumns(
        {
            **{name: when(is_rejected, col(name)) for name in ("line_no", "line_text")},
            "reason": col("verdict"),
            "outcome": when(is_rejected, REJECTED).otherwise(col("verdict")),
        }
    )


def join_by_file(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Join lines to per-file metadata on ``file_path``, avoiding skew from large files."""
    return join_spread(lines, files, ["file_path"], how)


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file, with its cleaned text in a ``header`` column."""
    first_lines = lines.filter(col("line_no") == 1)
    return first_lines.withColumn("header", clean_header(col("line_text")))


def files_with_unknown_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the files that have header columns outside the feed's schema, with those names."""
    unknown_columns = array_except(
        _header_names(feed.csv_format), lit(feed.schema.names)
    )
    files = file_headers(lines).select(
        "file_path", unknown_columns.alias("unknown_columns")
    )
    return files.filter(size("unknown_columns") > 0)


def _bind_fields(
    lines: DataFrame, feeds: Sequence[Feed], headers: DataFrame | None = None
) -> DataFrame:
    """Add ``_text``, ``_fields``, ``_width`` (expected field count) and the file's layout."""

    def split_line(feed: Feed) -> Column:
        return split_fields(
            col("_text"), feed.csv_format.separator, feed.csv_format.quoting
        )

    def get_expected_field_count(feed: Feed) -> Column:
        if feed.csv_format.header_names:
            return coalesce("_header_width", lit(0))
        return lit(len(feed.schema))

    header_mapped_feeds = [feed for feed in feeds if feed.csv_format.header_names]
    if header_mapped_feeds:
        layouts = _resolve_file_layouts(
            lines if headers is None else headers, header_mapped_feeds
        )
        lines = join_by_file(
            lines, checkpoint_result(layouts.hint("rebalance")), "left"
        )
    dialects = {(feed.csv_format.separator, feed.csv_format.quoting) for feed in feeds}
    return (
        lines.withColumn("_text", clean_line(col("line_text")))
        .withColumn(
            "_fields",
            _dispatch_by_feed(feeds if len(dialects) > 1 else feeds[:1], split_line),
        )
        .withColumn("_width", _dispatch_by_feed(feeds, get_expected_field_count))
    )


def _resolve_file_layouts(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each file's header field count and each expected column's index (-1 if missing)."""
    expected_names = _dispatch_by_feed(
        feeds, lambda feed: lit(_expected_column_names(feed))
    )
    positions = transform(
        expected_names, lambda name: (array_position("_names", name) - 1).cast("int")
    )
    return (
        file_headers(lines.filter(col("feed").isin([feed.name for feed in feeds])))
        .withColumn(
            "_names",
            _dispatch_by_feed(feeds, lambda feed: _header_names(feed.csv_format)),
        )
        .withColumns({"_header_width": size("_names"), "_positions": positions})
        .select("file_path", "_header_width", "_positions")
    )


def _header_names(csv_format: CsvFormat) -> Column:
    names = split_fields(col("header"), csv_format.separator, csv_format.quoting)
    return transform(names, lambda name: csv_format.header_names(name))


def _expected_column_names(feed: Feed) -> list[str]:
    return [*feed.schema.names, *feed.former_names.values()]


def _raw_field_columns(feed: Feed) -> list[Column]:
    """Extract each feed column's raw string from ``_fields``, or null if the field is missing."""

    def build_field_sql(name: str) -> str:
        index = _expected_column_names(feed).index(name)
        position = f"_positions[{index}]" if feed.csv_format.header_names else index
        field_sql = f"get(_fields, {position})"
        former_name = feed.former_names.get(name)
        return (
            f"if({field_sql} <> '', {field_sql}, {build_field_sql(former_name)})"
            if former_name
            else field_sql
        )

    def normalize_value(value: Column, data_type: DataType) -> Column:
        if feed.csv_format.null_words and data_type != TEXT:
            value = when(~value.isin(*feed.csv_format.null_words), value)
        has_thousands_separators = feed.csv_format.grouped_digits and data_type in (
            COUNT,
            SMALL_COUNT,
        )
        return strip_thousands_separators(value) if has_thousands_separators else value

    return [
        normalize_value(expr(build_field_sql(column.name)), column.dataType)
        for column in feed.schema
    ]


def _classify_line(feeds: Sequence[Feed], has_misfit: Column) -> Column:
    field_count_diff = size("_fields") - col("_width")
    violation_by_policy = {
        FieldCountPolicy.EXACT: field_count_diff != 0,
        FieldCountPolicy.NO_EXTRA: field_count_diff > 0,
    }
    field_count_violations = [
        col("feed").isin([f.name for f in feeds if f.csv_format.field_count is policy])
        & is_violated
        for policy, is_violated in violation_by_policy.items()
    ]
    return (
        when((col("line_no") == 1) | (col("_text") == ""), SKIPPED)
        .when(
            col("feed").isin([feed.name for feed in feeds if feed.csv_format.quoting])
            & has_unclosed_quote(col("_text")),
            BAD_QUOTE,
        )
        .when(reduce(or_, field_count_violations), BAD_FIELD_COUNT)
        .when(has_misfit, BAD_VALUE)
        .otherwise(LOADED)
    )


def _column_parse_args(feed: Feed) -> list[tuple]:
    """Return the data type and time formats to pass to ``parse_value`` for each column."""
    data_types = (column.dataType for column in feed.schema)
    return [
        (data_type, feed.time_formats if data_type in (DATE, TIME) else ())
        for data_type in data_types
    ]


def _dispatch_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    """Return a column that selects the expression matching each line's feed."""
    if len(feeds) == 1:
        return build_expr(feeds[0])
    return coalesce(
        *(when(col("feed") == feed.name, build_expr(feed)) for feed in feeds)
    )
