"""Test helpers for building input tables, running SQL definitions and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epimart.schemas import INPUT_TABLES


def sample_dir(size: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def day(number: int, month: int = 1) -> datetime.date:
    """Return the date for a 1-based day of a month in 2021. Overflow rolls into later months."""
    return datetime.date(2021, month, 1) + datetime.timedelta(days=number - 1)


def make_timestamp(
    number: int, hour: int = 0, minute: int = 0, month: int = 1
) -> datetime.datetime:
    return datetime.datetime.combine(day(number, month), datetime.time(hour, minute))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def arrow_schema(table_name: str) -> pa.Schema:
    if INPUT_TABLES[table_name]:
        return to_arrow_schema(INPUT_TABLES[table_name])
    return pq.ParquetDataset(
        Path(sample_dir("sf0.001"), f"{table_name}.parquet")
    ).schema


def add_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to an input table as one Parquet file. Omitted columns are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), arrow_schema(table_name))
    # Write, then rename, so that a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def make_staged_lines(
    path: str,
    lines: Sequence[str],
    file_date: datetime.date = day(1, 4),
    landed_at: datetime.datetime = make_timestamp(2, month=4),
) -> list[dict]:
    """Build ``staged_lines`` rows for a file. The first path segment is the feed name."""
    file_metadata = {
        "file_path": path,
        "feed": path.split("/")[0],
        "file_date": file_date,
    }
    return [
        {**file_metadata, "landed_at": landed_at, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*column_values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            _sort_key(0 if isinstance(value, float) else value) for value in row
        ]
        return exact_keys, [
            f"{value:+.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float errors."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return 1, repr(value) if isinstance(value, list | dict) else value


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
