"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from epimart.schemas import INPUT_TABLES
from tests.support import add_rows

NON_NULL_COLUMNS = {
    "global_cases": {"report_date"},
    "case_series": {"metric", "series_scope"},
    "dose_records": {"dose_id", "received_at"},
    "state_codes": {"country_region"},
    "location_population": {"location"},
    "country_lookup": {"row_no"},
}
TABLES_WITHOUT_DUPLICATES = {"staged_lines", "location_population", "country_lookup"}
# To simulate skew, a third of each table's rows get the same values in these columns.
HOT_KEYS = {
    "global_cases": ("country_region", "province_state", "admin2"),
    "country_vaccinations": ("location",),
    "dose_records": ("person_id", "site_id"),
}
EDGE_CASE_FIELDS = (
    "",
    '""',
    " 7",
    "7.00",
    "1e3",
    "NaN",
    '"a,""b"""',
    "9" * 20,
    "2021-02-30",
    "2021-1-5",
)


def write_messy_copy(source_dir: str, data_dir: Path, seed: int = 7) -> None:
    """Copy every input table with extra nulls, swapped values, hot keys and duplicate rows."""
    rng = random.Random(seed)
    for table in INPUT_TABLES:
        rows = pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()
        if table == "dose_records":
            # Records sharing a dose_id must stay identical, so add duplicates only after corruption.
            rows = list({row["dose_id"]: row for row in rows}.values())
        if table == "staged_lines":
            _corrupt_lines(rows, rng)
        else:
            _corrupt_values(rows, NON_NULL_COLUMNS.get(table, set()), rng)
        hot_key_values = {column: rows[0][column] for column in HOT_KEYS.get(table, ())}
        for row in rng.sample(rows, len(rows) // 3):
            row.update(hot_key_values)
        if table not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        add_rows(data_dir, table, rows[::2])
        add_rows(data_dir, table, rows[1::2])


def _corrupt_values(
    rows: list[dict], protected_columns: set[str], rng: random.Random
) -> None:
    for row in rows:
        for column in sorted(row.keys() - protected_columns):
            draw = rng.random()
            if draw < 0.02:
                row[column] = None
            elif draw < 0.04:
                row[column] = rng.choice(rows)[column]
            elif draw < 0.05 and isinstance(row[column], str):
                row[column] = rng.choice(["", f" {row[column]}", row[column].upper()])


def _corrupt_lines(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        if row["line_no"] > 1 and '"' not in row["line_text"] and rng.random() < 0.2:
            fields = row["line_text"].split(",")
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            row["line_text"] = ",".join(fields)
