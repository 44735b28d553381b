"""Export file formats."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


JSON_LINES = FileFormat("json")

# Spark's defaults would trim values, escape quotes with a backslash and drop microseconds.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV = FileFormat(
    "csv",
    # Cap the records per file because multiline CSV is not splittable on read.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "2000000"},
    # Unquoted empty fields always read as null. A nullValue that never occurs in the data preserves
    # quoted "" as an empty string.
    read_options={**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)

GZIPPED_CSV = replace(CSV, write_options={**CSV.write_options, "compression": "gzip"})
