"""Export directories for non-Spark consumers. Each contains only the current files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from epimart.storage.formats import FileFormat
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import temporary_folder

SUPERSEDED = "_superseded"


@contextmanager
def replacing(
    folder: SharedPath, attic: SharedPath | None = None
) -> Iterator[SharedPath]:
    """Yield a hidden temporary directory that replaces ``folder`` when the block succeeds.

    Until then, readers see the previous files. These are moved to the archive directory ``attic``,
    which defaults to a hidden sibling of ``folder``. The swap takes two renames, and ``folder``
    briefly does not exist between them.
    """
    with temporary_folder(folder.parent) as temp_dir:
        yield temp_dir
        if folder.exists():
            attic = attic or folder.parent / SUPERSEDED
            attic.make_folder()
            attic.publish(folder, f"{folder.name}-{uuid.uuid4().hex[:16]}")
        folder.parent.publish(temp_dir, folder.name)


@dataclass(frozen=True)
class Export:
    """A directory of text files at a stable path."""

    path: SharedPath
    file_format: FileFormat

    def create(self, df: DataFrame) -> None:
        """Write ``df`` to the export directory, which must not already exist."""
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.save(self.path.uri)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the export with ``df`` and return a DataFrame over the written files."""
        with replacing(self.path) as temp_dir:
            Export(temp_dir, self.file_format).create(df)
        return self.read(df.schema)

    def add_run(self, df: DataFrame, run_id: int) -> None:
        """Write the partition for a load run, replacing output from any earlier attempt."""
        with replacing(
            self.path / f"load_run={run_id}", self.path.parent / SUPERSEDED
        ) as temp_dir:
            Export(temp_dir, self.file_format).create(df)

    def read(self, schema: StructType) -> DataFrame:
        reader = self.path.spark.read.format(self.file_format.name).schema(schema)
        options = {**self.file_format.read_options, "recursiveFileLookup": "true"}
        return reader.options(**options).load(self.path.uri)
