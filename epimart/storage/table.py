"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failed write
loses the table, and a job cannot overwrite its own input. Here each write goes to a new folder, and
a small numbered JSON manifest then lists the folders that make up the table::

    <table>/write=3f9c.../part-00000-....parquet
    <table>/_versions/00000007.json
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart.functions.names import quoted
from epimart.storage import catalog
from epimart.storage.paths import SharedPath


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``folders`` maps a label, such as a load or a partition value, to its data folder.
    ``last_batch`` is the ID of the last load run or micro-batch committed to the table.
    """

    number: int
    schema: StructType
    folders: Mapping[str, str]
    last_batch: int | None


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(catalog.empty_query(schema))


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    If ``view`` is set to a ``schema.table`` name, every new version is also published to the
    session catalog.
    """

    path: SharedPath
    view: str | None = None

    def newest(self) -> Version | None:
        """Return the latest version, or None if the table does not exist.

        Version numbers are contiguous, so a binary search avoids a directory listing.
        """

        def is_missing(version_number: int) -> bool:
            return not self._record(version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(latest) if latest else None

    def version(self, version_number: int) -> Version:
        manifest = json.loads(self._record(version_number).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            version_number, schema, manifest["folders"], manifest["last_batch"]
        )

    def current(self) -> Version:
        """Return the latest version, raising ``MissingTableError`` if the table does not exist."""
        version = self.newest()
        if version is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return version

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``labels``. Later writes do not affect it."""
        return self.read_version(self.current(), labels)

    def read_version(
        self, version: Version, labels: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given version, optionally only ``labels``. Its folders must still exist."""
        selected = (
            version.folders if labels is None else version.folders.keys() & set(labels)
        )
        folders = sorted((self.path / version.folders[label]).uri for label in selected)
        return self._scan(folders, version.schema)

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write to a new folder, invisible to readers until committed, and return its name."""
        folder = _new_folder_name()
        df.write.parquet((self.path / folder).uri, partitionBy=partition_by)
        return folder

    def adopt(self, source_dir: SharedPath) -> str:
        """Move a folder written by this run into the table, uncommitted, and return its new name.

        A missing folder is treated as an empty write.
        """
        folder = _new_folder_name()
        source_dir.make_folder()
        self.path.make_folder()
        self.path.publish(source_dir, folder)
        return folder

    def read_folder(self, folder: str, schema: StructType) -> DataFrame:
        """Read the output of a single write, whether or not it has been committed."""
        return self._scan([(self.path / folder).uri], schema)

    def partitions(self, folder: str) -> dict[str, str]:
        """Map each partition value of a partitioned write to its subfolder."""
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in (self.path / folder).names()
        }

    def commit(
        self,
        base: Version | None,
        schema: StructType,
        folders: Mapping[str, str],
        batch_id: int | None = None,
    ) -> None:
        """Commit ``folders`` as the table's contents. Fails if ``base`` is no longer current."""
        if batch_id is None and base:
            batch_id = base.last_batch
        manifest = {
            "schema": schema.jsonValue(),
            "folders": dict(folders),
            "last_batch": batch_id,
        }
        manifest_path = self._record(base.number + 1 if base else 1)
        manifest_path.parent.publish_text(json.dumps(manifest), manifest_path.name)
        if self.view:
            self.publish_as(self.view)

    def publish_as(self, view: str) -> None:
        """Point the catalog view ``schema.table`` at the current version of this table."""
        version = self.current()
        if version.folders:
            query = catalog.parquet_query(
                version.schema, self.path, version.folders.values()
            )
        else:
            query = catalog.empty_query(version.schema)
        catalog.publish_view(view, query, home=self.path.parent)

    def superseded(self) -> list[SharedPath]:
        """List data folders not referenced by the current version, for retention cleanup."""
        referenced = {
            folder.partition("/")[0] for folder in self.current().folders.values()
        }
        return [
            self.path / name for name in self.path.names() if name not in referenced
        ]

    def _record(self, version_number: int) -> SharedPath:
        return self.path / "_versions" / f"{version_number:08d}.json"

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.path.spark, schema)
        reader = self.path.spark.read.schema(schema).option("basePath", self.path.uri)
        return reader.parquet(*folders).selectExpr(*map(quoted, schema.names))


def _new_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex[:16]}"
