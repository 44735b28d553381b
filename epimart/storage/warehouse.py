"""Directory layout for all job outputs."""

import re
import uuid

from pyspark.sql import SparkSession

from epimart.storage.export import SUPERSEDED, Export
from epimart.storage.formats import CSV, FileFormat
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import new_scratch_folder
from epimart.storage.table import Table

TABLE_AREAS = ("loaded", "curated", "serving", "quarantine", "audit")


class Warehouse:
    """A root folder with one subfolder per output type.

    If ``root`` is omitted, the warehouse is a new folder under ``spark.checkpoint.dir``, which is
    suitable for trial runs. Incremental jobs must use the same root on every run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = (
            SharedPath(spark, str(root)) if root else new_scratch_folder(spark)
        ).absolute()
        self.stages = self.root / "stages"
        self.checkpoints = self.root / "checkpoints"
        self.runs = self.root / "runs"
        self.exports = self.root / "exports"

    def loaded(self, name: str) -> Table:
        """Return a table of typed but otherwise untransformed feed records."""
        return Table(self.root / "loaded" / name)

    def curated(self, name: str) -> Table:
        """Return a derived table for downstream jobs and analysts."""
        return Table(self.root / "curated" / name)

    def serving(self, name: str) -> Table:
        """Return a dashboard table that is published to the catalog on every commit."""
        return Table(
            self.root / "serving" / name, view=self.catalog_name("serving", name)
        )

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected records and their rejection reasons."""
        return Table(self.root / "quarantine" / name)

    def audit(self, name: str) -> Table:
        """Return a table of a job's counts, audit findings and error metrics."""
        return Table(self.root / "audit" / name)

    def export(self, name: str, file_format: FileFormat = CSV) -> Export:
        """Return a text file export for consumers outside Spark."""
        return Export(self.exports / name, file_format)

    def superseded_exports(self) -> list[SharedPath]:
        """List exports replaced by newer ones, for retention cleanup."""
        archive_dir = self.exports / SUPERSEDED
        return [archive_dir / name for name in archive_dir.names()]

    def new_model_path(self, name: str) -> SharedPath:
        """Return a unique path for a trained model, so earlier models are not overwritten."""
        return self.root / "models" / name / uuid.uuid4().hex[:16]

    def catalog_name(self, area: str, name: str) -> str:
        """Return ``<root folder>_<area>.<name>``, so several warehouses can share a catalog."""
        prefix = re.sub(r"[^a-z0-9]+", "_", self.root.name.lower())
        return f"{prefix}_{area}.{name}"

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        folders = [self.root / area for area in TABLE_AREAS]
        tables = [Table(folder / name) for folder in folders for name in folder.names()]
        return [table for table in tables if table.newest()]

    def publish(self) -> None:
        """Register every table in the catalog. Required for sessions without a metastore."""
        for table in self.tables():
            table.publish_as(self.catalog_name(table.path.parent.name, table.path.name))
