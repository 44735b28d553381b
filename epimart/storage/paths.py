"""Paths on any file system that Spark can write to."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible from every node in the cluster.

    Intended for metadata operations only; data is always read and written by Spark. No method
    deletes or overwrites a file.
    """

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Self:
        return type(self)(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def absolute(self) -> Self:
        """Return the fully qualified path, with a scheme and no relative components."""
        file_system, path = self.hadoop()
        return type(self)(self.spark, file_system.makeQualified(path).toString())

    def is_inside(self, folder: Self) -> bool:
        """Return whether this path is ``folder`` or one of its descendants."""
        self_uri, folder_uri = (
            path.absolute().uri.rstrip("/") + "/" for path in (self, folder)
        )
        return self_uri.startswith(folder_uri)

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, except those Spark treats as hidden."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self) -> Self:
        """Return a unique hidden path in this directory to write to and pass to ``publish``."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish(self, source: Self, name: str) -> None:
        """Atomically rename ``source`` to ``name`` in this directory. The target must not exist."""
        file_system, target = (self / name).hadoop()
        if file_system.exists(target) or not file_system.rename(
            source.hadoop()[1], target
        ):
            raise FileExistsError(
                f"{self / name} was written by another run in the meantime"
            )

    def publish_text(self, text: str, name: str) -> None:
        """Atomically write a small text file to this directory."""
        temp_file = self.draft()
        file_system, path = temp_file.hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_file, name)

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
