"""Staging area that loads read from. Raw files are gzipped but otherwise unchanged.

File metadata is encoded in the partition directories, so reading the stage requires no join::

    generation=000001/landing=000003/feed=.../folder=.../file_date=.../first_line=1/name=.../*.gz

Each source file normally becomes one gzip file. Because gzip is not splittable, very large files
are split on line boundaries into parts that separate tasks write and read. Concatenating the parts
in ``first_line`` order yields a valid gzip of the whole file, which is what ``WholeFileStage``
stores.

The rare path that is too long for a directory name is staged under its digest, and the original
path is saved in a lookup table.
"""

import gzip
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    concat,
    count,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from epimart.operators.aggregates import sum_columns
from epimart.operators.recoding import recode_values
from epimart.operators.series import cumulative_window, timeline
from epimart.schemas import COUNT, TEXT, schema_of
from epimart.sources.lines import join_by_file
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import temporary_folder
from epimart.storage.table import empty_frame

LOADABLE_PATH_PATTERN = r".*\.csv"
ANY_PATH_PATTERN = r".*"

_PARTITION_COLUMNS = ("feed", "folder", "file_date", "first_line", "name")
_PART_PATH_PATTERN = (
    "".join(f"/{column}=([^/]*)" for column in _PARTITION_COLUMNS) + r"/[^/]*\z"
)
_PART_SCHEMA = schema_of(stored_path=TEXT, gzip_bytes=COUNT, content=TEXT)
_EMPTY_GZIP = gzip.compress(b"", mtime=0)
_MAX_NAME_BYTES = 240
_DIGEST_FOLDER = "long-path"


@dataclass(frozen=True)
class Stage:
    """A staging area on shared storage. The line and byte limits bound each task's I/O."""

    path: SharedPath
    lines_per_part: int = 250_000
    bytes_per_part: int = 16 << 20

    def reset(self) -> None:
        """Start a new, empty generation. Files in earlier generations are no longer staged."""
        (
            self.path / f"generation={_max_folder_number(self.path) + 1:06d}"
        ).make_folder()

    def land(self, lines: DataFrame) -> None:
        """Atomically add the files that are not already staged."""
        generation = self._generation()
        if (staged_files := self.file_paths()) is not None:
            lines = join_by_file(lines, staged_files, "left_anti")
            if lines.isEmpty():
                return
        with temporary_folder(generation) as landing_dir:
            writer = self._in_parts(lines).write.partitionBy(*_PARTITION_COLUMNS)
            writer.text(landing_dir.uri, compression="gzip", lineSep="\n")
            if landing_dir.names():
                self._keep_long_paths(lines, landing_dir)
                self._finish(landing_dir)
                generation.publish(
                    landing_dir, f"landing={_max_folder_number(generation) + 1:06d}"
                )

    def read(self, pattern: str = LOADABLE_PATH_PATTERN) -> DataFrame:
        """Read numbered lines from files whose source path fully matches the regex ``pattern``."""
        return self.with_source_paths(
            _explode_lines(_with_source_metadata(self._parts(), pattern)), pattern
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new loadable lines. Pass each batch to ``with_source_paths``."""
        reader = self.path.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _explode_lines(
            _with_source_metadata(
                _read_decompressed_parts(reader, self._generation()),
                LOADABLE_PATH_PATTERN,
            )
        )

    def with_source_paths(
        self, df: DataFrame, pattern: str = LOADABLE_PATH_PATTERN
    ) -> DataFrame:
        """If any paths were staged as digests, restore the originals and filter by ``pattern``."""
        if not self._long_paths().names():
            return df
        long_paths = self.path.spark.read.parquet(self._long_paths().uri).distinct()
        return recode_values(df, "file_path", long_paths).filter(_path_matches(pattern))

    def manifest(self) -> DataFrame:
        """Return one row per staged file, with sizes computed from the stored data."""
        return self._describe(_compute_file_sizes(self._parts()))

    def file_paths(self) -> DataFrame | None:
        """List every staged ``file_path`` without opening files. Return None if there are none."""
        if not self._generation().names():
            return None
        files = _with_source_metadata(
            _read_compressed_parts(self._generation()), ANY_PATH_PATTERN
        )
        return self.with_source_paths(files.select("file_path"), ANY_PATH_PATTERN)

    def superseded(self) -> list[SharedPath]:
        """Return the generations superseded by a reset, for use by a retention policy."""
        return [self.path / name for name in self.path.names()[:-1]]

    def _generation(self) -> SharedPath:
        if not self.path.names():
            self.reset()
        return self.path / self.path.names()[-1]

    def _long_paths(self) -> SharedPath:
        return self.path / "_long_paths" / "by_digest"

    def _keep_long_paths(self, lines: DataFrame, landing_dir: SharedPath) -> None:
        """Save the digest-to-path mapping for any files in this landing staged under a digest."""
        digest_dirs = (
            landing_dir / feed / f"folder={_DIGEST_FOLDER}~2F"
            for feed in landing_dir.names()
        )
        if any(digest_dir.exists() for digest_dir in digest_dirs):
            paths = lines.select(_staged_path(), "file_path").toDF(
                "old_name", "new_name"
            )
            digest_mapping = paths.filter("old_name <> new_name").distinct()
            digest_mapping.write.parquet(self._long_paths().uri, mode="append")

    def _parts(self) -> DataFrame:
        spark = self.path.spark
        generation = self._generation()
        if not generation.names():
            return empty_frame(spark, _PART_SCHEMA)
        return _read_decompressed_parts(spark.read, generation)

    def _describe(self, sizes: DataFrame) -> DataFrame:
        return (
            self.with_source_paths(sizes, ANY_PATH_PATTERN)
            .withColumn("loadable", _path_matches(LOADABLE_PATH_PATTERN))
            .select("file_path", "line_count", "raw_bytes", "loadable", "gzip_bytes")
        )

    def _in_parts(self, lines: DataFrame) -> DataFrame:
        """Assign each line the partition values of its part, and sort the lines for writing.

        The sorts can spill to disk, so no task has to hold an entire part in memory.
        """
        block_keys = ["block", "file_path", "feed", "file_date"]
        line_bytes = octet_length("line_text") + 1
        byte_offset = (
            F.sum(line_bytes).over(cumulative_window(block_keys, "line_no"))
            - line_bytes
        )
        is_part_start = col("piece") > lag("piece", 1, -1).over(
            timeline(block_keys, "line_no")
        )
        path = _staged_path()
        partition_values = struct(
            _encode_folder_name(col("feed")).alias("feed"),
            _encode_folder_name(regexp_extract(path, r"(?s)\A.*/", 0)).alias("folder"),
            "file_date",
            col("line_no").alias("first_line"),
            _encode_folder_name(substring_index(path, "/", -1)).alias("name"),
        )
        part = last(when(is_part_start, partition_values), ignorenulls=True).over(
            cumulative_window(block_keys, "line_no")
        )
        return (
            lines.withColumn("block", floor((col("line_no") - 1) / self.lines_per_part))
            .withColumn("piece", floor(byte_offset / self.bytes_per_part))
            .select(part.alias("part"), "line_no", "line_text")
            .select("part.*", "line_no", "line_text")
            .sortWithinPartitions(*_PARTITION_COLUMNS, "line_no")
            .drop("line_no")
        )

    def _finish(self, landing_dir: SharedPath) -> None:
        """Hook called after a landing's parts are written and before it is published."""


@dataclass(frozen=True)
class WholeFileStage(Stage):
    """A stage for external systems that stores each source file as one gzip, regardless of size.

    Parts are still compressed in parallel; a single task then only concatenates their bytes.
    """

    def manifest(self) -> DataFrame:
        """Return one row per staged file, with the sizes recorded when it landed."""
        generation = self._generation()
        if not generation.names():
            return self._describe(
                _compute_file_sizes(empty_frame(self.path.spark, _PART_SCHEMA))
            )
        return self._describe(
            self.path.spark.read.parquet(_file_sizes_path(generation / "landing=*").uri)
        )

    def _parts(self) -> DataFrame:
        raise TypeError(
            "whole gzip files cannot be read in parallel; load from a Stage instead"
        )

    def _finish(self, landing_dir: SharedPath) -> None:
        spark = self.path.spark
        part_count = col("parts")
        padding_bytes = when(part_count > 1, part_count * len(_EMPTY_GZIP)).otherwise(0)
        sizes = _compute_file_sizes(_read_decompressed_parts(spark.read, landing_dir))
        sizes = sizes.withColumn("gzip_bytes", col("gzip_bytes") + padding_bytes)
        sizes.write.parquet(_file_sizes_path(landing_dir).uri)
        multipart_files = spark.read.parquet(_file_sizes_path(landing_dir).uri).filter(
            part_count > 1
        )
        if not multipart_files.isEmpty():
            _concatenate_parts(landing_dir, multipart_files.select("file_path"))


def _concatenate_parts(landing_dir: SharedPath, files: DataFrame) -> None:
    """Replace the parts of each of ``files`` with one file, in a landing written by this run.

    Spark has no raw binary writer, and its text writer appends a separator to every row. Each part
    is therefore followed by an empty gzip member whose trailing zero byte is that separator.
    """
    parts = join_by_file(
        _with_source_metadata(_read_compressed_parts(landing_dir), ANY_PATH_PATTERN),
        files,
        "left_semi",
    )
    padded_parts = parts.select(
        sha2("file_path", 256).alias("file"),
        "first_line",
        "stored_path",
        concat("content", lit(_EMPTY_GZIP[:-1])).cast("string").alias("content"),
    )
    sorted_parts = padded_parts.repartition("file").sortWithinPartitions(
        "file", "first_line"
    )
    stored_paths = sort_array(array_agg(struct("first_line", "stored_path")))[
        "stored_path"
    ]
    with temporary_folder(landing_dir) as temp_dir:
        sorted_parts.select("file", "content").write.partitionBy("file").text(
            temp_dir.uri, lineSep="\0"
        )
        for path_digest, part_paths in (
            padded_parts.groupBy("file").agg(stored_paths).collect()
        ):
            partition_dir = temp_dir / f"file={path_digest}"
            merged_file = partition_dir / partition_dir.names()[0]
            for index, path in enumerate(part_paths):
                partition_dir.publish(
                    SharedPath(landing_dir.spark, path), f"part-{index}"
                )
            first_part = SharedPath(landing_dir.spark, part_paths[0])
            first_part.parent.publish(merged_file, first_part.name)


def _file_sizes_path(landing_dir: SharedPath) -> SharedPath:
    return landing_dir / "_sizes" / "by_file"


def _compute_file_sizes(parts: DataFrame) -> DataFrame:
    raw_bytes = octet_length("content")
    line_count = raw_bytes - octet_length(replace("content", lit("\n")))
    return (
        _with_source_metadata(parts, ANY_PATH_PATTERN)
        .withColumns({"line_count": line_count, "raw_bytes": raw_bytes})
        .groupBy("file_path")
        .agg(
            *sum_columns("line_count", "raw_bytes", "gzip_bytes"),
            count("*").alias("parts"),
        )
    )


def _max_folder_number(folder: SharedPath) -> int:
    """Return the highest number among subdirectories like ``landing=000003``, or 0 if none."""
    return max((int(name.partition("=")[2]) for name in folder.names()), default=0)


def _encode_folder_name(text: Column) -> Column:
    """Encode a string as a file-system- and URI-safe directory name, using ``@`` if it is empty."""
    escaped = replace(url_encode(text), lit("*"), lit("%2A"))
    return when(text == "", "@").otherwise(translate(escaped, "%", "~"))


def _decode_folder_name(name: Column) -> Column:
    return url_decode(translate(name, "~@", "%"))


def _staged_path() -> Column:
    path = col("file_path")
    digest = concat(lit(f"{_DIGEST_FOLDER}/"), sha2(path, 256))
    needs_digest = (
        length(_encode_folder_name(path)) > _MAX_NAME_BYTES
    ) | _looks_like_digest()
    return when(needs_digest, digest).otherwise(path)


def _looks_like_digest() -> Column:
    return col("file_path").startswith(f"{_DIGEST_FOLDER}/")


def _path_matches(pattern: str) -> Column:
    return col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")


def _read_decompressed_parts(
    reader: DataFrameReader | DataStreamReader, folder: SharedPath
) -> DataFrame:
    files = reader.text(folder.uri, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", "_metadata.file_size", "value").toDF(
        *_PART_SCHEMA.names
    )


def _read_compressed_parts(folder: SharedPath) -> DataFrame:
    """Read the stored parts as raw bytes. A file is opened only if its ``content`` is used."""
    files = folder.spark.read.load(folder.uri, "binaryFile", recursiveFileLookup=True)
    return files.select(col("path").alias("stored_path"), "content")


def _with_source_metadata(parts: DataFrame, pattern: str) -> DataFrame:
    """Parse source metadata from each part's stored path, and filter source paths by ``pattern``.

    Digest paths always pass the filter. Spark applies it before opening any file.
    """
    partition_values = {
        name: regexp_extract("stored_path", _PART_PATH_PATTERN, group)
        for group, name in enumerate(_PARTITION_COLUMNS, start=1)
    }
    return parts.withColumns(
        {
            "feed": _decode_folder_name(partition_values["feed"]),
            "file_path": _decode_folder_name(
                concat(partition_values["folder"], partition_values["name"])
            ),
            "file_date": partition_values["file_date"].cast("date"),
            "first_line": partition_values["first_line"].cast("long"),
        }
    ).filter(_path_matches(pattern) | _looks_like_digest())


def _explode_lines(parts: DataFrame) -> DataFrame:
    without_trailing_newline = left("content", length("content") - 1)
    lines = posexplode(split(without_trailing_newline, "\n")).alias(
        "offset", "line_text"
    )
    return parts.select(
        "feed", "file_path", "file_date", "first_line", lines
    ).selectExpr(
        "feed", "file_path", "file_date", "first_line + offset AS line_no", "line_text"
    )
