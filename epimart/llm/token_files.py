"""Compressed storage for the token ids of a corpus, with random access to any token range.

The ids of all documents form one stream, which is split into fixed-size chunks. Each chunk is
transposed into byte planes: all lowest bytes, then all second bytes, and so on. High planes have
much lower entropy than low ones, so zstandard compresses each plane separately. The frames are
stored in Parquet so that Spark can write them to any file system and commit them safely::

    <path>/chunks   part, chunk, n_tokens, planes, and the documents that overlap the chunk
    <path>/index    part, chunk, first_token, n_tokens, and the file that contains the chunk

Each task writes one part, a range partition of the documents. Only the last chunk of a part can be
shorter. The index is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct, xxhash64

from epimart.llm.arrays import to_binary_array, lengths_to_offsets, to_list_array
from epimart.llm.tables import join_lookup, releasing_shuffles, materialize
from epimart.llm.tasks import Batches, map_batches, slice_bounds, sanitized_text
from epimart.llm.tokenizing import (
    ENCODED_SLICE_BYTES,
    TOKEN_ID,
    broadcast_tokenizer,
    text_encoder,
)
from epimart.storage.paths import SharedPath

CHUNK_TOKENS = 1 << 18
ROW_GROUP_BYTES = 16 << 20

# A document's ``start`` is a token offset relative to the beginning of its part.
_CHUNK_SCHEMA = (
    "part int, chunk long, start long, n_tokens long, planes array<binary>, "
    "documents array<struct<doc_id: long, start: long, n_tokens: long>>"
)
_ENTRY_SCHEMA = pa.schema(dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64()))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    chunk_tokens: int = CHUNK_TOKENS,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the ids to a new store at ``path``.

    Documents are sorted by ``doc_id``, nulls last, and then by text hash. A null or empty text
    produces only ``end_id``, duplicate rows are kept, and a long text can span any number of
    chunks. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    store_dir = SharedPath(docs.sparkSession, str(path))
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text().alias("text"))
    )
    encode = partial(
        _encode_part,
        definition=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
        chunk_tokens=chunk_tokens,
    )
    options = {"compression": "none", "parquet.block.size": ROW_GROUP_BYTES}
    with releasing_shuffles(spark):
        chunks = map_batches(sorted_docs, encode, _CHUNK_SCHEMA)
        chunks.write.options(**options).parquet((store_dir / "chunks").uri)
    _build_index(_read_chunks(store_dir)).write.parquet((store_dir / "index").uri)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    Only documents that cross a chunk boundary are shuffled, to reassemble their fragments.
    """
    store_dir = SharedPath(spark, str(path))
    doc_keys = ["part", "doc_id", "start", "n_tokens"]
    schema = "part int, doc_id long, start long, n_tokens long, chunk long, ids binary"
    whole_docs, fragments = (
        map_batches(
            _read_chunks(store_dir), partial(_decode_documents, whole=whole), schema
        )
        for whole in (True, False)
    )
    merged_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY chunk)").alias("ids")
    documents = whole_docs.drop("chunk").unionByName(
        fragments.groupBy(*doc_keys).agg(merged_ids)
    )
    part_offsets = materialize(
        read_index(spark, path).filter("chunk = 0").select("part", "first_token")
    )
    return join_lookup(documents, part_offsets, "part").select(
        "doc_id", (col("first_token") + col("start")).alias("start"), "n_tokens", "ids"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``[start, end)`` as rows of ``first_token`` and ``ids``.

    Uses the index to decompress only the chunks that overlap the range.
    """
    last_token = col("first_token") + col("n_tokens") - 1
    overlapping = read_index(spark, path).filter(
        (col("first_token") < end) & (last_token >= start)
    )
    min_part, max_part = overlapping.agg(F.min("part"), F.max("part")).first()
    join_key = struct("part", "chunk").alias("place")
    chunks = _read_chunks(SharedPath(spark, str(path))).filter(
        col("part").between(min_part, max_part)
    )

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for offset, planes in zip(
                batch["first_token"].to_pylist(), batch["planes"]
            ):
                ids = decode_byte_planes(planes.as_py())[
                    max(start - offset, 0) : end - offset
                ]
                yield pa.record_batch(
                    {"first_token": [max(offset, start)], "ids": [ids.tobytes()]}
                )

    matched = join_lookup(
        chunks.select(join_key, "planes"),
        overlapping.select(join_key, "first_token"),
        "place",
    )
    return map_batches(matched, decode, "first_token long, ids binary")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's index, which has one row per chunk."""
    return spark.read.parquet((SharedPath(spark, str(path)) / "index").uri)


def encode_byte_planes(ids: np.ndarray) -> list[bytes]:
    """Return one zstandard frame per byte plane, lowest first, omitting all-zero high planes."""
    n_planes = max(1, -(-int(ids.max()).bit_length() // 8))
    planes = ids.astype(TOKEN_ID, copy=False).view(np.uint8).reshape(len(ids), -1).T
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes[:n_planes]]


def decode_byte_planes(frames: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    ids = np.zeros((len(planes[0]), TOKEN_ID.itemsize), np.uint8)
    for byte_idx, plane in enumerate(planes):
        ids[:, byte_idx] = plane
    return ids.view(TOKEN_ID).ravel()


def _read_chunks(store_dir: SharedPath) -> DataFrame:
    return store_dir.spark.read.schema(_CHUNK_SCHEMA).parquet(
        (store_dir / "chunks").uri
    )


def _encode_part(
    batches: Batches, definition: Broadcast, end_id: int, chunk_tokens: int
) -> Batches:
    """Tokenize sorted texts into chunks, buffering less than one chunk of ids between slices."""
    buffer, entries, n_written = np.empty(0, TOKEN_ID), _ENTRY_SCHEMA.empty_table(), 0

    def flush(min_tokens: int) -> Iterator[pa.RecordBatch]:
        nonlocal buffer, entries, n_written
        while len(buffer) >= min_tokens:
            ids, buffer = buffer[:chunk_tokens], buffer[chunk_tokens:]
            starts, end = entries["start"].to_numpy(), n_written + len(ids)
            yield _build_chunk_row(
                n_written // chunk_tokens, n_written, ids, entries.filter(starts < end)
            )
            entries, n_written = (
                entries.filter(starts + entries["n_tokens"].to_numpy() > end),
                end,
            )

    for batch in batches:
        for row_slice in slice_bounds(batch["text"], ENCODED_SLICE_BYTES):
            ids, counts = text_encoder(definition.value).encode(
                batch["text"][row_slice], end_id
            )
            starts = n_written + len(buffer) + lengths_to_offsets(counts)[:-1]
            new_entries = pa.table(
                [batch["doc_id"][row_slice], starts, counts], schema=_ENTRY_SCHEMA
            )
            buffer, entries = np.concatenate([buffer, ids]), pa.concat_tables(
                [entries, new_entries]
            )
            yield from flush(chunk_tokens)
    yield from flush(1)


def _build_chunk_row(
    chunk_idx: int, start: int, ids: np.ndarray, entries: pa.Table
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "chunk": [chunk_idx],
            "start": [start],
            "n_tokens": [len(ids)],
            "planes": [encode_byte_planes(ids)],
            "documents": to_list_array(
                entries.to_struct_array().combine_chunks(), [0, len(entries)]
            ),
        }
    )


def _build_index(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's global token offset. Collects one total per write task to the driver."""
    totals = (
        chunks.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    part_offsets = pa.table(
        {
            "part": totals["part"],
            "before": lengths_to_offsets(totals["n"].to_numpy())[:-1],
        }
    )
    metadata = chunks.select(
        "part", "chunk", "start", "n_tokens", col("_metadata.file_name").alias("file")
    )
    return join_lookup(
        metadata, chunks.sparkSession.createDataFrame(part_offsets), "part"
    ).select(
        "part",
        "chunk",
        (col("before") + col("start")).alias("first_token"),
        "n_tokens",
        "file",
    )


def _decode_documents(batches: Batches, whole: bool) -> Batches:
    """Yield each chunk's complete documents if ``whole``, otherwise its document fragments."""
    for batch in batches:
        for row in range(len(batch)):
            ids = decode_byte_planes(batch["planes"][row].as_py())
            entries = pa.RecordBatch.from_struct_array(batch["documents"][row].values)
            starts = entries["start"].to_numpy() - batch["start"][row].as_py()
            offsets = np.append(np.maximum(starts, 0), len(ids))
            is_whole = np.diff(offsets) == entries["n_tokens"].to_numpy()
            fragments = (
                entries.add_column(
                    0, "part", pa.repeat(batch["part"][row], len(entries))
                )
                .append_column("chunk", pa.repeat(batch["chunk"][row], len(entries)))
                .append_column("ids", to_binary_array(ids, offsets))
            )
            yield fragments.filter(is_whole == whole)
