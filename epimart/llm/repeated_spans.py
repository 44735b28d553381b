"""Exact substring deduplication using a distributed suffix array.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), except that
the first occurrence is kept.

One row per suffix would be dozens of times the size of the corpus, so the suffix array is
partitioned by content instead. The *window* of a suffix is its first ``min_bytes`` bytes, and its
*anchor* is the window's minimizer: the shorter substring with the smallest hash. Equal windows have
equal anchors, so the suffixes of each anchor form a bucket that can be sorted independently.
Adjacent suffixes usually share an anchor and are shuffled as one text *segment*. Suffixes with a
unique anchor are not shuffled at all. Each task sorts its buckets with the difference-cover
algorithm and compares adjacent prefixes. Hashes are only used for partitioning; matches are
determined by comparing bytes.

A skewed anchor is salted across several buckets. The first occurrences in each of those buckets are
repartitioned, with the whole window as the anchor, until no bucket is skewed.

Full texts are shuffled only once, to remove exact duplicates. They are then stored in a bucketed
table so that later joins only shuffle the other side.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    run_starts,
)
from epimart.llm.bucketing import materialize_bucketed
from epimart.llm.suffix_array import has_earlier_match
from epimart.llm.tables import join_lookup, materialize, stored, text_digest
from epimart.llm.tasks import Batches, map_batches, slice_bounds

ANCHOR_BYTES = 32
BUCKET_BYTES = 1 << 19
# Bytes hashed per step, and approximate bytes sorted per block.
STEP_BYTES = 1 << 16
BLOCK_BYTES = 1 << 17

_MAX_ID = 2**63 - 1
_SEGMENT_SCHEMA = (
    "piece long, start int, windows int, anchor long, uses long, bytes long"
)
_ANCHOR_TOTALS = ("uses", "bytes")
_BUCKETED_SCHEMA = (
    "bucket long, is_crowded boolean, doc long, tie long, offset long, content binary"
)
_MATCH_SCHEMA = "doc long, tie long, offset long, end long, content binary"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all UTF-8 bytes covered by a ``min_bytes``-long substring that occurred earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same text, even if the
    two overlap. Substrings never cross documents and are matched against the original input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``,
    exclusive ``end``) and the ``kept`` bytes. A span boundary may split a multi-byte character; use
    ``make_valid_utf8`` to repair it.

    Null texts are treated as empty. Null ids sort last, distinct texts with the same id are ordered
    by hash, and duplicate rows are treated as one document and get the same result.
    """
    if min_bytes < 8 or bucket_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be at least 8, and a bucket four times as large"
        )
    keyed_docs = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        text_digest(),
        coalesce("text", lit("")).cast("binary").alias("content"),
    )
    texts = materialize_bucketed(_deduplicate_texts(keyed_docs), "digest")
    repeats = _find_repeated_spans(
        texts.filter(col("n_bytes") >= min_bytes), min_bytes, bucket_bytes
    )
    cleaned = (
        texts.join(repeats, "digest", "left")
        .withColumn("removed", coalesce("spans", array()))
        .withColumn("kept", _remove_spans(col("content"), col("spans")))
    )
    duplicates = _resolve_exact_duplicates(
        keyed_docs, cleaned.filter("copies > 1"), min_bytes
    )
    return cleaned.filter("copies = 1").select(*duplicates.columns).union(duplicates)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest document id and a unique ``piece`` id."""
    return (
        docs.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            any_value("content").alias("content"),
        )
        .withColumns({"tie": xxhash64("content"), "offset": lit(0).cast("long")})
        .withColumn("n_bytes", F.length("content").cast("long"))
        .withColumn("piece", monotonically_increasing_id())
    )


def _resolve_exact_duplicates(
    docs: DataFrame, originals: DataFrame, min_bytes: int
) -> DataFrame:
    """Build the results for duplicated texts, emptying later copies of at least ``min_bytes``."""
    first_docs = materialize(
        originals.selectExpr("digest", "doc AS first_doc", "n_bytes", "removed", "kept")
    )
    is_removed = (col("doc") > col("first_doc")) & (col("n_bytes") >= min_bytes)
    full_span = expr("array(named_struct('start', 0L, 'end', n_bytes))")
    return join_lookup(docs.drop("content"), first_docs, "digest").select(
        "doc_id",
        "n_bytes",
        when(is_removed, full_span).otherwise(col("removed")).alias("removed"),
        when(is_removed, lit(b"")).otherwise(col("kept")).alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the ``digest`` and the ``spans`` to remove for each distinct text with repeats."""
    with ExitStack() as stack:

        def run_pass(pieces: DataFrame) -> DataFrame:
            matches = _find_repeats_by_bucket(pieces, window)
            piece_id = monotonically_increasing_id()
            return stack.enter_context(stored(matches.withColumn("piece", piece_id)))

        with _find_candidate_segments(
            texts, window, min(ANCHOR_BYTES, window), bucket_bytes
        ) as candidates:
            by_digest = candidates.join(texts.select("piece", "digest"), "piece").drop(
                "piece"
            )
            passes = [run_pass(texts.join(by_digest, "digest"))]
        while not (pieces := passes[-1].filter("content IS NOT NULL")).isEmpty():
            with _find_candidate_segments(
                pieces, window, window, bucket_bytes
            ) as candidates:
                passes.append(run_pass(pieces.join(candidates, "piece")))
        spans = _merge_spans(reduce(DataFrame.union, passes).filter("content IS NULL"))
        return materialize(spans.join(texts, ["doc", "tie"]).select("digest", "spans"))


@contextmanager
def _find_candidate_segments(
    pieces: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield the segments with a non-unique anchor and their buckets, grouped by ``piece``.

    Only an anchor's first segment in each batch is shuffled for counting. The others are already
    known to be non-unique, so a hot anchor sends at most one row per batch to a task.
    """
    split = partial(_split_into_segments, window=window, anchor_bytes=anchor_bytes)
    totals = {
        name: F.sum(name).over(Window.partitionBy("anchor")) for name in _ANCHOR_TOTALS
    }
    with ExitStack() as stack:
        with (
            stored(
                map_batches(pieces.select("piece", "content"), split, _SEGMENT_SCHEMA)
            ) as segments,
            stored(
                segments.filter("uses > 0").withColumns(totals).filter("uses > 1")
            ) as first_segments,
        ):
            non_unique = first_segments.union(segments.filter("uses = 0"))
            n_salts = ceil(col("bytes") / bucket_bytes).alias("salts")
            skewed_anchors = (
                first_segments.select("anchor", n_salts).filter("salts > 1").distinct()
            )
            candidates = _group_segments_by_piece(
                join_lookup(non_unique, skewed_anchors, "anchor", "left")
            )
            candidates = stack.enter_context(stored(candidates))
        yield candidates


def _group_segments_by_piece(segments: DataFrame) -> DataFrame:
    salt = pmod(xxhash64("piece", "start"), col("salts"))
    bucket = xxhash64("anchor", salt)
    is_skewed = col("salts").isNotNull()
    segment = struct(
        "start", "windows", bucket.alias("bucket"), is_skewed.alias("is_crowded")
    )
    return segments.groupBy("piece").agg(collect_list(segment).alias("stretches"))


def _find_repeats_by_bucket(pieces: DataFrame, window: int) -> DataFrame:
    """Return repeated byte ranges, plus ranges that need another pass (non-null ``content``)."""
    texts = pieces.select("doc", "tie", "offset", "content", "stretches")
    segments = map_batches(
        texts, partial(_extract_segments, window=window), _BUCKETED_SCHEMA
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(buckets, partial(_scan_buckets, window=window), _MATCH_SCHEMA)


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges within each text. Assumes no ranges are nested."""
    by_offset = Window.partitionBy("doc", "tie").orderBy("offset")
    is_span_start = col("offset") > lag("end", 1, -1).over(by_offset)
    is_span_end = col("end") < lead("offset", 1, _MAX_ID).over(by_offset)
    boundaries = repeats.select(
        "doc",
        "tie",
        when(is_span_start, col("offset")).alias("start"),
        when(is_span_end, col("end")).alias("end"),
    )
    return (
        boundaries.groupBy("doc", "tie")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in ("start", "end")))
        .select("doc", "tie", arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Only texts that have spans are sent to Python."""

    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def remove_from_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents, span_lists)
        cleaned = [
            remove_from_text(text.as_py(), ranges.as_py()) if text.is_valid else None
            for text, ranges in rows
        ]
        return pa.array(cleaned, pa.binary())

    cleaned_content = arrow_udf(remove_from_batch, "binary")(
        when(spans.isNotNull(), content), spans
    )
    return coalesce(cleaned_content, content)


def _split_into_segments(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    """Split each batch into segments. An anchor's first segment holds its totals; others hold 0."""
    for batch in batches:
        segments = pa.concat_batches(
            list(_find_anchor_runs(batch, window, anchor_bytes))
        )
        anchors = segments["anchor"].to_numpy()
        _, first_indices, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        for name in _ANCHOR_TOTALS:
            totals = np.bincount(
                first_indices[inverse], segments[name].to_numpy(), len(anchors)
            )
            segments = segments.drop_columns(name).append_column(
                name, totals.astype(np.int64)
            )
        yield segments


def _find_anchor_runs(
    pieces: pa.RecordBatch, window: int, anchor_bytes: int
) -> Batches:
    """Yield runs of windows that share an anchor, with its occurrences per run in ``uses``."""
    data, bounds = flatten_bytes(pieces["content"])
    # Also split runs at piece boundaries and where a window would extend past the end of a piece.
    breaks = np.concatenate([bounds, bounds - window + 1])
    for offset in range(0, len(data) - window + 1, STEP_BYTES):
        hashes = _substring_hashes(
            data[offset : offset + STEP_BYTES + window - 1], anchor_bytes
        )
        minimizers = _find_minimizers(hashes, window - anchor_bytes + 1)
        local_breaks = (
            breaks[(breaks > offset) & (breaks < offset + len(minimizers))] - offset
        )
        starts = np.union1d(run_starts(minimizers), local_breaks)
        piece_idx = np.searchsorted(bounds, offset + starts, side="right") - 1
        in_bounds = offset + starts + window <= bounds[piece_idx + 1]
        anchors = hashes[minimizers[starts]]
        run_idx = run_starts(anchors, piece_idx, in_bounds)
        n_windows = np.diff(starts[run_idx], append=len(minimizers))
        segments = {
            "piece": pieces["piece"].take(piece_idx[run_idx]),
            "start": (offset + starts - bounds[piece_idx])[run_idx].astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "anchor": anchors[run_idx].view(np.int64),
            "uses": np.diff(run_idx, append=len(starts)),
            "bytes": n_windows + window - 1,
        }
        yield pa.record_batch(segments).filter(in_bounds[run_idx])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, doubling the hashed width from eight bytes."""
    hashes = mix64(sliding_uint64(data)[:-7].copy())
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        factor = mix64(np.array([covered], np.uint64))[0] | 1
        hashes = hashes[:-step] * factor + hashes[step:]
        covered = covered + step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _extract_segments(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for row_slice in slice_bounds(batch["content"]):
            pieces = batch[row_slice]
            data, bounds = flatten_bytes(pieces["content"])
            piece_idx = parent_indices(
                lengths_to_offsets(pieces["stretches"].value_lengths().to_numpy())
            )
            segments = pa.RecordBatch.from_struct_array(pieces["stretches"].flatten())
            starts = segments["start"].to_numpy()
            sizes = segments["windows"].to_numpy() + window - 1
            yield pa.record_batch(
                {
                    "bucket": segments["bucket"],
                    "is_crowded": segments["is_crowded"],
                    "doc": pieces["doc"].take(piece_idx),
                    "tie": pieces["tie"].take(piece_idx),
                    "offset": pieces["offset"].to_numpy()[piece_idx] + starts,
                    "content": _extract_byte_ranges(
                        data, bounds[piece_idx] + starts, sizes
                    ),
                }
            )


def _scan_buckets(batches: Batches, window: int) -> Batches:
    """Scan small buckets together, never splitting a bucket. Input must be sorted by bucket."""
    pending = []
    for batch in batches:
        for row_slice in slice_bounds(batch["content"], BLOCK_BYTES):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            last_bucket_start = run_starts(rows["bucket"].to_numpy())[-1]
            if last_bucket_start:
                yield _scan_block(rows[:last_bucket_start], window)
            pending = [rows[last_bucket_start:]]
    yield from (_scan_block(rows, window) for rows in pending)


def _scan_block(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find runs of repeated windows, plus runs of first occurrences in skewed buckets."""
    rows = rows.sort_by([(name, "ascending") for name in ("doc", "tie", "offset")])
    # Identical segments have identical suffixes, so the suffix array only needs the first one.
    encoded = pc.dictionary_encode(rows["content"])
    first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    distinct_data, distinct_bounds = flatten_bytes(encoded.dictionary)
    data, bounds = flatten_bytes(rows["content"])
    n_windows = np.diff(bounds) - window + 1
    window_bounds = lengths_to_offsets(n_windows)
    seen_before = np.ones(window_bounds[-1], bool)
    seen_before[
        concat_ranges(window_bounds[first_indices], n_windows[first_indices])
    ] = has_earlier_match(
        distinct_data,
        concat_ranges(distinct_bounds[:-1], n_windows[first_indices]),
        window,
    )

    window_rows = parent_indices(window_bounds)
    starts = run_starts(seen_before, window_rows)
    sizes = np.diff(starts, append=len(seen_before)) + window - 1
    row_idx = window_rows[starts]
    is_repeat = seen_before[starts]
    local_offsets = starts - window_bounds[row_idx]
    is_unresolved = (
        ~is_repeat & rows["is_crowded"].to_numpy(zero_copy_only=False)[row_idx]
    )
    offsets = rows["offset"].to_numpy()[row_idx] + local_offsets
    content = _extract_byte_ranges(
        data, bounds[row_idx] + local_offsets, sizes * is_unresolved
    )
    matches = {
        "doc": rows["doc"].take(row_idx),
        "tie": rows["tie"].take(row_idx),
        "offset": offsets,
        "end": offsets + sizes,
        "content": pc.if_else(is_unresolved, content, None),
    }
    return pa.record_batch(matches).filter(is_repeat | is_unresolved)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
