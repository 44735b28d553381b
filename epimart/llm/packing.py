"""Pack tokenized documents into training sequences without splitting those that fit in one.

Implements the best-fit packing of Ding et al., "Fewer Truncations Improve Language Modeling"
(2024). One plan is computed for the whole corpus, from a histogram of at most ``max_tokens`` bins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from epimart.llm.best_fit import apply_packing_plan, plan_best_fit
from epimart.llm.tables import materialize, stored
from epimart.llm.tasks import Batches, map_batches, slice_bounds, sanitized_text
from epimart.llm.tokenizing import (
    ENCODED_SLICE_BYTES,
    broadcast_tokenizer,
    text_encoder,
)

MAX_TOKENS = 2048


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign sequences with ``place_pieces``.

    Texts are tokenized once, and token ids are not shuffled until the placements are known.
    """
    pieces = split_into_pieces(docs, tokenizer_file, end_id, max_tokens)
    keyed_pieces = materialize(
        pieces.withColumn("number", monotonically_increasing_id())
    )
    placements = place_pieces(
        keyed_pieces.select("number", "doc_id", "piece", "length"), max_tokens
    )
    return keyed_pieces.join(
        placements.select("number", "sequence_id", "offset"), "number"
    ).drop("number")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing
    only ``end_id``. Rows with a null or duplicate id are treated like any other document.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in slice_bounds(batch["text"], ENCODED_SLICE_BYTES):
                ids, counts = text_encoder(tokenizer_broadcast.value).encode(
                    batch["text"][text_slice], end_id
                )
                n_pieces = -(-counts // max_tokens)
                doc_indices = parent_indices(lengths_to_offsets(n_pieces))
                piece_indices = concat_ranges(0, n_pieces)
                lengths = np.minimum(
                    counts[doc_indices] - piece_indices * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": lengths,
                        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, starting from 0 with no gaps.

    Best-fit-decreasing runs on the histogram of ``length``. Pieces are then assigned to the planned
    slots by their rank within each length, ordered by ``doc_id`` (nulls last) and ``piece``.
    Duplicate pieces get separate slots. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all other columns are preserved.
    """
    with stored(pieces.drop("sequence_id", "offset")) as items:
        valid_length = when(col("length").between(1, max_tokens), col("length"))
        histogram = dict(items.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces don't have 1 to {max_tokens} tokens"
            )
        steps = list(plan_best_fit(histogram, max_tokens))
        placements = apply_packing_plan(items, "length", ["doc_id", "piece"], steps)
    return placements.select("item.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
