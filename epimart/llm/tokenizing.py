"""Cached tokenization that avoids re-encoding repeated words.

Most words in a corpus are repeats. Texts are split into pieces where the tokenizer would split them
anyway, and each Python worker keeps a bounded cache of token ids per piece.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    hash_spans,
    sum_per_list,
)
from epimart.llm.words import is_any_of, is_between
from epimart.storage.paths import SharedPath

# Lists of ids are serialized as binary values. Read them with ``np.frombuffer(value, TOKEN_ID)``.
TOKEN_ID = np.dtype("<u4")
ENCODED_SLICE_BYTES = 2 << 20
CACHE_BYTES = 11 << 20
PIECES_PER_CALL = 512

# The UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# If splitting this text changes its token ids, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's a  test,\nisn't it?\n\n No.. \tÉté e\u0301 1234 5.\r\n\"A, b\";\n  c:\u00a0 d.e "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: local ``$TOKENIZER_DIR``)."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(SharedPath(spark, path).read_text())


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> "TextEncoder":
    """Return this worker's encoder, whose cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(Tokenizer.from_str(definition))


class TextEncoder:
    """Cached version of ``tokenizer.encode(text, add_special_tokens=False)``. Never truncates."""

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int = CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered_bytes = remembered_bytes
        # An empty sentinel piece with hash 0 ensures that every binary search finds a candidate.
        self._pieces = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)
        self._numbers = np.zeros(1, np.int32)
        self._ids = np.empty(0, TOKEN_ID)
        self._id_bounds = np.zeros(2, np.int64)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._cuts_texts = True
        probe = " \n a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_texts = (
            self.encode(pa.array([probe]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and per-text id counts."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self._cut(data, text_offsets)
        cache_idx = self._look_up(to_binary_array(data, piece_offsets))
        lengths = np.diff(self._id_bounds)[cache_idx]
        ids = self._ids[concat_ranges(self._id_bounds[cache_idx], lengths)]
        counts = sum_per_list(lengths, np.searchsorted(piece_offsets, text_offsets))
        self._forget()
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Split before a word's leading whitespace and between a letter and punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts and len(data):
            is_boundary[:-2] = is_any_of(data[:-1], " \n") & self._starts_word[data[1:]]
            # A text's trailing whitespace does not belong to the first word of the next text.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= is_between(data[:-1], "a", "z") & is_any_of(
                data[1:], ".,;:!?"
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, adding any missing pieces to the cache.

        Candidates are found by hash, then compared byte for byte to rule out collisions.
        """
        dict_array = pc.dictionary_encode(pieces)
        data, offsets = flatten_bytes(dict_array.dictionary)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        cache_idx = self._numbers[
            np.searchsorted(self._hashes, hashes, side="right") - 1
        ]
        is_miss = pc.not_equal(self._pieces.take(cache_idx), dict_array.dictionary)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        misses = misses[np.argsort(hashes[misses])]
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        positions = np.searchsorted(self._hashes, hashes[misses], side="right")
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._numbers = np.insert(self._numbers, positions, cache_idx[misses])
        self._learn(dict_array.dictionary.take(misses))
        return cache_idx[dict_array.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._id_bounds)]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            texts = pieces[start : start + PIECES_PER_CALL].cast(pa.string())
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
            )
            encoded = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            ids.append(encoded.values.to_numpy())
            lengths.append(encoded.value_lengths().to_numpy())
        self._pieces = pa.concat_arrays([self._pieces, pieces], pa.system_memory_pool())
        self._ids, self._id_bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _forget(self) -> None:
        """Evict the newest pieces if the cache is too large; frequent ones tend to appear early."""
        if self._pieces.nbytes > self._remembered_bytes:
            new_size = 1 + int(
                0.75 * len(self._pieces) * self._remembered_bytes / self._pieces.nbytes
            )
            self._pieces, self._id_bounds = (
                self._pieces[:new_size],
                self._id_bounds[: new_size + 1],
            )
            self._ids, keep_mask = (
                self._ids[: self._id_bounds[-1]],
                self._numbers < new_size,
            )
            self._hashes, self._numbers = (
                self._hashes[keep_mask],
                self._numbers[keep_mask],
            )
