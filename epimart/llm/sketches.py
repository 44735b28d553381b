"""Shingle sets and the sketches of Dahlgaard et al., "Fast Similarity Sketching" (2017).

Classic MinHash hashes every element once per coordinate. Here, each round hashes every element into
one of t bins, and each bin keeps the minimum value from the first round that hit it. Rounds continue
only while a bin is empty, so a set of n elements costs about n + t log t hashes. From round t on,
all elements are assigned to each bin in turn, which guarantees that every bin is filled. Two
sketches match in a bin with probability equal to the sets' Jaccard similarity, and Chernoff bounds
hold even for very small sets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct_per_list,
    mix64,
    parent_indices,
    concat_ranges,
)
from epimart.llm.words import split_on_whitespace

EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``size``-word shingles, and list offsets.

    ASCII letters are lowercased. A text with fewer words has one shingle, or none if it has no words.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    # Zero-pad each text so that its shingles do not extend into the next one.
    padded_bounds = lengths_to_offsets(words.counts + size)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes
    rolling_hashes = padded
    for step in range(1, size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded[step:]
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return distinct_per_list(
        rolling_hashes[concat_ranges(padded_bounds[:-1], counts)],
        lengths_to_offsets(counts),
    )


def sketch_sets(elements: np.ndarray, bounds: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values per set. Only empty sets produce ``EMPTY_BIN``."""
    sketches = np.full((len(bounds) - 1, n_bins), EMPTY_BIN)
    set_ids, next_round = parent_indices(bounds), 0
    while len(elements):
        # Later rounds never change a filled bin, so rounds can run in increasingly large batches.
        rounds = np.arange(
            next_round, min(max(2 * next_round, 1), 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = np.where(rounds < n_bins, hashes % n_bins, rounds - n_bins).view(
            np.int64
        )
        values = (rounds << (64 - _ROUND_BITS)) | (hashes >> _ROUND_BITS)
        np.minimum.at(
            sketches.ravel(), (set_ids * n_bins + bins).ravel(), values.ravel()
        )
        has_empty_bin = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and hash each band with its index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return keys.view(np.int64)
