"""Difference-cover (DC3) suffix sorting for a single bucket (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from epimart.llm.arrays import sliding_uint64

# Three values below this limit can be packed into one 64-bit sort key.
_MAX_RADIX = 1 << 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of positive ``symbols``, in lexicographic order.

    The sample consists of positions 1 and 2 modulo 3. Their triples are sorted and ranked, and if
    any ranks tie, the rank string is sorted recursively. Any two suffixes reach sampled positions
    at a common offset of at most two symbols, so the non-sample suffixes can be merged in by rank.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    radix = max(n, int(symbols.max())) + 2
    pairs = padded[:-1] * radix + padded[1:]
    if radix > _MAX_RADIX:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The first half must end in a padded triple, which acts as a separator between the two halves.
    first_half = np.arange(1, n + 1, 3)
    sample = np.concatenate([first_half, np.arange(2, n, 3)])
    order = _sort_sample(pairs[sample] * radix + padded[sample + 2])
    sample = sample[order]
    is_mod1 = order < len(first_half)
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    if sample[0] == n:
        sample, is_mod1 = sample[1:], is_mod1[1:]

    def symbol_rank_key(positions: np.ndarray) -> np.ndarray:
        return padded[positions] * radix + ranks[positions + 1]

    def pair_rank_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * radix + ranks[positions + 2]

    non_sample = 3 * np.argsort(symbol_rank_key(np.arange(0, n, 3)))
    insert_at = np.searchsorted(
        symbol_rank_key(sample.compress(is_mod1)), symbol_rank_key(non_sample)
    )
    insert_at += np.searchsorted(
        pair_rank_key(sample.compress(~is_mod1)), pair_rank_key(non_sample)
    )
    return np.insert(sample, insert_at, non_sample)


def has_earlier_match(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Flag each of the ascending ``starts`` whose ``length`` bytes also occur at an earlier one.

    Suffixes with a common prefix are adjacent in the suffix array, so only neighbours are compared.
    """
    start_indices = np.full(len(data), -1)
    start_indices[starts] = np.arange(len(starts))
    order = start_indices[suffix_array(data.astype(np.int64) + 1)]
    order = order[order >= 0]
    positions = starts[order]
    words64 = sliding_uint64(data)
    matches = np.arange(1, len(order))
    for offset in [*range(0, length - 8, 8), length - 8]:
        matches = matches[
            words64[positions[matches] + offset]
            == words64[positions[matches - 1] + offset]
        ]
    seen_before = np.ones(len(starts), bool)
    seen_before[
        np.minimum.reduceat(order, np.delete(np.arange(len(order)), matches))
    ] = False
    return seen_before


def _sort_sample(triples: np.ndarray) -> np.ndarray:
    order = np.argsort(triples)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    return order if ranks[order[-1]] == len(ranks) else suffix_array(ranks)
