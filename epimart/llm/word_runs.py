"""Exact word n-gram matching using 64-bit hashes."""

from collections.abc import Iterator, Mapping

import numpy as np

from epimart.llm.arrays import GOLDEN_GAMMA
from epimart.llm.words import Words

PREFILTER_BITS = 20


class NgramIndex:
    """Index of all ``length``-word n-grams in ``phrases``, which maps phrase ids to word hashes."""

    def __init__(self, phrases: Mapping[int, list[int]], length: int):
        ngrams = [
            _hash_ngrams(np.array(words, np.uint64), length)
            for words in phrases.values()
        ]
        order = np.argsort(keys := np.concatenate(ngrams))
        self._length, self._keys = length, keys[order]
        self._phrases = np.repeat(list(phrases), [len(hashes) for hashes in ngrams])[
            order
        ]
        # Prefilter on the leading hash bits to reject nearly all n-grams without a binary search.
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[keys >> (64 - PREFILTER_BITS)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset, phrase id) for each matching n-gram, in text order."""
        ngrams = _hash_ngrams(words.hashes, self._length)
        positions = np.flatnonzero(self._sieve[ngrams >> (64 - PREFILTER_BITS)])
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        lows, highs = (
            self._keys.searchsorted(ngrams[positions], side)
            for side in ("left", "right")
        )
        is_hit = (lows < highs) & (
            positions + self._length <= words.bounds[text_indices + 1]
        )
        hits = np.column_stack(
            [text_indices, positions - words.bounds[text_indices], lows, highs]
        )[is_hit]
        for text_idx, offset, low, high in hits.tolist():
            yield from (
                (text_idx, offset, phrase_id)
                for phrase_id in self._phrases[low:high].tolist()
            )


def find_shared_ngram_words(
    phrase: list[int], text: list[int], length: int
) -> set[int]:
    """Return the words in all ``length``-word n-grams shared by a phrase and a text."""

    def ngrams(words: list[int]) -> set[tuple]:
        return {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }

    return set().union(*(ngrams(phrase) & ngrams(text)))


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes
