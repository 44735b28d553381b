"""Vectorized word splitting and hashing for a batch of texts, with no Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.llm.arrays import flatten_bytes, parent_indices, hash_spans

# Non-ASCII characters other than letters, marks and digits.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Scripts written without spaces, averaging about two and four characters per word respectively.
_UNSPACED_SYLLABLES = r"[\p{Han}\p{Hiragana}\p{Katakana}ー]"
_UNSPACED_LETTERS = r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``data``, a buffer of newline-terminated texts.

    ``byte_bounds`` holds the byte offsets of the texts, and ``bounds`` their word offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_bounds))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, byte_bounds = _flatten_with_newlines(texts)
    return _words_from_mask(
        data, byte_bounds, (data != ord(" ")) & ~is_between(data, "\t", "\r")
    )


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, so that case and punctuation are ignored."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
    )
    data, byte_bounds = _flatten_with_newlines(normalized)
    word_mask = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    return _words_from_mask(data, byte_bounds, word_mask)


def fine_words(texts: pa.Array) -> Words:
    """Split like ``plain_words``, but treat each character of an unspaced script as a word."""
    return _split_around_matches(texts, f"{_UNSPACED_SYLLABLES}|{_UNSPACED_LETTERS}")


def estimate_word_counts(texts: pa.Array) -> np.ndarray:
    """Count the plain words in each text, estimating from character count for unspaced scripts."""
    return _split_around_matches(
        texts, f"{_UNSPACED_SYLLABLES}{{1,2}}|{_UNSPACED_LETTERS}{{1,4}}"
    ).counts


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _split_around_matches(texts: pa.Array, pattern: str) -> Words:
    return plain_words(pc.replace_substring_regex(texts, f"({pattern})", r" \1 "))


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"))


def _words_from_mask(
    data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return Words(data, byte_bounds, boundaries[0::2].copy(), boundaries[1::2].copy())
