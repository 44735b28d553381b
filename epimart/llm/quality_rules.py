"""Quality rules that measure repetition within a text.

Spam, menus and broken scrapes are highly repetitive. Rolling hashes find duplicate word n-grams and
lines within each text, and the rules limit the fraction of characters they cover. The metrics
follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from epimart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    hash_spans,
    to_struct_array,
    sum_per_list,
)
from epimart.llm.tasks import map_texts
from epimart.llm.words import Words, is_any_of, split_on_whitespace

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: a minimum word count and a maximum percentage for each other metric.

    ``dup_ngram_chars`` maps each n-gram size to its threshold. Character percentages are relative
    to the characters in words and exclude first occurrences, so they measure only redundant text.
    """

    min_words: int = 50
    repeat_words: int = 50
    symbols_per_word: int = 10
    dup_line_chars: int = 30
    dup_ngram_chars: Mapping[int, int] = field(
        default_factory=lambda: {3: 40, 5: 35, 7: 32, 10: 30}
    )


def evaluate_repetition(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the repetition counts, ``failed_rules`` and ``kept`` for each input row.

    Words are separated by ASCII whitespace and characters are code points. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in
    three-word windows that occur more than once, including the first occurrence.

    A null text is treated as empty: its counts are 0 and it fails ``too_few_words``. Each row is
    evaluated independently on its full text, so null and duplicate ids have no effect. A value
    exactly at its threshold passes.
    """
    doc_counts = docs.select(
        "doc_id", _repetition_counts_column(docs.sparkSession, rules).alias("counts")
    )
    failed = _failed_rules(col("counts"), rules)
    return doc_counts.select(
        "doc_id",
        "counts.*",
        failed.alias("failed_rules"),
        (F.size(failed) == 0).alias("kept"),
    )


def drop_repetitive(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, unchanged and without a shuffle."""
    return docs.filter(
        F.size(
            _failed_rules(_repetition_counts_column(docs.sparkSession, rules), rules)
        )
        == 0
    )


def _failed_rules(counts: Column, rules: QualityRules) -> Column:
    def exceeds(numerator: str, denominator: str, percent: int) -> Column:
        return 100 * counts[numerator] > percent * counts[denominator]

    failures = {
        "too_few_words": counts["n_words"] < rules.min_words,
        "repeated_words": exceeds("n_repeat_words", "n_words", rules.repeat_words),
        "symbols": exceeds("n_symbols", "n_words", rules.symbols_per_word),
        "repeated_lines": exceeds("dup_line_chars", "word_chars", rules.dup_line_chars),
    }
    for size, percent in rules.dup_ngram_chars.items():
        failures[f"repeated_{size}grams"] = exceeds(
            _ngram_column_name(size), "word_chars", percent
        )
    return array_compact(
        array(*(when(condition, name) for name, condition in failures.items()))
    )


def _ngram_column_name(size: int) -> str:
    return f"dup_{size}gram_chars"


def _repetition_counts_column(spark: SparkSession, rules: QualityRules) -> Column:
    sizes = sorted(rules.dup_ngram_chars)
    schema = ", ".join(
        f"{name} long" for name in (*COUNT_COLUMNS, *map(_ngram_column_name, sizes))
    )
    return map_texts(spark, partial(_count_repetition, sizes=sizes), schema)


def _count_repetition(texts: pa.Array, sizes: Sequence[int]) -> pa.Array:
    words = split_on_whitespace(texts)
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_offsets, side="right")
    word_lengths = (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )

    def coverage_mask(starts: np.ndarray, size: int) -> np.ndarray:
        is_covered = np.zeros(len(word_lengths), bool)
        for offset in range(size):
            is_covered[starts + offset] = True
        return is_covered

    repeats = dict(_find_repeated_ngrams(words, sorted({REPEAT_WINDOW, *sizes})))
    n_dup_lines, dup_line_chars = _count_duplicate_lines(words, word_lengths)
    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_list(word_lengths, words.bounds),
        n_symbols=words.count_bytes(is_any_of(words.data, SYMBOLS)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=sum_per_list(
            coverage_mask(repeats[REPEAT_WINDOW][0], REPEAT_WINDOW), words.bounds
        ),
        dup_line_chars=dup_line_chars,
        **{
            _ngram_column_name(size): sum_per_list(
                word_lengths * coverage_mask(repeats[size][1], size), words.bounds
            )
            for size in sizes
        },
    )


def _find_repeated_ngrams(
    words: Words, sizes: Sequence[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield the start positions of n-grams repeated within a text, for ascending ``sizes``.

    Each size comes with two arrays: all occurrences, and those after the first. An n-gram can
    repeat only if its prefix does, so candidates are pruned as the rolling hashes are extended.
    """
    text_ends = words.bounds[words.text_numbers + 1]
    starts = np.arange(len(words.starts))
    rolling_hashes = mix64(words.text_numbers.view(np.uint64))
    for size in range(1, sizes[-1] + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + words.hashes[starts + size - 1]
        )
        if size in sizes:
            is_repeated = _is_duplicated(rolling_hashes)
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]
            yield size, (starts, starts[_is_later_occurrence(rolling_hashes)])


def _count_duplicate_lines(
    words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that repeat an earlier one and their word characters."""
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    starts, ends = line_bounds[:-1], line_bounds[1:]
    line_chars = sum_per_list(word_lengths, np.searchsorted(words.starts, line_bounds))
    text_numbers = np.searchsorted(words.byte_bounds, ends).view(np.uint64)
    hashes = hash_spans(words.data, starts, ends) + mix64(text_numbers)
    is_repeat = _is_later_occurrence(hashes) & (line_chars > 0)
    bounds = np.searchsorted(starts, words.byte_bounds)
    return sum_per_list(is_repeat, bounds), sum_per_list(line_chars * is_repeat, bounds)


def _is_duplicated(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    mask = np.zeros(len(hashes), bool)
    mask[order[adjacent_matches]] = mask[order[adjacent_matches + 1]] = True
    return mask


def _is_later_occurrence(hashes: np.ndarray) -> np.ndarray:
    mask = np.ones(len(hashes), bool)
    mask[np.unique(hashes, return_index=True)[1]] = False
    return mask
