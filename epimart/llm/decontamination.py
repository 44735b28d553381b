"""Detect copied or paraphrased benchmark items in a corpus.

Every document passage is embedded in a latent semantic space and compared with the benchmark
passages by cosine similarity. Candidates are then verified by their longest common subsequence
(LCS) of words. A long LCS indicates a copy; a shorter one indicates a paraphrase if the item's
answer also appears nearby. A quote may cover too little of a passage for either check, so long
n-grams are matched exactly. So are whole items that are too short to embed or are written in a
script without spaces.

A frequently repeated leak must not lower the IDF of its own words. The latent space therefore
weights words by their frequency in the benchmark. Texts that resemble an item under these weights
become *candidates*, and verification uses the combined word frequencies of the benchmark and all
non-candidate texts.

The search never shuffles the corpus. It is scanned once for word frequencies and then, for each
broadcast block of the benchmark, twice to fit the latent space and once to search. Only the
candidates are persisted and read again.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from epimart.llm.latent_space import (
    BLOCK_WORDS,
    PADDING_TERM,
    PASSAGE_WORDS,
    CorpusCounts,
    LatentSpace,
    Passages,
    count_block_frequencies,
    fit_latent_space,
    hashes_to_terms,
)
from epimart.llm.tables import join_lookup, materialize, stored, text_digest
from epimart.llm.tasks import Batches, map_batches, slice_bounds, sanitized_text
from epimart.llm.word_runs import NgramIndex, find_shared_ngram_words
from epimart.llm.words import Words, estimate_word_counts, fine_words, plain_words

ANSWER_SUFFIX_WORDS = 8
COMPARED_PASSAGES = 512
# Must not exceed BLOCK_WORDS, so that every such n-gram of an item fits in one of its passages.
QUOTE_WORDS = 13

_QUERY_SCHEMA = (
    "item_id long, item_words long, terms binary, words binary, answer binary"
)
_LEAK_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "first_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for leak detection.

    The *overlap* of a benchmark passage with a text window is the fraction of its words in their
    longest common subsequence, capped at the fraction of its IDF weight present in the window so
    that stop words alone cannot match. It must reach ``copy_overlap``, or ``paraphrase_overlap``
    if ``answer_share`` of the answer's IDF weight appears, in any order, within one item length.
    Unless the overlap is complete, the shared words must also be so rare that at most one passage
    in ``2 ** evidence_bits`` would contain them all by chance. Thresholds do not depend on corpus
    size, and weights do not depend on how often a leak is repeated. A quote of ``QUOTE_WORDS`` or
    more consecutive words that reaches ``evidence_bits`` is a leak regardless of its overlap.

    The latent space has ``rank`` dimensions and is fitted on the benchmark and every corpus
    passage. The benchmark is processed in blocks of about ``block_passages`` passages.
    """

    rank: int = 128
    min_cosine: float = 0.35
    copy_overlap: float = 0.6
    paraphrase_overlap: float = 0.4
    answer_share: float = 0.7
    evidence_bits: float = 48
    min_item_words: int = 6
    block_passages: int = 8_192


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each input row, one leak per item, sorted by ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the
    item's last words. Each leak holds the best ``overlap``, ``has_answer``, and the ``first_word``
    of the matching passage. Case and punctuation are ignored.

    Items with fewer than ``min_item_words`` words or in a script without spaces are matched
    exactly. An exact match is a leak if its answer follows immediately or it spans the whole
    document. It is also a leak if, including any nearby answer, it reaches ``min_item_words``
    words or ``evidence_bits``. Weaker matches are indistinguishable from chance.

    Null and empty texts have no leaks, and items without words never match. Duplicate items count
    once. Each text is searched in full and independently of its id, so duplicate rows get the same
    result.
    """
    leaks_df = _find_contaminated_texts(docs, benchmark, config)
    joined_df = join_lookup(
        docs.select("doc_id", text_digest()), leaks_df, "digest", "left"
    )
    return joined_df.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, unchanged."""
    contaminated_df = _find_contaminated_texts(docs, benchmark, config).select("digest")
    keyed_df = docs.select(text_digest(), struct("*").alias("row"))
    return join_lookup(keyed_df, contaminated_df, "digest", "left_anti").select("row.*")


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel algorithm (2004)."""
    position_masks: dict[object, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


@dataclass(frozen=True)
class _IdfScorer:
    """Scores shared words by their IDF weights."""

    weights: np.ndarray

    def bits(self, words: set[int]) -> float:
        return self._weight(list(words)) / math.log(2)

    def share(self, words: list[int], window: list[int]) -> float:
        window_words = set(window)
        return self._weight(
            [word for word in words if word in window_words]
        ) / self._weight(words)

    def _weight(self, words: list[int]) -> float:
        return float(self.weights[hashes_to_terms(np.array(words, np.uint64))].sum())


@dataclass(frozen=True)
class _PassageMatcher:
    """Matches texts against one block of benchmark passages. Holds all the state a task needs."""

    queries: pa.RecordBatch
    vectors: np.ndarray
    space: LatentSpace
    runs: NgramIndex
    in_benchmark: _IdfScorer
    search: LeakSearchConfig

    def suspects(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Return the candidate texts, selected without using corpus word frequencies."""
        passages = Passages(plain_words(texts["text"]))
        is_candidate = np.zeros(len(texts), bool)
        for text_idx, _, _ in self.runs.find(passages.words):
            is_candidate[text_idx] = True
        for passage_idx, query_idx in self._candidates(passages):
            if not is_candidate[text_idx := passages.text_numbers[passage_idx]]:
                words = _hashes(self.queries["words"][query_idx])
                start = passages.first_words[passage_idx]
                window = _get_context_window(
                    _get_word_hashes(passages.words, text_idx), start, BLOCK_WORDS
                )
                is_candidate[text_idx] = self._resembles(words, window)
        return texts.filter(is_candidate)

    def leaks(self, texts: pa.RecordBatch, rarity: _IdfScorer) -> pa.RecordBatch:
        passages = Passages(plain_words(texts["text"]))
        best_matches = {}
        for passage_idx, query_idx in chain(
            self._candidates(passages), self._quotes(passages)
        ):
            text_idx = passages.text_numbers[passage_idx]
            start = int(passages.first_words[passage_idx])
            key = (
                texts["digest"][text_idx].as_py(),
                self.queries["item_id"][query_idx].as_py(),
            )
            if best_matches.get(key, ()) < (1.0, True):
                text_hashes = _get_word_hashes(passages.words, text_idx)
                if (
                    match := self._check(query_idx, text_hashes, start, rarity)
                ) > best_matches.get(key, ()):
                    best_matches[key] = (*match, start)
        return _build_leak_batch(best_matches)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, query) index pairs with high cosine similarity.

        A single shared word can give a passage vector the direction of a query, but not its norm.
        If the passage's norm is smaller than the query's, the cosine is scaled down proportionally.
        """
        query_norms = np.linalg.norm(self.vectors, axis=1)
        unit_queries = (self.vectors / np.maximum(query_norms, 1e-12)[:, None]).T
        for offset in range(0, len(passages.first_blocks), COMPARED_PASSAGES):
            blocks = passages.first_blocks[offset : offset + COMPARED_PASSAGES]
            block_vectors = self.space.embed(
                passages.blocks[blocks[0] : blocks[-1] + 2]
            )
            vectors = (
                block_vectors[blocks - blocks[0]]
                + block_vectors[blocks - blocks[0] + 1]
            )
            projections = vectors @ unit_queries
            flat_indices = np.flatnonzero(
                projections >= self.search.min_cosine * query_norms
            )
            rows, queries = divmod(flat_indices, len(query_norms))
            passage_norms = np.linalg.norm(vectors, axis=1)[rows]
            is_similar = (
                projections[rows, queries] >= self.search.min_cosine * passage_norms
            )
            yield from zip(
                (offset + rows[is_similar]).tolist(), queries[is_similar].tolist()
            )

    def _quotes(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, query) index pairs that share an n-gram of ``QUOTE_WORDS`` words."""

        def get_passage_index(hit: tuple[int, int, int]) -> int:
            text_idx, start, _ = hit
            return min(
                passages.bounds[text_idx] + start // BLOCK_WORDS,
                passages.bounds[text_idx + 1] - 1,
            )

        for passage_idx, hits in groupby(
            self.runs.find(passages.words), get_passage_index
        ):
            yield from (
                (passage_idx, query_idx)
                for query_idx in {query_idx for _, _, query_idx in hits}
            )

    def _resembles(self, words: list[int], window: list[int]) -> bool:
        return (
            lcs_length(words, window) / len(words) >= self.search.paraphrase_overlap
            and self.in_benchmark.share(words, window) >= self.search.paraphrase_overlap
        )

    def _check(
        self, query_idx: int, text: np.ndarray, start: int, rarity: _IdfScorer
    ) -> tuple:
        """Return ``(overlap, has_answer)`` if the candidate is a leak, otherwise an empty tuple."""
        words = _hashes(self.queries["words"][query_idx])
        window = _get_context_window(text, start, BLOCK_WORDS)
        n_shared = lcs_length(words, window)
        quoted_words = (
            find_shared_ngram_words(words, window, QUOTE_WORDS)
            if n_shared >= QUOTE_WORDS
            else set()
        )
        if not quoted_words and n_shared / len(words) < self.search.paraphrase_overlap:
            return ()
        overlap = min(rarity.share(words, window), n_shared / len(words))
        evidence_bits = rarity.bits(set(words).intersection(window))
        if overlap < 1 and evidence_bits < self.search.evidence_bits:
            return ()
        answer_window = _get_context_window(
            text, start, self.queries["item_words"][query_idx].as_py()
        )
        answer_share = rarity.share(
            _hashes(self.queries["answer"][query_idx]), answer_window
        )
        has_answer = answer_share >= self.search.answer_share
        min_overlap = (
            self.search.paraphrase_overlap if has_answer else self.search.copy_overlap
        )
        is_quoted = (
            quoted_words and rarity.bits(quoted_words) >= self.search.evidence_bits
        )
        return (overlap, has_answer) if is_quoted or overlap >= min_overlap else ()


class _ExactMatcher:
    """Finds exact matches for one block of benchmark items. See ``find_leaks`` for the rules."""

    def __init__(self, items: pa.RecordBatch, config: LeakSearchConfig):
        def hash_column(
            tokenize: Callable[[pa.Array], Words], column: str
        ) -> list[list[int]]:
            words = tokenize(items[column])
            return [
                _get_word_hashes(words, item_idx).tolist()
                for item_idx in range(len(items))
            ]

        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        self.texts = hash_column(fine_words, "text")
        self.answers = hash_column(fine_words, "answer")
        self.words = hash_column(plain_words, "text")
        self.answer_words = hash_column(plain_words, "answer")
        self.sizes = estimate_word_counts(items["text"])
        self.answer_sizes = estimate_word_counts(items["answer"])
        prefixes_by_length = defaultdict(dict)
        for item_idx, text in enumerate(self.texts):
            prefixes_by_length[min(len(text), QUOTE_WORDS)][item_idx] = text[
                :QUOTE_WORDS
            ]
        self.indexes = [
            NgramIndex(prefixes, length)
            for length, prefixes in prefixes_by_length.items()
        ]

    def suspects(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Return texts with a match that may be a leak. One word never qualifies by rarity alone."""
        is_candidate = np.zeros(len(texts), bool)
        for text_idx, _, _, _, is_definite_leak, matched_words in self._copies(
            fine_words(texts["text"])
        ):
            is_candidate[text_idx] |= is_definite_leak or len(matched_words) > 1
        return texts.filter(is_candidate)

    def leaks(self, texts: pa.RecordBatch, rarity: _IdfScorer) -> pa.RecordBatch:
        fine = fine_words(texts["text"])
        plain = plain_words(texts["text"])
        best_matches = {}
        # Both tokenizations cover the same characters, so cumulative token lengths align them.
        fine_ends, plain_ends = (
            np.cumsum(words.ends - words.starts) for words in (fine, plain)
        )
        for (
            text_idx,
            start,
            item_idx,
            has_answer,
            is_definite_leak,
            matched_words,
        ) in self._copies(fine):
            if (
                is_definite_leak
                or rarity.bits(matched_words) >= self.search.evidence_bits
            ):
                key = texts["digest"][text_idx].as_py(), self.item_ids[item_idx]
                if (1.0, has_answer) > best_matches.get(key, ()):
                    word_idx = np.searchsorted(
                        plain_ends, fine_ends[fine.bounds[text_idx] + start]
                    )
                    best_matches[key] = (
                        1.0,
                        has_answer,
                        int(word_idx - plain.bounds[text_idx]),
                    )
        return _build_leak_batch(best_matches)

    def _copies(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, bool, bool, set[int]]]:
        """Yield the text index, start word, item index and ``_weigh`` result of each exact match."""
        for text_idx, start, item_idx in chain.from_iterable(
            index.find(words) for index in self.indexes
        ):
            text_hashes = _get_word_hashes(words, text_idx)
            end = start + len(self.texts[item_idx])
            if text_hashes[start:end].tolist() == self.texts[item_idx]:
                yield text_idx, start, item_idx, *self._weigh(
                    item_idx, text_hashes, start, end
                )

    def _weigh(
        self, item_idx: int, text: np.ndarray, start: int, end: int
    ) -> tuple[bool, bool, set]:
        """Return ``has_answer``, whether the match is a leak regardless of rarity, and its words."""
        answer = self.answers[item_idx]
        n_words = self.sizes[item_idx]
        matched_words = set(self.words[item_idx])
        margin = PASSAGE_WORDS + len(answer)
        before = text[max(start - margin, 0) : start].tolist()
        after = text[end:][:margin].tolist()
        is_complete = not before and not after
        has_answer = not answer
        if answer and any(
            find_shared_ngram_words(answer, context, len(answer))
            for context in (after, before)
        ):
            is_complete = after[: len(answer)] == answer
            has_answer = True
            n_words = n_words + self.answer_sizes[item_idx]
            matched_words = matched_words.union(self.answer_words[item_idx])
        return (
            has_answer,
            is_complete or n_words >= self.search.min_item_words,
            matched_words,
        )


def _build_leak_batch(best_matches: dict[tuple, tuple]) -> pa.RecordBatch:
    rows = [
        dict(zip(_LEAK_SCHEMA.names, key + leak)) for key, leak in best_matches.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)


def _hashes(packed: pa.BinaryScalar) -> list[int]:
    return np.frombuffer(packed.as_py(), np.uint64).tolist()


def _get_word_hashes(words: Words, text: int) -> np.ndarray:
    return words.hashes[words.bounds[text] : words.bounds[text + 1]]


def _get_context_window(text: np.ndarray, start: int, margin: int) -> list[int]:
    return text[max(start - margin, 0) : start + PASSAGE_WORDS + margin].tolist()


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each text with at least one leak."""
    answer_col = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text().alias("text"),
        make_valid_utf8(coalesce(answer_col.cast("string"), lit(""))).alias("answer"),
    )
    split_passages = partial(_split_into_passages, min_words=config.min_item_words)
    select_exact_items = partial(
        _select_exact_match_items, min_words=config.min_item_words
    )
    corpus_counts = count_block_frequencies(docs)
    benchmark_counts = count_block_frequencies(items_df.select("text").distinct())
    leak_dfs = [docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    with (
        stored(
            map_batches(items_df, split_passages, _QUERY_SCHEMA).distinct()
        ) as queries_df,
        stored(
            map_batches(items_df, select_exact_items, items_df.schema).distinct()
        ) as exact_items_df,
    ):
        matchers = chain(
            (
                _build_passage_matcher(
                    block, docs, corpus_counts, benchmark_counts, config
                )
                for block in _split_into_blocks(queries_df, config)
            ),
            (
                _build_exact_matcher(block, config)
                for block in _split_into_blocks(exact_items_df, config)
            ),
        )
        for matcher in filter(None, matchers):
            leak_dfs.append(
                _search_corpus(
                    docs, matcher, corpus_counts + benchmark_counts, leak_dfs[0].schema
                )
            )
    best_leak = F.max(struct(*_LEAK_SCHEMA.names[1:])).alias("leak")
    best_leaks_df = (
        reduce(DataFrame.union, leak_dfs).groupBy("digest", "item_id").agg(best_leak)
    )
    sorted_leaks = sort_array(collect_list("leak")).alias("leaks")
    return materialize(best_leaks_df.groupBy("digest").agg(sorted_leaks))


def _split_into_blocks(df: DataFrame, config: LeakSearchConfig) -> Iterator[DataFrame]:
    n_blocks = math.ceil(df.count() / config.block_passages)
    for block_idx in range(n_blocks):
        yield df.filter(pmod(xxhash64(*df.columns), lit(n_blocks)) == block_idx)


def _build_passage_matcher(
    queries_df: DataFrame,
    docs: DataFrame,
    corpus_counts: CorpusCounts,
    benchmark_counts: CorpusCounts,
    config: LeakSearchConfig,
) -> _PassageMatcher | None:
    """Build a matcher whose latent space is fitted on one benchmark block's vocabulary.

    The block is weighted at least as heavily as the entire corpus.
    """
    if not len(table := queries_df.toArrow()):
        return None
    [block] = table.combine_chunks().to_batches()
    terms = flatten_bytes(block["terms"])[0].view(np.int32).reshape(-1, PASSAGE_WORDS)
    corpus_weight = len(block) / max(corpus_counts.n_blocks, len(block))
    idf_weights = benchmark_counts.weights
    space = fit_latent_space(terms, docs, corpus_weight, idf_weights, config.rank)
    ngram_index = NgramIndex(dict(enumerate(map(_hashes, block["words"]))), QUOTE_WORDS)
    return _PassageMatcher(
        block, space.embed(terms), space, ngram_index, _IdfScorer(idf_weights), config
    )


def _build_exact_matcher(
    items_df: DataFrame, config: LeakSearchConfig
) -> _ExactMatcher | None:
    if not len(table := items_df.toArrow()):
        return None
    [block] = table.combine_chunks().to_batches()
    return _ExactMatcher(block, config)


def _search_corpus(
    docs: DataFrame,
    matcher: _PassageMatcher | _ExactMatcher,
    counts: CorpusCounts,
    schema: StructType,
) -> DataFrame:
    """Persist the candidate texts and verify them using IDF weights from all other texts."""
    texts = docs.select(text_digest(), sanitized_text().alias("text"))
    with (
        _broadcast_and_apply(matcher.suspects, texts, texts.schema) as filtered_df,
        stored(filtered_df) as candidates_df,
    ):
        idf_scorer = _IdfScorer(
            (counts - count_block_frequencies(candidates_df)).weights
        )
        with _broadcast_and_apply(
            partial(matcher.leaks, rarity=idf_scorer), candidates_df, schema
        ) as leaks_df:
            return materialize(leaks_df)


@contextmanager
def _broadcast_and_apply(
    step: Callable, texts: DataFrame, schema: StructType
) -> Iterator[DataFrame]:
    """Broadcast ``step`` and apply it to each slice of texts. The broadcast is destroyed on exit."""
    broadcast_step = texts.sparkSession.sparkContext.broadcast(step)

    def apply_to_slices(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                broadcast_step.value(batch[row_slice])
                for row_slice in slice_bounds(batch["text"])
            )

    try:
        yield map_batches(texts, apply_to_slices, schema)
    finally:
        broadcast_step.destroy()


def _select_exact_match_items(batches: Batches, min_words: int) -> Batches:
    """Select items that are short or written in a script without spaces.

    If an item's text has no words, its answer is used as the text.
    """
    for batch in batches:
        for items in (batch[row_slice] for row_slice in slice_bounds(batch["text"])):
            word_counts = plain_words(items["text"]).counts
            text = pc.if_else(word_counts > 0, items["text"], items["answer"])
            answer = pc.if_else(word_counts > 0, items["answer"], "")
            fine_counts = fine_words(text).counts
            needs_exact_match = (fine_counts > 0) & (
                (word_counts < min_words) | (fine_counts > word_counts)
            )
            yield pa.record_batch(
                [items["item_id"], text, answer], items.schema
            ).filter(needs_exact_match)


def _split_into_passages(batches: Batches, min_words: int) -> Batches:
    """Emit one row per item passage, with its word hashes and the answer's trailing word hashes."""

    def pack_hash_ranges(
        hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        return to_binary_array(
            hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    for batch in batches:
        for row_slice in slice_bounds(batch["text"]):
            words = plain_words(batch["text"][row_slice])
            answers = plain_words(batch["answer"][row_slice])
            passages = Passages(words)
            item_indices, starts = passages.text_numbers, passages.first_words
            lengths = np.minimum(words.counts[item_indices] - starts, PASSAGE_WORDS)
            has_answer = answers.counts > 0
            answer_ends = np.where(
                has_answer, len(words.hashes) + answers.bounds[1:], words.bounds[1:]
            )
            answer_lengths = np.where(
                has_answer,
                np.minimum(answers.counts, PASSAGE_WORDS),
                np.minimum(words.counts, ANSWER_SUFFIX_WORDS),
            )[item_indices]
            all_hashes = np.concatenate([words.hashes, answers.hashes])
            queries = {
                "item_id": batch["item_id"][row_slice].take(item_indices),
                "item_words": words.counts[item_indices],
                "terms": passages.packed_terms(),
                "words": pack_hash_ranges(
                    words.hashes, words.bounds[item_indices] + starts, lengths
                ),
                "answer": pack_hash_ranges(
                    all_hashes,
                    answer_ends[item_indices] - answer_lengths,
                    answer_lengths,
                ),
            }
            yield pa.record_batch(queries).filter(
                words.counts[item_indices] >= min_words
            )
