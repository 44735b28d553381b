"""Latent semantic analysis of passages, using TF-IDF weights and a distributed randomised SVD.

Words are hashed to a fixed number of terms. Passages are sliding windows of two blocks of words
with a stride of one block, so any span of up to one block's length is fully contained in a passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from epimart.llm.tasks import Batches, slice_bounds, sum_arrays, sanitized_text
from epimart.llm.words import Words, plain_words

TERMS = 1 << 20
PADDING_TERM = TERMS
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Added to the block count when computing IDF, so that a word can be rare even in a tiny corpus.
SMOOTHING_BLOCKS = 1_000
# Caps the model size. In a larger vocabulary, multiple terms share a column.
MAX_COLUMNS = 1 << 15
OVERSAMPLING = 8
# Sized so that the running sums of word vectors fit in the CPU cache.
LISTS_PER_SUM = 384
ROWS_PER_PIECE = 32


@dataclass(frozen=True)
class Passages:
    """The passages in a slice of texts. A text without words has no passages."""

    words: Words

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets delimiting each text's passages."""
        return lengths_to_offsets(np.maximum(np.diff(self._block_bounds) - 1, 0))

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return parent_indices(self.bounds)

    @cached_property
    def first_words(self) -> np.ndarray:
        """The word offset of each passage within its text."""
        return BLOCK_WORDS * concat_ranges(0, np.diff(self.bounds))

    @cached_property
    def first_blocks(self) -> np.ndarray:
        return concat_ranges(self._block_bounds[:-1], np.diff(self.bounds))

    @cached_property
    def blocks(self) -> np.ndarray:
        """One row of terms per block, padded with ``PADDING_TERM``."""
        terms = np.full(self._block_bounds[-1] * BLOCK_WORDS, PADDING_TERM, np.int32)
        positions = concat_ranges(
            self._block_bounds[:-1] * BLOCK_WORDS, self.words.counts
        )
        terms[positions] = hashes_to_terms(self.words.hashes)
        return terms.reshape(-1, BLOCK_WORDS)

    def packed_terms(self) -> pa.Array:
        """Pack each passage's terms into one binary value, the input format for the SVD."""
        terms = np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )
        return to_binary_array(terms.ravel(), np.arange(len(terms) + 1) * PASSAGE_WORDS)

    @cached_property
    def _block_bounds(self) -> np.ndarray:
        counts = self.words.counts
        return lengths_to_offsets(
            np.maximum(-(-counts // BLOCK_WORDS), 2 * (counts > 0))
        )


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus statistics for IDF. ``counts`` holds the number of blocks containing each term."""

    counts: np.ndarray
    n_documents: int
    n_blocks: int

    @property
    def weights(self) -> np.ndarray:
        """Each term's IDF: roughly the negative log probability that it occurs in a passage."""
        weights = np.log1p((self.n_blocks + SMOOTHING_BLOCKS) / (2 * self.counts + 1))
        weights[PADDING_TERM] = 0
        return weights.astype(np.float32)

    def __add__(self, other: "CorpusCounts") -> "CorpusCounts":
        return CorpusCounts(
            self.counts + other.counts,
            self.n_documents + other.n_documents,
            self.n_blocks + other.n_blocks,
        )

    def __sub__(self, part: "CorpusCounts") -> "CorpusCounts":
        return CorpusCounts(
            self.counts - part.counts,
            self.n_documents - part.n_documents,
            self.n_blocks - part.n_blocks,
        )


@dataclass(frozen=True)
class LatentSpace:
    """Word embeddings. ``columns`` maps terms to rows of ``vectors`` (a zero row if unknown)."""

    columns: np.ndarray
    vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Sum the word vectors for each row of terms."""
        embeddings = np.zeros((len(terms), self.vectors.shape[1]), np.float32)
        for columns in self.columns[terms].T:
            embeddings += self.vectors.take(columns, axis=0)
        return embeddings


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % TERMS).astype(np.int32)


def count_block_frequencies(docs: DataFrame) -> CorpusCounts:
    """Count the blocks containing each term, over the full text of all documents."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(TERMS + 1)
        n_documents = 0
        n_blocks = 0
        for batch in batches:
            for text_slice in slice_bounds(batch["text"]):
                blocks = np.sort(
                    Passages(plain_words(batch["text"][text_slice])).blocks
                )
                blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = PADDING_TERM
                np.add.at(counts, blocks.ravel(), 1.0)
                n_blocks += len(blocks)
            n_documents += len(batch)
        yield np.append(counts, [n_documents, n_blocks])

    totals = sum_arrays(
        docs.select(sanitized_text().alias("text")), count_partition, (TERMS + 3,)
    )
    counts, (n_documents, n_blocks) = np.split(totals, [-2])
    return CorpusCounts(counts, int(n_documents), int(n_blocks))


def fit_latent_space(
    anchors: np.ndarray,
    docs: DataFrame,
    corpus_weight: float,
    weights: np.ndarray,
    rank: int,
) -> LatentSpace:
    """Factorise the TF-IDF matrix A built from the ``anchors`` and all document passages.

    The anchors are a bounded set of passages, one row of terms each, and define the vocabulary.
    Anchor rows of A have squared norm 1, and document rows have squared norm ``corpus_weight``.

    Uses the range finder of Halko, Martinsson and Tropp (2011), in two scans of the documents.
    Tasks multiply their rows of A by a random basis and then by its orthonormalised image. A is
    never materialized, and only fixed-size sums are collected.

    Each word vector is rescaled so that its norm is the word's IDF. Rare words identify a passage
    best, but have small loadings on the leading singular vectors and would otherwise be
    underweighted.
    """
    vocabulary = np.setdiff1d(anchors, [PADDING_TERM])
    n_columns = min(len(vocabulary), MAX_COLUMNS)
    columns = np.full(TERMS + 1, n_columns, np.uint16)
    columns[vocabulary] = np.arange(len(vocabulary)) % n_columns
    idf = np.zeros(n_columns + 1, np.float32)
    np.maximum.at(idf, columns[vocabulary], weights[vocabulary])
    anchor_matrix = _TfIdf(
        columns[anchors].reshape(-1, BLOCK_WORDS), 2 * np.arange(len(anchors)), idf
    )
    texts = docs.select(sanitized_text().alias("text"))

    def distributed_product(product: Callable, basis: np.ndarray) -> np.ndarray:
        anchor_product = product(anchor_matrix, basis)
        factors = docs.sparkSession.sparkContext.broadcast((columns, idf, basis))
        iter_products = partial(_iter_matrix_products, product=product, factors=factors)
        corpus_product = sum_arrays(texts, iter_products, anchor_product.shape)
        factors.destroy()
        return anchor_product + corpus_weight * corpus_product

    random_basis = np.random.default_rng(0).standard_normal(
        (n_columns, rank + OVERSAMPLING)
    )
    basis = np.linalg.qr(distributed_product(_TfIdf.gram_times, random_basis))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        distributed_product(_TfIdf.gram_within, basis)
    )
    singular_vectors = (
        basis @ eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]][:, -rank:]
    )

    scales = idf[:-1] / np.maximum(np.linalg.norm(singular_vectors, axis=1), 1e-12)
    vectors = np.pad(singular_vectors * scales[:, None], ((0, 1), (0, 0)))
    return LatentSpace(columns, vectors.astype(np.float32))


@dataclass(frozen=True)
class _TfIdf:
    """A sparse TF-IDF matrix A with one L2-normalised row per passage.

    Each row covers a block in ``first_blocks`` and the block after it. ``blocks`` holds each word's
    column index. The last column is for unknown words; it has an ``idf`` of 0 and is not part of A.
    """

    blocks: np.ndarray
    first_blocks: np.ndarray
    idf: np.ndarray

    def gram_times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix by the basis: ``A.T @ A @ basis``."""
        projections = self._times(basis)
        projections *= self._scales
        block_sums = np.zeros((len(self.blocks), basis.shape[1]), np.float32)
        block_sums[self.first_blocks] = projections
        block_sums[self.first_blocks + 1] += projections
        block, column = self._cells
        order = np.argsort(column, kind="stable")
        sizes = np.bincount(column, minlength=len(basis))
        return _sum_rows(block_sums, block[order], sizes) * self.idf[:-1, None]

    def gram_within(self, basis: np.ndarray) -> np.ndarray:
        """Project the Gram matrix onto the basis: ``basis.T @ A.T @ A @ basis``."""
        projections = self._times(basis).astype(np.float64)
        return projections.T @ projections

    def _times(self, basis: np.ndarray) -> np.ndarray:
        block, column = self._cells
        vectors = basis.astype(np.float32) * self.idf[:-1, None]
        block_sums = _sum_rows(
            vectors, column, np.bincount(block, minlength=len(self.blocks))
        )
        projections = block_sums.take(self.first_blocks, axis=0)
        projections += block_sums.take(self.first_blocks + 1, axis=0)
        projections *= self._scales
        return projections

    @cached_property
    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        """The block index and column index of each in-vocabulary word."""
        known_positions = np.flatnonzero(self.blocks < len(self.idf) - 1)
        return known_positions // BLOCK_WORDS, self.blocks.ravel()[known_positions]

    @cached_property
    def _scales(self) -> np.ndarray:
        """Inverse L2 row norms. A word's n-th repeat adds (2n + 1) * IDF^2 to the squared norm."""
        rows = np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )
        sq_norms = np.zeros(len(rows), np.float32)
        repeats = np.float32(0)
        prev_columns = -1
        for columns in np.sort(rows.astype(np.int32)).T.copy():
            repeats = (repeats + 1) * (columns == prev_columns)
            prev_columns = columns
            sq_norms += self.idf.take(columns) ** 2 * (2 * repeats + 1)
        return np.divide(1, np.sqrt(sq_norms), out=sq_norms, where=sq_norms > 0)[
            :, None
        ]


def _iter_matrix_products(
    batches: Batches, product: Callable, factors: Broadcast
) -> Iterator[np.ndarray]:
    """Yield ``product(matrix, basis)`` for the TF-IDF matrix of each slice of texts."""
    columns, idf, basis = factors.value
    for batch in batches:
        for text_slice in slice_bounds(batch["text"]):
            passages = Passages(plain_words(batch["text"][text_slice]))
            yield product(
                _TfIdf(columns[passages.blocks], passages.first_blocks, idf), basis
            )


def _sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a segmented sum of ``matrix[row_indices]``, with segment lengths ``sizes``.

    Segments of similar length are batched and summed one position at a time. Long segments are
    split into chunks and reduced recursively.
    """
    if sizes.max(initial=0) > ROWS_PER_PIECE:
        n_chunks = -(-sizes // ROWS_PER_PIECE)
        remaining = np.repeat(sizes, n_chunks) - ROWS_PER_PIECE * concat_ranges(
            0, n_chunks
        )
        subtotals = _sum_rows(
            matrix, row_indices, np.minimum(remaining, ROWS_PER_PIECE)
        )
        return _sum_rows(subtotals, np.arange(len(subtotals)), n_chunks)
    totals = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    bounds = lengths_to_offsets(sizes)
    longest_first = np.argsort(-sizes, kind="stable")
    for batch_start in range(0, np.count_nonzero(sizes), LISTS_PER_SUM):
        batch = longest_first[batch_start : batch_start + LISTS_PER_SUM]
        starts = bounds[batch]
        lengths = sizes[batch]
        acc = np.zeros_like(totals[: len(batch)])
        for offset in range(lengths[0]):
            n_active = np.count_nonzero(lengths > offset)
            acc[:n_active] += matrix.take(
                row_indices[starts[:n_active] + offset], axis=0
            )
        totals[batch] = acc
    return totals
