import random
import re
from itertools import combinations

import numpy as np
import pytest

from epimart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from epimart.llm.sketches import EMPTY_BIN, sketch_sets
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    replace_words,
    make_text,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_duplicate_groups(rows, size):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - size + 1, bool(words)))
        return {tuple(words[start : start + size]) for start in starts}

    shingle_sets, groups = [get_shingles(text) for _, text in rows], [
        {n} for n in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    ids = [doc_id for doc_id, _ in rows]
    min_ids = [min({ids[n] for n in group} - {None}, default=None) for group in groups]
    return sort_rows(
        (n, len(s), min_id, n == min_id)
        for n, s, min_id in zip(ids, shingle_sets, min_ids)
    )


def make_near_duplicate_corpus():
    """Build rows with transitive matches, near-threshold variants (base text omitted) and shared boilerplate."""
    rng = random.Random(1)
    base_text = make_text("family", 100)
    boilerplate = make_text("boilerplate", 80)
    chain_words = make_text("river", 400).split()
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(0, 100, 7), 2 + n % 2))
            for n in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{boilerplate} {make_text(n, 5 + n)}" for n in range(60)),
        *[make_text("copied", 30)] * 40,
        *["a b c d e f g", "a b c d e f g h", "h i j k l m", "h i j k l m n"],
        *["Two  WORDS", "two\nwords", "two words more", "É", "é", "", None],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, make_text("copied", 30)), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("size", [1, 3, 40, 4_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**63, (100, 3 * size), np.uint64
    )
    bounds = np.arange(101) * 2 * size
    first = sketch_sets(elements[:, : 2 * size].ravel(), bounds, 128)
    second = sketch_sets(elements[:, size:].ravel(), bounds, 128)
    similarity = (first == second).mean(axis=1)
    assert EMPTY_BIN not in first
    assert similarity.mean() == pytest.approx(1 / 3, abs=0.015)
    assert similarity.std() < 1.25 * np.sqrt(2 / 9 / 128)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_duplicate_groups_match_brute_force(spark, configure, settings):
    configure(settings)
    rows = make_near_duplicate_corpus()
    actual = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(actual) == reference_duplicate_groups(rows, 4)


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(1, 200)
    rows = [
        (4, text),
        (2, replace_words(text, 9)),
        (3, text.upper()),
        (None, text),
        (5, ""),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        {rows[1], rows[4], *EDGE_CASE_ROWS}
    )
    assert_columns_untouched(deduplicated, docs)
