"""The benchmark items here are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_leaks,
    find_leaks,
)
from epimart.llm.latent_space import hashes_to_terms
from epimart.llm.words import plain_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    replace_words,
    make_text,
    words,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def leaking_pairs(docs, benchmark, config=LeakSearchConfig()):
    leaks = find_leaks(docs, benchmark, config).selectExpr("doc_id", "inline(leaks)")
    return collect_sorted_rows(leaks, "doc_id", "item_id")


def assert_fitted_on_every_passage(space, item, texts):
    """Assert that word cosine similarities match a dense SVD. Assumes equal IDF for the item's words."""
    vocabulary = item.split()
    passages = [
        tokens[start : start + 32]
        for tokens in map(str.split, [item, *texts])
        for start in range(0, max(len(tokens) - 16, 1), 16)
    ]
    counts = np.array(
        [[passage.count(word) for word in vocabulary] for passage in passages]
    )
    exact = (
        np.linalg.svd(counts, full_matrices=False).Vh[: np.linalg.matrix_rank(counts)].T
    )
    fitted = space.embed(hashes_to_terms(plain_words(pa.array([item])).hashes)[:, None])
    exact, fitted = (
        vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for vectors in (exact, fitted)
    )
    np.testing.assert_allclose(fitted @ fitted.T, exact @ exact.T, atol=1e-3)


def test_latent_space_is_fitted_on_all_passages(spark, fitted_spaces):
    item = " ".join(f"term{letter}" for letter in "abcdefghijkl")
    texts = [
        f"terma termb terma {make_text(1, 200)} termc termd",
        f"{make_text(2, 40)} terme termf {make_text(3, 300)} termg",
        *(f"termh termi {make_text(n, 100)}" for n in range(150)),
    ]
    find_leaks(
        documents(spark, enumerate([*texts, None])),
        make_df(spark, BENCHMARK_SCHEMA, [(1, item)]),
    )
    assert_fitted_on_every_passage(*fitted_spaces, item, texts)


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(1)
    for size in range(90):
        first = rng.choices("abc", k=size)
        second = rng.choices("abcd", k=size * 7 % 50)
        row = [0] * (len(second) + 1)
        for word in first:
            prev_row, row = row, [0]
            for n, other in enumerate(second):
                row.append(max(row[n], prev_row[n + 1], prev_row[n] + (word == other)))
        assert lcs_length(first, second) == row[-1]


def test_flags_only_copies_and_paraphrases_with_answers(spark):
    question = make_text("question", 30)
    answer = "quorum of xylophones"
    essay = make_text("essay", 300)
    paraphrase = replace_words(question, *range(0, 30, 2))
    items = [(1, question, answer), (1, question, answer), (2, essay, None)]
    items += [
        (3, None, None),
        (4, "", ""),
        (5, make_text(1, 3), None),
        (None, make_text("tiny", 6), None),
    ]
    rows = [
        (1, f"{make_text(1, 70)} {question} {make_text(2, 70)}"),
        (2, question.upper().replace(" ", ",\n« ")),
        (3, f"{make_text(3, 50)} {replace_words(question, 3, 9, 15, 21, 27)}"),
        (4, f"{make_text(4, 50)} {paraphrase} {make_text(5, 5)} {answer}"),
        (5, f"{make_text(6, 50)} {paraphrase} {make_text(7, 200)} {answer}"),
        (6, " ".join(reversed(question.split()))),
        (7, f"{make_text(8, 200_000)} {' '.join(essay.split()[100:150])} {question}"),
        (8, f"{make_text(9, 40)} {make_text('tiny', 6)} {make_text(10, 40)}"),
        (None, question),
        *EDGE_CASE_ROWS,
    ]
    benchmark = make_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    expected = [(None, 1), (1, 1), (2, 1), (3, 1), (4, 1), (7, 1), (7, 2), (8, None)]
    assert leaking_pairs(documents(spark, rows), benchmark) == expected


def test_cosine_search_has_high_recall_against_exhaustive_search(spark):
    """Use many more items than dimensions, split into two blocks, with Zipf-distributed words."""
    rng = random.Random(3)
    vocabulary = words("vocabulary", 8_000)
    frequencies = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def sample_text(count):
        return " ".join(rng.choices(vocabulary, frequencies, k=count))

    items = [(n, sample_text(rng.randint(15, 45))) for n in range(400)]
    edited_items = [
        replace_words(item, *rng.sample(range(15), n % 5)) for n, item in items[:60]
    ]
    rows = [
        (n, f"{sample_text(n % 20)} {leak} {sample_text(20)}")
        for n, leak in enumerate(edited_items)
    ]
    docs = documents(spark, rows + [(n, sample_text(60)) for n in range(60, 100)])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    exhaustive_pairs = leaking_pairs(docs, benchmark, LeakSearchConfig(min_cosine=-1e9))
    cosine_pairs = leaking_pairs(docs, benchmark, LeakSearchConfig(block_passages=400))
    assert set(cosine_pairs) <= set(exhaustive_pairs) <= {(n, n) for n in range(60)}
    assert len(cosine_pairs) >= 0.97 * len(exhaustive_pairs) > 55


@pytest.mark.parametrize("others", [0, 3_000])
def test_detects_short_edited_item_regardless_of_unrelated_rows(spark, others):
    item = make_text("short item", 10)
    other_syllables = "fa ge hi jo ku".split()
    unrelated = [(n, make_text(n, 30, other_syllables)) for n in range(1, others + 1)]
    docs = documents(
        spark, [(0, replace_words(item, 2, 6)), *unrelated[others // 10 :]]
    )
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(0, item), *unrelated[: others // 10]]
    )
    assert leaking_pairs(docs, benchmark) == [(0, 0)]


def test_frequent_paraphrase_has_same_overlap_as_single_copy(spark):
    item = make_text("popular", 30)
    paraphrase = replace_words(item, *range(2, 29, 3))
    unrelated = [(n, make_text(n, 40)) for n in range(1_000, 3_000)]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, item)])

    def collect_overlaps(n_copies):
        rows = [(n, f"{make_text(n, n % 7)} {paraphrase}") for n in range(n_copies)]
        leaks = find_leaks(documents(spark, rows + unrelated), benchmark)
        return collect_sorted_rows(
            leaks.selectExpr("doc_id", "inline(leaks)"), "doc_id", "overlap"
        )

    [(_, overlap)] = collect_overlaps(1)
    assert collect_overlaps(1_000) == [(n, overlap) for n in range(1_000)]


def test_ignores_overlap_of_only_common_words(spark):
    rng = random.Random(5)
    filler = words("filler", 10)
    item = f"{' '.join(filler)} {make_text('subject', 5)}"
    rows = [(n, " ".join(rng.sample(filler, 10))) for n in range(2, 500)]
    docs = documents(
        spark, [(0, item), (1, replace_words(item, *range(10, 15))), *rows]
    )
    assert leaking_pairs(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, item)])) == [
        (0, 1)
    ]


def test_detects_13gram_overlap_anywhere_in_long_item(spark):
    item = words("quoted", 70)
    repeated_words = ["la"] * 13
    rows = [
        (n, f"{make_text(n, n % 37)} {' '.join(item[n : n + 13])}") for n in range(58)
    ]
    rows += [(100, " ".join(item[:12])), (101, replace_words(" ".join(item[:14]), 7))]
    rows += [(102, " ".join(repeated_words))]
    items = [(1, " ".join(item)), (2, " ".join(repeated_words + words("song", 50)))]
    actual = leaking_pairs(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert actual == [(n, 1) for n in range(58)]


def test_short_items_and_scripts_without_spaces_are_matched_exactly(spark):
    answer = make_text("long answer", 40)
    clause = "蓝色的河流在第七座桥下转了几个弯"
    clauses = "春天来了，花都开了，鸟在唱歌，鱼在游泳，风很温暖，谁在看书"
    items = [(1, "Who built Zembla?", answer), (2, "Capital of Zembla?", "Onhava")]
    items += [
        (3, clause, None),
        (4, clauses, None),
        (5, "Why so?", None),
        (6, "你好", None),
    ]
    items += [(7, "?", make_text("only answer", 8))]
    # These documents are synthetic test data.
    rows = [
        (
            1,
            f"{make_text(1, 20)} WHO built «Zembla»? Answer: {answer} {make_text(2, 20)}",
        ),
        (2, f"{make_text(3, 5)} capital of Zembla: Onhava. {make_text(4, 5)}"),
        (3, f"{make_text(5, 3)} 请问{clause}呢"),
        (4, f"他说{clauses}呢"),
        (5, "why so"),
        (7, f"{make_text(6, 9)} {make_text('only answer', 8)}"),
        (10, f"Who built Zembla? {make_text(7, 50)} capital of Zembla"),
        (11, f"{make_text(8, 9)} why so 大家你好吗 {clause[:-1]}"),
        (12, None),
    ]
    benchmark = make_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    leaks = find_leaks(documents(spark, rows), benchmark).selectExpr(
        "doc_id", "inline(leaks)"
    )
    expected = [(1, 1, 20), (2, 2, 5), (3, 3, 3), (4, 4, 0), (5, 5, 0), (7, 7, 9)]
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "first_word") == expected


def test_drop_leaks_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, make_text("item", 20)), (1, make_text("item", 20)), *EDGE_CASE_ROWS]
    )
    clean_docs = drop_leaks(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, make_text("item", 20))])
    )
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_columns_untouched(clean_docs, docs)


def test_empty_benchmark_yields_no_leaks(spark):
    leaks = find_leaks(
        documents(spark, [(1, make_text(1, 20))]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(leaks) == [(1, [])]
