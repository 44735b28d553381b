"""The three languages here are synthetic test data."""

from itertools import pairwise, product

import numpy as np
import pytest

from epimart.llm.crf import forward_backward, potentials
from epimart.llm.language_id import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_sorted_rows

LANGUAGES = {
    "aa": "ba de ki lo mu na re".split(),
    "bb": "ba de sch ung tz ör".split(),
    "cc": "жа ли но ку де".split(),
}
TRAINING = LanguageTrainingConfig(documents=20, runs=1_500, shards=2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(n, 80, LANGUAGES[lang]), lang)
        for n in range(40)
        for lang in LANGUAGES
    ]
    rows += [(*row, "aa") for row in EDGE_CASE_ROWS[:3]] + [
        (1, "no label", None),
        (2, "123", "digits"),
    ]
    return train_language_model(documents(spark, rows, ", lang string"), TRAINING)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(potentials(scores), lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [lang for _ in range(100) for lang in LANGUAGES]
    rows = [
        (n, make_text(f"unseen {n}", 5 + n % 20, LANGUAGES[lang]))
        for n, lang in enumerate(expected)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, rows), model), "doc_id", "lang", "score"
    )
    assert model.languages == list(LANGUAGES)
    assert [lang for _, lang, _ in predictions] == expected
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_segments_mixed_text_and_predicts_dominant_language(spark, model):
    segments = [("aa", 300), ("cc", 4), ("bb", 696)]
    text = ". ".join(
        make_text(lang, count, LANGUAGES[lang][2:]) for lang, count in segments
    )
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert list(map(tuple, row.segments)) == [
        ("aa", 0, 300),
        ("cc", 300, 4),
        ("bb", 304, 696),
    ]
    assert (row.lang, row.score) == ("bb", pytest.approx(0.696, abs=0.02))


def test_context_resolves_ambiguous_word(spark, model):
    rows = [(1, "kilo muna badeba reki lomu"), (2, "schung tzör badeba örtz ungsch")]
    predictions = identify_languages(documents(spark, rows), model).select(
        "doc_id", "segments.lang"
    )
    assert collect_sorted_rows(predictions) == [(1, ["aa"]), (2, ["bb"])]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "12 + 3 = 15 🙂"), *EDGE_CASE_ROWS]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows)
    assert [row for row in predictions if row[1] not in LANGUAGES] == [
        (doc_id, "und", 0.0, []) for doc_id in (1, 9001, 9002, 9003)
    ]


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words", None)], ", lang string")
    assert collect_sorted_rows(
        identify_languages(docs, train_language_model(docs))
    ) == [(1, "und", 0.0, [])]


def test_trains_on_very_long_word(spark):
    rows = [(1, "東京都" * 200_000, "ja"), (2, make_text(2, 50), "aa")]
    docs = documents(spark, rows, ", lang string")
    predictions = identify_languages(docs, train_language_model(docs, TRAINING))
    assert collect_sorted_rows(predictions, "doc_id", "lang") == [(1, "ja"), (2, "aa")]


def test_rejects_too_many_languages(spark):
    docs = documents(spark, [(n, "word", str(n)) for n in range(4)], ", lang string")
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(docs, LanguageTrainingConfig(max_languages=3))
