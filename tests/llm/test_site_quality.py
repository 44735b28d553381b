"""The sites and the placeholder toxic word are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from epimart.llm.site_quality import score_with_sites, parse_site
from epimart.llm.text_classifier import train_classifier
from tests.llm.corpus import NO_BROADCASTS, EDGE_CASE_ROWS, documents, make_text
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, good int"


def make_labelled_text(seed, is_good):
    text = make_text(seed, 40 + seed % 60)
    if is_good:
        return text
    return [text.upper().replace(" ", "!! "), text.replace(" ", " grobnik ", 2)][
        seed % 2
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, make_labelled_text(n, n % 5 > 1)) for n in range(500)]
    labels = [(n, int(n % 5 > 1)) for n in range(500)]
    labels += [(None, 1), (1, None), (9001, 0), (9006, 1), (9006, 0), (-1, 1)]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    return train_classifier(
        docs, make_df(spark, LABEL_SCHEMA, labels), "good", max_examples=400
    )


def collect_scores(spark, classifier, rows):
    docs = documents(spark, rows, ", url string")
    scores = score_with_sites(docs, {"good": classifier}, *parse_site(col("url")))
    return scores.select("doc_id", "host", "path", "good.*").collect()


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.A.example/news/1?x=/y/",
        "http://b.example/page",
        "not a url",
        None,
    ]
    sites = (
        make_df(spark, "url string", zip(urls))
        .select(*parse_site(col("url")))
        .collect()
    )
    assert sites == [
        ("a.example", "news"),
        ("b.example", ""),
        (None, None),
        (None, None),
    ]


def test_scores_unseen_and_edge_case_documents(spark, classifier):
    rows = [
        (n, make_labelled_text(n, n % 3), f"http://{n % 7}.example/")
        for n in range(1_000, 1_300)
    ]
    scores = collect_scores(
        spark, classifier, rows + [(*row, None) for row in EDGE_CASE_ROWS]
    )
    assert len(scores) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scores)
    assert (
        np.mean(
            [(row.score > 0.5) == bool(row.doc_id % 3) for row in scores if row.host]
        )
        > 0.98
    )
    # Site rates that differ only by sampling noise are shrunk to the corpus-wide rate.
    assert np.ptp([row.path_rate for row in scores]) < 0.05


def test_site_priors_adjust_scores_and_sparse_sites_shrink_toward_parent(
    spark, classifier, configure
):
    configure(NO_BROADCASTS)
    good_docs_per_ten = {
        "fine/news": 10,
        "fine/blog": 9,
        "fine/forum": 5,
        "spam/a": 1,
        "spam/b": 0,
    }
    site_labels = [
        (site, n % 10 < n_good)
        for site, n_good in good_docs_per_ten.items()
        for n in range(60)
    ]
    site_labels += [("tiny/a", False)]
    texts = [
        (site, make_labelled_text(n, is_good))
        for n, (site, is_good) in enumerate(site_labels)
    ]
    probe_sites = [
        "fine/news",
        "fine/forum",
        "fine/new",
        "spam/new",
        "tiny/a",
        "unseen/a",
    ]
    rows = [
        (n, text, "http://" + site.replace("/", ".example/") + "/page")
        for n, (site, text) in enumerate(
            [*((site, "Ba DE!") for site in probe_sites), *texts]
        )
    ]
    scores = sorted(collect_scores(spark, classifier, rows))
    news, forum, new_on_fine, new_on_spam, tiny, unseen = scores[: len(probe_sites)]

    assert unseen.path_rate == pytest.approx(0.5, abs=0.03)
    assert new_on_spam.path_rate < 0.1 < tiny.path_rate < unseen.path_rate
    assert new_on_fine.path_rate == pytest.approx(new_on_fine.host_rate)
    assert (
        forum.path_rate
        < 0.55
        < 0.75
        < new_on_fine.path_rate
        < 0.85
        < 0.95
        < news.path_rate
    )
    assert news.evidence == pytest.approx(new_on_spam.evidence)
    assert news.score > forum.score > new_on_spam.score


def test_untrained_classifier_returns_neutral_score(spark):
    rows = [(1, make_text(1, 30), "http://a.example/")]
    untrained = train_classifier(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, []), "good"
    )
    assert [row.score for row in collect_scores(spark, untrained, rows)] == [0.5]
