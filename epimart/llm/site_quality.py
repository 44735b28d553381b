"""Document scoring with hierarchical site priors.

A text classifier alone is uncertain about many documents, but documents from the same host, and
especially the same path, tend to be similar. The positive rate is therefore estimated at three
levels: corpus, host and path. Each level's rate is the prior for the next, so a small site is shrunk
toward its parent while a large site's estimate is dominated by its own data. Prior strengths are
estimated from the between-site and within-site variance. A document's score combines its path's
rate with the classifier's evidence using Bayes' rule.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    var_pop,
    when,
)

from epimart.llm.tables import join_lookup, materialize
from epimart.llm.text_classifier import TextClassifier, predict_log_odds

# Bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6
_PROBABILITY_EPSILON = 1e-9


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.``, and the first directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_with_sites(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    host: Column,
    path: Column,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``host``, ``path`` and one struct per classifier.

    Each struct holds the text's ``evidence`` as a log-likelihood ratio, the leave-one-out posterior
    ``host_rate`` and ``path_rate``, and the resulting probability ``score``.

    Rates are computed over all rows, including duplicates. Null texts are treated as empty, and a
    null path is treated as a distinct path. Rows with a null host are considered unrelated and get
    the corpus rate.
    """
    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    log_odds = predict_log_odds(docs.sparkSession, list(classifiers.values()))
    predictions = materialize(
        docs.select("doc_id", site.alias("site"), log_odds.alias("odds"))
    )
    probabilities = [_sigmoid(col("odds")[index]) for index in range(len(classifiers))]

    def build_totals(count: Column, summands: list[Column]) -> Column:
        return struct(count.alias("n"), array(*map(F.sum, summands)).alias("sums"))

    path_stats = materialize(
        predictions.groupBy("site").agg(
            build_totals(F.count("*"), probabilities).alias("on_path")
        )
    )
    path_sums = [col("on_path.sums")[index] for index in range(len(classifiers))]
    keyed_by_host = path_stats.withColumn("host", struct("site.host"))
    host_stats = keyed_by_host.groupBy("host").agg(
        build_totals(F.sum("on_path.n"), path_sums).alias("on_host")
    )
    site_stats = materialize(
        join_lookup(keyed_by_host, host_stats, "host").drop("host")
    )

    docs_with_stats = join_lookup(predictions, site_stats, "site")
    scores = (
        _posterior(docs_with_stats, index, classifier.base_rate).alias(name)
        for index, (name, classifier) in enumerate(classifiers.items())
    )
    return docs_with_stats.select("doc_id", "site.*", *scores)


def _posterior(
    docs_with_stats: DataFrame, classifier_idx: int, base_rate: float
) -> Column:
    log_odds = col("odds")[classifier_idx]
    probability = _sigmoid(log_odds)
    corpus_rate, host_strength, path_strength = _estimate_priors(
        docs_with_stats, classifier_idx
    )

    def shrink_rate(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = col(f"{level}.sums")[classifier_idx] - probability
        rate = (leave_one_out_sum + strength * prior) / (
            col(f"{level}.n") - 1 + strength
        )
        return when(col("site.host").isNull(), prior).otherwise(rate)

    host_rate = shrink_rate("on_host", lit(corpus_rate), host_strength)
    path_rate = shrink_rate("on_path", host_rate, path_strength)
    prior = least(
        greatest(path_rate, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    evidence = log_odds - math.log(base_rate / (1 - base_rate))
    return struct(
        evidence.alias("evidence"),
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        _sigmoid(evidence + log(prior / (1 - prior))).alias("score"),
    )


def _estimate_priors(
    docs_with_stats: DataFrame, classifier_idx: int
) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths.

    Strength is the ratio of within-group to between-group variance, both by the method of moments.
    """
    probability = _sigmoid(col("odds")[classifier_idx])
    n_host = col("on_host.n")
    n_path = col("on_path.n")
    host_mean = col("on_host.sums")[classifier_idx] / n_host
    path_mean = col("on_path.sums")[classifier_idx] / n_path
    stats = docs_with_stats.agg(
        F.count("*").alias("rows"),
        avg(probability).alias("rate"),
        F.sum(1 / n_host).alias("hosts"),
        F.sum(1 / n_path).alias("paths"),
        var_pop(host_mean).alias("host_variance"),
        F.sum((path_mean - host_mean) ** 2).alias("between_paths"),
        F.sum((probability - path_mean) ** 2).alias("within_paths"),
        avg(n_host).alias("host_size"),
        F.sum(n_path / n_host).alias("path_shares"),
    ).first()
    if not stats.rows:
        return 0.5, STRONGEST_PRIOR, STRONGEST_PRIOR

    def estimate_strength(
        ss_between: float,
        ss_within: float,
        n_groups: float,
        n_parents: float,
        size_correction: float,
    ) -> float:
        within_variance = ss_within / max(stats.rows - n_groups, 1)
        ss_excess = ss_between - (n_groups - n_parents) * within_variance
        if ss_excess <= 0 or min(n_groups - n_parents, stats.rows - n_groups) < 0.5:
            return STRONGEST_PRIOR
        return min(
            max(
                within_variance * (stats.rows - size_correction) / ss_excess,
                WEAKEST_PRIOR,
            ),
            STRONGEST_PRIOR,
        )

    within_hosts = stats.between_paths + stats.within_paths
    return (
        stats.rate,
        estimate_strength(
            stats.rows * stats.host_variance,
            within_hosts,
            stats.hosts,
            1,
            stats.host_size,
        ),
        estimate_strength(
            stats.between_paths,
            stats.within_paths,
            stats.paths,
            stats.hosts,
            stats.path_shares,
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
