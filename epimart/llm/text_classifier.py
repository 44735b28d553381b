"""Logistic regression text classifier using text shape features and label-predictive cue words."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, log, when

from epimart.llm.arrays import distinct_per_list, to_list_array
from epimart.llm.tables import join_lookup, deterministic_rand, stored
from epimart.llm.tasks import map_texts
from epimart.llm.words import Words, is_between, plain_words, split_on_whitespace

WORD_BUCKETS = 1 << 20
# A cue word must meet both thresholds. The G-test threshold is rarely reached by chance.
MIN_G_STATISTIC = 25.0
MIN_LOG_RATIO = 2.0
MAX_CUE_WORDS = 4_096
L2_PENALTY = 1.0

# ASCII character classes whose frequencies are used as shape features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",",
    "!?",
    "#*$%&|<>=_~^",
)
_BYTE_TO_CLASS = np.full(256, len(_CHARACTER_CLASSES))
for _kind, _characters in enumerate(_CHARACTER_CLASSES):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind


@dataclass(frozen=True)
class TextClassifier:
    """Trained model. ``cues`` has a log ratio per word bucket; ``base_rate`` is the class prior."""

    cues: np.ndarray
    coefficients: np.ndarray
    intercept: float
    base_rate: float


def train_classifier(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = 10_000
) -> TextClassifier:
    """Train a classifier on the 0/1 ``label_col`` using at most ``max_examples`` documents.

    Examples are sampled by a hash of ``doc_id``, skipping null ids and labels. Duplicate ids and
    texts are merged and their labels averaged. With no examples, the model always predicts 0.5.
    """
    spark = docs.sparkSession
    sampled = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(deterministic_rand("doc_id"))
        .limit(max_examples)
    )
    with stored(sampled) as sampled, stored(
        _deduplicate_examples(docs, sampled)
    ) as examples:
        cues = _select_cue_words(examples)
        broadcast_cues = spark.sparkContext.broadcast(cues)

        def featurize(texts: pa.Array) -> pa.Array:
            [features] = _extract_features(texts, [broadcast_cues.value])
            return to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )

        features = map_texts(spark, featurize, "array<double>").alias("features")
        table = examples.select("label", features).toArrow()
    n_features = _extract_features(pa.array([""]), [cues])[0].shape[1]
    matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = table["label"].to_numpy()
    base_rate = float(targets.sum() + 0.5) / (len(targets) + 1)
    return TextClassifier(cues, *_fit_logistic(matrix, targets, base_rate), base_rate)


def predict_log_odds(
    spark: SparkSession, classifiers: Sequence[TextClassifier]
) -> Column:
    """Return an array of each classifier's log odds for the full ``text``; null counts as empty."""
    broadcast_models = spark.sparkContext.broadcast(classifiers)

    def score(texts: pa.Array) -> pa.Array:
        models = broadcast_models.value
        features = _extract_features(texts, [model.cues for model in models])
        logits = [
            x @ model.coefficients + model.intercept
            for x, model in zip(features, models)
        ]
        return to_list_array(
            np.stack(logits, axis=1).ravel(), np.arange(len(texts) + 1) * len(models)
        )

    return map_texts(spark, score, "array<double>")


def _deduplicate_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    return (
        join_lookup(docs.select("doc_id", "text"), sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )


def _select_cue_words(examples: DataFrame) -> np.ndarray:
    """Return each word bucket's positive-to-negative log likelihood ratio, or 0 for non-cues."""

    def distinct_buckets(texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        return to_list_array(*distinct_per_list(_word_buckets(words), words.bounds))

    cues = np.zeros(WORD_BUCKETS, np.float32)
    positives, negatives = examples.agg(F.sum("label"), F.sum(1 - col("label"))).first()
    if not positives or not negatives:
        return cues
    buckets = map_texts(examples.sparkSession, distinct_buckets, "array<int>")
    pos_count = F.sum("label")
    neg_count = F.sum(1 - col("label"))
    total = positives + negatives
    g_statistic = sum(
        when(
            count > 0,
            2 * count * log(count / (pos_count + neg_count) * total / class_size),
        ).otherwise(0)
        for count, class_size in ((pos_count, positives), (neg_count, negatives))
    )
    log_ratio = log(
        (pos_count / positives + 2 / total) / (neg_count / negatives + 2 / total)
    )
    top_cues = (
        examples.select("label", explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(log_ratio.alias("ratio"), g_statistic.alias("surprise"))
        .filter(
            (col("surprise") >= MIN_G_STATISTIC) & (F.abs("ratio") >= MIN_LOG_RATIO)
        )
        .orderBy(desc("surprise"), "bucket")
        .take(MAX_CUE_WORDS)
    )
    cues[[row.bucket for row in top_cues]] = [row.ratio for row in top_cues]
    return cues


def _word_buckets(words: Words) -> np.ndarray:
    return (words.hashes % WORD_BUCKETS).astype(np.int32)


def _extract_features(
    texts: pa.Array, cue_tables: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return one feature matrix per cue table, with one row per text."""
    words = plain_words(texts)
    buckets = _word_buckets(words)
    n_words = np.maximum(words.counts, 1)
    distinct_buckets, offsets = distinct_per_list(buckets, words.bounds)
    unique_ratio = np.maximum(np.diff(offsets), 1) / n_words
    base_features = [
        *_shape_features(split_on_whitespace(texts)),
        unique_ratio,
        np.log(unique_ratio),
        np.log(n_words),
    ]

    def sum_cues(
        cues: np.ndarray, bucket_ids: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        hits = np.flatnonzero(cues[bucket_ids])
        text_idx = np.searchsorted(offsets, hits, side="right") - 1
        log_ratios = cues[bucket_ids[hits]]
        return [
            np.bincount(text_idx, np.maximum(sign * log_ratios, 0), len(texts))
            for sign in (1, -1)
        ]

    return [
        np.column_stack(
            [
                *base_features,
                *np.log1p(sum_cues(cues, distinct_buckets, offsets)),
                *np.sqrt(sum_cues(cues, buckets, words.bounds) / n_words),
            ]
        )
        for cues in cue_tables
    ]


def _shape_features(words: Words) -> list[np.ndarray]:
    """Return the log mean word length and the square root of each character class's frequency."""
    data = words.data
    n_classes = len(_CHARACTER_CLASSES) + 1
    positions = np.flatnonzero(
        (data < 0x80) & (data != ord(" ")) & ~is_between(data, "a", "z")
    )
    text_idx = np.searchsorted(words.byte_bounds, positions, side="right") - 1
    flat_idx = text_idx * n_classes + _BYTE_TO_CLASS[data[positions]]
    counts = np.bincount(flat_idx, minlength=len(words.counts) * n_classes).reshape(
        -1, n_classes
    )
    # Smooth with pseudocounts for a few typical words to avoid extreme values on very short texts.
    n_bytes = np.diff(words.byte_bounds) + 48
    n_words = words.counts + 8
    return [np.log(n_bytes / n_words), *np.sqrt(counts.T / n_bytes)]


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, base_rate: float
) -> tuple[np.ndarray, float]:
    """Fit by Newton's method on standardised features, L2-regularised toward the base rate."""
    prior = np.log(base_rate / (1 - base_rate))
    if not len(targets):
        return np.zeros(features.shape[1]), prior
    means = features.mean(axis=0)
    stds = np.maximum(features.std(axis=0), 0.05)
    inputs = np.column_stack([(features - means) / stds, np.ones(len(targets))])
    weights = np.zeros(inputs.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = prior + inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY * weights @ weights / 2
        )

    while True:
        probs = (1 + np.tanh((prior + inputs @ weights) / 2)) / 2
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + L2_PENALTY * weights
        )
        candidate = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(candidate) > loss(weights) - 1e-6:
            break
        weights = candidate
    coefficients = weights[:-1] / stds
    return coefficients, float(prior + weights[-1] - means @ coefficients)
