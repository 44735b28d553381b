"""Word-level language identification with support for mixed-language texts.

A conditional random field labels each word using its affixes, its byte n-grams, the word itself,
its lexicon membership, and learned transitions between adjacent labels. Only document-level labels
are available, so training sequences are built by concatenating word spans from different documents.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from epimart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    pack_span_prefixes,
    to_struct_array,
    sum_per_list,
)
from epimart.llm.crf import CrfModel, CrfTrainer, forward_backward, potentials
from epimart.llm.tables import deterministic_rand, stored
from epimart.llm.tasks import (
    Batches,
    map_texts,
    map_batches,
    slice_bounds,
    sanitized_text,
)
from epimart.llm.words import Words, plain_words

UNDETERMINED = "und"
FEATURES = 1 << 17
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 3)
# Maximum words per CRF sequence. Longer texts are split into consecutive sequences.
CHAIN_WORDS = 256
LONGEST_RUN, LONGEST_RUN_BYTES = 64, 1024
RUNS_PER_CHAIN = 3
RUNS_PER_BATCH = 96

_PREDICTION_SCHEMA = (
    "lang string, score double, "
    "segments array<struct<lang: string, first_word: long, n_words: long>>"
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and training settings for language identification.

    For each language, at most ``documents`` documents are sampled, yielding fewer than
    ``runs + documents`` runs (spans of consecutive words). The language's lexicon holds the
    ``lexicon_words`` most frequent words in those runs. Each of ``shards`` tasks trains a model on
    its shard of the runs, and the models are averaged. More than ``max_languages`` distinct labels
    raises an error.
    """

    documents: int = 2_000
    runs: int = 6_000
    lexicon_words: int = 2_000
    epochs: int = 2
    shards: int = 4
    max_languages: int = 128


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, each with a code for the set of languages whose lexicons contain it."""

    words: np.ndarray
    codes: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, hashes)
        words = np.pad(self.words, (0, 1))
        codes = np.pad(self.codes, (0, 1))
        return codes[indices] * (words[indices] == hashes)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: Lexicon
    chain: CrfModel


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts count once. If no rows qualify, the model always predicts ``und``.
    """
    valid_df = docs.select("lang", sanitized_text().alias("text")).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    distinct_count = approx_count_distinct(xxhash64("text"))
    doc_counts = dict(
        valid_df.groupBy("lang").agg(distinct_count).take(config.max_languages + 1)
    )
    if len(doc_counts) > config.max_languages:
        raise ValueError(f"there are more than {config.max_languages} languages")
    if not doc_counts:
        empty = np.empty(0, np.uint64)
        untrained_crf = CrfTrainer(FEATURES, 1).model
        return LanguageModel([UNDETERMINED], Lexicon(empty, empty), untrained_crf)
    languages = sorted(doc_counts)
    with stored(_sample_runs(valid_df, doc_counts, config)) as runs_df:
        lexicon = _build_lexicon(runs_df, config.lexicon_words)

        def train(shard: pa.Table) -> pa.Table:
            model = _train_shard(shard, languages, lexicon, config.epochs)
            parameters = np.vstack([model.weights, model.transitions])
            return pa.table({"parameters": [parameters.tobytes()]})

        shard_results = (
            runs_df.groupBy("shard").applyInArrow(train, "parameters binary").collect()
        )
    mean_parameters = np.mean(
        [np.frombuffer(row.parameters, np.float32) for row in shard_results], axis=0
    )
    weights, transitions = np.split(
        mean_parameters.reshape(-1, len(languages)), [FEATURES]
    )
    return LanguageModel(languages, lexicon, CrfModel(weights, transitions))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the dominant ``lang``, its ``score`` and ``segments`` for each input row.

    The score is the expected fraction of words in the dominant language; ties are broken
    alphabetically. Segments are runs of consecutive words with the same most likely ``lang``.
    Null texts and texts without letters get ``und``, a score of 0 and no segments. Every word is
    labelled, and predictions depend only on the text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: _predict(texts, broadcast_model.value),
        _PREDICTION_SCHEMA,
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    is_trained = model.languages != [UNDETERMINED]
    should_label = pc.and_(pc.match_substring_regex(texts, r"\pL"), is_trained)
    words = plain_words(pc.if_else(should_label, texts, ""))
    encoded = pc.dictionary_encode(words.hashes)
    vocab_ids = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[vocab_ids] = np.arange(len(vocab_ids))
    scores = model.chain.scores(
        *_extract_features(words, unique_indices, model.lexicon), len(unique_indices)
    )

    n_sequences = -(-words.counts // CHAIN_WORDS)
    remaining_words = np.repeat(
        words.counts, n_sequences
    ) - CHAIN_WORDS * concat_ranges(0, n_sequences)
    emissions = potentials(scores).take(vocab_ids, axis=0)
    lengths = np.minimum(remaining_words, CHAIN_WORDS)
    marginals, _ = forward_backward(emissions, lengths, model.chain.transitions)

    expected_counts = np.array(
        [np.bincount(words.text_numbers, p, len(texts)) for p in marginals.T]
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=1)
    segment_starts = run_starts(labels, words.text_numbers)
    segments = to_struct_array(
        lang=label_names.take(labels[segment_starts]),
        first_word=segment_starts - words.bounds[words.text_numbers[segment_starts]],
        n_words=np.diff(segment_starts, append=len(labels)),
    )
    return to_struct_array(
        lang=label_names.take(
            np.where(
                words.counts > 0, expected_counts.argmax(axis=0), len(label_names) - 1
            )
        ),
        score=np.minimum(
            expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1.0
        ),
        segments=to_list_array(segments, np.searchsorted(segment_starts, words.bounds)),
    )


def _extract_features(
    words: Words, word_indices: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature ids and, for each, the position of its word in ``word_indices``."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    hashes = words.hashes[word_indices]
    lengths = ends - starts
    positions = np.arange(len(word_indices))
    feature_groups = [(hashes, positions), (lexicon.look_up(hashes), positions)]
    for size in AFFIX_BYTES:
        sizes = np.minimum(lengths, size)
        feature_groups += [
            (pack_span_prefixes(words.data, offsets, sizes), positions)
            for offsets in (starts, ends - sizes)
        ]
    for size in NGRAM_BYTES:
        counts = np.maximum(lengths - size + 1, 0)
        ngrams = pack_span_prefixes(words.data, concat_ranges(starts, counts), size)
        feature_groups.append((ngrams, np.repeat(positions, counts)))
    salted_values = [
        values ^ np.uint64(group_idx << 56)
        for group_idx, (values, _) in enumerate(feature_groups)
    ]
    features = (mix64(np.concatenate(salted_values)) % FEATURES).view(np.int64)
    return features, np.concatenate(
        [group_positions for _, group_positions in feature_groups]
    )


def _sample_runs(
    docs: DataFrame, doc_counts: dict[str, int], config: LanguageTrainingConfig
) -> DataFrame:
    """Sample a roughly equal number of runs (``lang``, ``text``, ``shard``) per language."""
    count_by_lang = create_map(
        *(lit(value) for item in doc_counts.items() for value in item)
    )
    sample_window = Window.partitionBy("lang").orderBy(deterministic_rand("text"))
    sampled_df = (
        docs.filter(
            deterministic_rand("text") * count_by_lang[col("lang")]
            < 1.5 * config.documents
        )
        .distinct()
        .withColumn("lot", row_number().over(sample_window))
        .filter(col("lot") <= config.documents)
        .withColumn(
            "runs", ceil(config.runs / count("*").over(Window.partitionBy("lang")))
        )
    )
    extract_runs = partial(_extract_runs, shards=config.shards)
    runs_df = map_batches(
        sampled_df, extract_runs, "lang string, text binary, shard long"
    )
    return runs_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _extract_runs(batches: Batches, shards: int) -> Batches:
    """Extract runs at pseudorandom offsets. Many are short so the model also learns single words."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"]):
            words = plain_words(batch["text"][row_slice])
            run_counts = batch["runs"][row_slice].to_numpy()
            run_counts = run_counts * (words.counts > 0)
            text_indices = parent_indices(lengths_to_offsets(run_counts))
            random_bits = mix64(
                sum_per_list(words.hashes, words.bounds)[text_indices]
                + concat_ranges(0, run_counts).view(np.uint64)
            )
            size_rand, offset_rand, shard_rand, _ = random_bits.view(np.uint16).reshape(
                -1, 4
            ).T / (1 << 16)
            sizes = np.minimum(
                (LONGEST_RUN**size_rand).astype(np.int64), words.counts[text_indices]
            )
            first_words = words.bounds[text_indices] + (
                offset_rand * (words.counts[text_indices] - sizes + 1)
            ).astype(int)
            starts = words.starts[first_words]
            # A text without spaces is a single word, so also cap the run length in bytes.
            lengths = np.minimum(
                words.ends[first_words + sizes - 1] - starts, LONGEST_RUN_BYTES
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"][row_slice].take(text_indices),
                    "text": to_binary_array(
                        words.data[concat_ranges(starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                    "shard": (shard_rand * shards).astype(np.int64),
                }
            )


def _build_lexicon(runs_df: DataFrame, size: int) -> Lexicon:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        return to_list_array(words.hashes.view(np.int64), words.bounds)

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    word_hash = explode(map_texts(runs_df.sparkSession, hash_words, "array<long>"))
    lexicon_table = (
        runs_df.select("lang", word_hash.alias("word"))
        .groupBy("lang", "word")
        .count()
        .filter("count > 2")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("word")
        .agg(bit_xor(xxhash64("lang")).alias("code"))
        .toArrow()
    )
    words, codes = (
        lexicon_table[name].to_numpy().view(np.uint64) for name in ("word", "code")
    )
    return Lexicon(np.sort(words), codes[np.argsort(words)])


def _train_shard(
    runs: pa.Table, languages: list[str], lexicon: Lexicon, epochs: int
) -> CrfModel:
    runs = runs.sort_by([("text", "ascending"), ("lang", "ascending")])
    words = plain_words(runs["text"].combine_chunks())
    labels = pc.index_in(runs["lang"], pa.array(languages)).to_numpy()
    trainer = CrfTrainer(FEATURES, len(languages))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled_indices = rng.permutation(len(runs))
        for batch in np.array_split(
            shuffled_indices, math.ceil(len(runs) / RUNS_PER_BATCH)
        ):
            run_lengths = words.counts[batch]
            features = _extract_features(
                words, concat_ranges(words.bounds[batch], run_lengths), lexicon
            )
            sequence_lengths = np.add.reduceat(
                run_lengths, np.arange(0, len(batch), RUNS_PER_CHAIN)
            )
            trainer.learn(
                *features, np.repeat(labels[batch], run_lengths), sequence_lengths
            )
    return trainer.model
