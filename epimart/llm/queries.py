"""Jobs that run each operator with production settings on the tables in an input directory.

The jobs report on every document and return checksums instead of texts and token ids, so that two
runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from epimart.llm.decontamination import find_leaks
from epimart.llm.language_id import identify_languages, train_language_model
from epimart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from epimart.llm.packing import split_into_pieces, place_pieces
from epimart.llm.quality_rules import evaluate_repetition
from epimart.llm.repeated_spans import remove_repeated_spans
from epimart.llm.secret_scan import KINDS, LITERAL, PATTERNS, find_secrets
from epimart.llm.sharding import assign_shards
from epimart.llm.site_quality import score_with_sites
from epimart.llm.tables import read_corpus_table, text_digest
from epimart.llm.text_classifier import train_classifier
from epimart.llm.token_files import read_documents, write_token_files
from epimart.llm.tokenizing import tokenizer_path
from epimart.storage.scratch import new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    A document's size is its UTF-8 byte length plus one separator. A null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        text_digest(),
    )
    return assign_shards(
        doc_metadata, col("digest"), col("size"), shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matched items and maximum overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in sequences of at most 2,048 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return place_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents at 80% Jaccard similarity and label each with its group's smallest id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the pattern matches.

    Each span covers the full match, so ``token = abcdef`` starts at the keyword.
    """

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    def to_full_match(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span.kind).alias("rank")
        start = span.match_start.alias("start")
        end = span.end.alias("end")
        return struct(start, rank, end, span.kind.alias("kind"))

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_full_match))
        formatted = transform(
            matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_matches = F.filter("secrets", lambda span: span.kind != LITERAL)
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as compressed byte planes, then read back and checksum each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_folder(spark).uri
    write_token_files(
        docs, path, tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir), STORAGE_END_ID
    )
    return read_documents(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for quality and toxicity, marking high-quality, non-toxic ones as ``kept``.

    These documents have no URL, so ``source`` is used as the host and ``lang`` is used as the
    path.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifiers = {
        name: train_classifier(docs, labels, name) for name in ("quality", "toxic")
    }
    return score_with_sites(docs, classifiers, col("source"), col("lang")).select(
        "doc_id",
        expr("quality.score >= 0.5 AND toxic.score <= 0.5").alias("kept"),
        col("quality.score").alias("quality_score"),
        col("toxic.score").alias("toxic_score"),
        "host",
        "path",
        "quality.evidence",
        "quality.host_rate",
        "quality.path_rate",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed duplicate spans (100+ bytes) and a digest of the kept text."""
    span_lengths = transform("removed", lambda span: span.end - span.start)
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repetition counts and rule results; ``base_failed`` covers the two word rules."""
    results = evaluate_repetition(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_few_words", "repeated_words"])
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = results.drop(*leading_cols, "kept").columns
    return results.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    ).withColumn("failed_rules", array_join("failed_rules", ","))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("segments").alias("n_segments"),
    )
