"""Build packed training sequences from raw documents.

The cheap quality filter runs first to reduce the input to deduplication and decontamination.
Secrets are masked after those stages, so masks cannot create false matches, and before packing,
which needs the final text. See each operator for how it handles null, empty, very long and
duplicate rows.

When run as a script, takes an input directory and a new output directory for the packed chunks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from epimart.llm.decontamination import drop_leaks
from epimart.llm.near_duplicates import drop_near_duplicates
from epimart.llm.packing import pack_documents
from epimart.llm.quality_rules import drop_repetitive
from epimart.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from epimart.llm.secret_scan import mask_secrets
from epimart.llm.tables import read_corpus_table
from epimart.llm.tokenizing import tokenizer_path
from epimart.session import build_session
from epimart.storage.scratch import make_rolling_checkpointer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-heavy documents, including those with null or empty text."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate cluster (80% word 5-gram overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item from the ``benchmark`` table in ``sf_dir``.

    The search is fitted on all passages of the documents that reach this stage.
    """
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return token ID chunks with their positions in 2,048-token sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet, replacing the previous one.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = make_rolling_checkpointer(spark)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the packed pieces, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
