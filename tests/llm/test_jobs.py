"""End-to-end tests for the jobs and the corpus pipeline."""

import hashlib
import zlib
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epimart.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    replace_words,
    make_text,
)
from tests.llm.test_decontamination import assert_fitted_on_every_passage
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, load, unpack_token_ids
from tests.support import make_df, sort_rows, collect_sorted_rows, sample_dir

JOBS = [
    queries.document_shards,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.secret_report,
    queries.stored_tokens,
    queries.quality_scores,
    queries.repeated_span_report,
    queries.repetition_report,
    queries.language_predictions,
    corpus_pipeline.run,
]
BENCHMARK_ITEM_TEXT = make_text("item", 30)


def write_inputs(spark, input_dir, rows):
    rows = [(*row, None, None) for row in rows]
    tables = {
        "documents": documents(spark, rows, ", lang string, source string"),
        "benchmark": make_df(
            spark, "item_id long, text string", [(7, BENCHMARK_ITEM_TEXT)]
        ),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", []),
    }
    for name, table in tables.items():
        table.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def sample(table_name):
    return pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, data_dir, job):
    result = job(spark, write_inputs(spark, data_dir, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_report_checksums_match_outputs(spark, data_dir):
    # These credentials are fake test values.
    text = "é token=abcdef pwd='x9Kq7!' " + "z" * 101
    input_dir = write_inputs(spark, data_dir, [(1, text), (2, None)])
    n_bytes = len(text.encode())

    def summarize_tokens(tokenizer_name, text, end_id):
        ids = [*load(tokenizer_name).encode(text, add_special_tokens=False).ids, end_id]
        return len(ids), zlib.crc32(b"".join(id_.to_bytes(4, "little") for id_ in ids))

    assert collect_sorted_rows(queries.document_shards(spark, input_dir)) == [
        (1, n_bytes + 1, zlib.crc32(text.encode()), "bytes", 0, 0, None),
        (2, 1, 0, "bytes", 1, 0, None),
    ]
    assert collect_sorted_rows(queries.secret_report(spark, input_dir)) == [
        (1, 1, 0, 0, sha256("assign:2:14"), "assign:2:14,literal:20:26"),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_sorted_rows(queries.repeated_span_report(spark, input_dir)) == [
        (1, n_bytes, 100, 1, sha256(text[:-100])),
        (2, 0, 0, 0, sha256("")),
    ]
    first = summarize_tokens(BYTE_BPE, text, 2)
    second = summarize_tokens(BYTE_BPE, "", 2)
    assert collect_sorted_rows(queries.stored_tokens(spark, input_dir)) == [
        (1, 0, *first),
        (2, first[0], *second),
    ]
    first = summarize_tokens(WORD_BPE, text, 0)
    second = summarize_tokens(WORD_BPE, "", 0)
    assert collect_sorted_rows(queries.packed_pieces(spark, input_dir)) == [
        (1, 0, 0, *first, 0, 0),
        (2, 0, 0, *second, 0, first[0]),
    ]


def test_secret_report_lists_full_match_spans_in_order(spark, data_dir):
    # These keys are fake test values.
    rows = [
        (1, f'🙂 "API_Key": "{"0f" * 12}" AKIA{"X7" * 8}'),
        (2, "token=short secret = 'abcdef!x9'"),
    ]
    pattern_spans = ["assign:3:38,hex:14:38,access:40:60", "assign:12:28"]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in pattern_spans]
    assert collect_sorted_rows(
        queries.secret_report(spark, write_inputs(spark, data_dir, rows))
    ) == [
        (1, 1, 1, 1, digests[0], pattern_spans[0]),
        (2, 1, 0, 0, digests[1], f"{pattern_spans[1]},literal:22:31"),
    ]


def test_language_accuracy_on_held_out_samples(spark):
    predictions = queries.language_predictions(spark, sample_dir("sf0.01")).toArrow()
    rows = predictions.join(sample("documents"), "doc_id").to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(correct) > 0.98 * len(correct)


def test_quality_and_toxicity_accuracy_on_held_out_samples(spark, data_dir):
    data_dir.mkdir()
    labels = sample("labels")
    pq.write_table(sample("documents"), data_dir / "documents.parquet")
    pq.write_table(labels[100:], data_dir / "labels.parquet")
    scores = queries.quality_scores(spark, data_dir).toArrow()
    rows = scores.join(labels[:100], "doc_id").to_pylist()
    assert sum((row["quality_score"] > 0.5) == row["quality"] for row in rows) >= 97
    assert sum((row["toxic_score"] > 0.5) == row["toxic"] for row in rows) >= 92


def test_pipeline_fits_leak_search_on_full_documents(spark, data_dir, fitted_spaces):
    item_words = BENCHMARK_ITEM_TEXT.split()
    texts = [
        f"{item_words[n]} {item_words[n + 1]} {'filler ' * 150}{item_words[n + 2]}"
        for n in (0, 5, 10)
    ]
    input_dir = write_inputs(spark, data_dir, enumerate(texts))
    clean_docs = corpus_pipeline.decontaminate(
        spark, documents(spark, enumerate(texts)), input_dir
    )
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == list(enumerate(texts))
    assert_fitted_on_every_passage(*fitted_spaces, BENCHMARK_ITEM_TEXT, texts)


def test_pipeline_applies_every_stage(spark, data_dir, monkeypatch):
    # The password is a fake test value.
    article = make_text("article", 200)
    config = make_text("config", 60)
    rows = [
        (1, article),
        (2, "spam " * 80),
        (3, replace_words(article, 50)),
        (4, f"{make_text(4, 40)} {BENCHMARK_ITEM_TEXT}"),
        (5, f"{config} db_pwd = 'x9Kq7!'"),
        *EDGE_CASE_ROWS,
    ]
    input_dir = write_inputs(spark, data_dir, rows)
    stage_inputs = []

    def spy_on_stage(stage, spark, docs, input_dir):
        assert_columns_untouched(
            docs, spark.read.parquet(f"{input_dir}/documents.parquet")
        )
        stage_inputs.append(collect_sorted_rows(docs, "doc_id"))
        return stage(spark, docs, input_dir)

    stages = [
        (name, partial(spy_on_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir), "doc_id", "start", "ids"
    )

    edge_ids = [None, 9004, 9005, 9006, 9007, 9007]
    expected_ids = [
        [1, 3, 4, 5, 9006, *edge_ids],
        [1, 4, 5, *edge_ids],
        [1, 5, *edge_ids],
        [1, 5, *edge_ids],
    ]
    assert stage_inputs[1:] == [sort_rows(zip(ids)) for ids in expected_ids]
    expected_docs = {rows[0], (5, f"{config} db_pwd = '<SECRET>'"), *EDGE_CASE_ROWS[3:]}
    tokenizer = load(WORD_BPE)
    encoded = [
        (n, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for n, text in expected_docs
    ]
    assert sort_rows(
        (n, start, unpack_token_ids(ids)) for n, start, ids in pieces
    ) == sort_rows(
        (n, start, ids[start : start + 2048])
        for n, ids in encoded
        for start in range(0, len(ids), 2048)
    )
