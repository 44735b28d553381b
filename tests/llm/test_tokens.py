"""Test tokenization, packing and the token store against tokenizing each full text directly."""

import random
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from epimart.llm.packing import assemble_sequences, pack_documents, place_pieces
from epimart.llm.token_files import (
    decode_byte_planes,
    read_documents,
    read_index,
    read_token_range,
    encode_byte_planes,
    write_token_files,
)
from epimart.llm.tokenizing import TOKEN_ID, TextEncoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.llm.test_best_fit import reference_best_fit
from tests.support import make_df, sort_rows, collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ROWS = [(n, make_text(n, n * n % 97)) for n in range(150)] + EDGE_CASE_ROWS


def load(name):
    return Tokenizer.from_file(tokenizer_path(name).removeprefix("file://"))


@cache
def encoded_rows(name, end_id):
    encodings = load(name).encode_batch(
        [text or "" for _, text in ROWS], add_special_tokens=False
    )
    return [(row[0], [*encoding.ids, end_id]) for row, encoding in zip(ROWS, encodings)]


def unpack_token_ids(ids):
    return np.frombuffer(ids, TOKEN_ID).tolist()


def assert_matches_tokenizer(tokenizer, texts):
    encoder = TextEncoder(tokenizer, remembered_bytes=2_000)
    for start in range(0, len(texts), 50):
        expected = tokenizer.encode_batch(
            texts[start : start + 50], add_special_tokens=False
        )
        ids, counts = encoder.encode(pa.array(texts)[start : start + 50], 7)
        assert ids.tolist() == [
            id_ for encoding in expected for id_ in [*encoding.ids, 7]
        ]
        assert counts.tolist() == [len(encoding) + 1 for encoding in expected]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_encoding_matches_full_text_tokenization(name):
    rng = random.Random(name)
    parts = [
        *"  \n\n\t\r.,;!?'asAΣİé1東🙂<\x00\x1c\x85\xa0́ 　",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=n % 40)) for n in range(3_000)]
    assert_matches_tokenizer(load(name), [""] * 50 + texts)


def test_split_sensitive_tokenizer_falls_back_to_full_texts():
    tokenizer = load(BYTE_BPE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_tokenizer(tokenizer, ["one, two\nthree.", "four"])


def test_packing_matches_best_fit_and_preserves_all_tokens(spark):
    packed = pack_documents(
        documents(spark, ROWS), tokenizer_path(WORD_BPE), 0, max_tokens=128
    )
    pieces = collect_sorted_rows(
        packed, "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids"
    )
    expected = [
        (
            doc_id,
            start // 128,
            start,
            len(ids[start : start + 128]),
            ids[start : start + 128],
        )
        for doc_id, ids in encoded_rows(WORD_BPE, 0)
        for start in range(0, len(ids), 128)
    ]
    assert sort_rows(
        (*piece[2:6], unpack_token_ids(piece[6])) for piece in pieces
    ) == sort_rows(expected)
    placements = reference_best_fit([piece[3] for piece in expected], 128)
    assert sorted((piece[5], piece[0], piece[1]) for piece in pieces) == sorted(
        placements
    )
    sequences = [
        (n, b"".join(p[6] for p in group))
        for n, group in groupby(pieces, lambda p: p[0])
    ]
    assert (
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
        == sequences
    )


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


@pytest.mark.parametrize(
    ("largest", "n_planes"), [(0, 1), (255, 1), (256, 2), (2**32 - 1, 4)]
)
def test_byte_planes_round_trip(largest, n_planes):
    ids = np.linspace(0, largest, 1_000).astype(TOKEN_ID)
    assert len(encode_byte_planes(ids)) == n_planes
    assert decode_byte_planes(encode_byte_planes(ids)).tolist() == ids.tolist()


def test_token_store_round_trips_documents_and_ranges(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, ROWS)
    path = tmp_path / "tokens"
    write_token_files(docs, path, tokenizer_path(BYTE_BPE), 2, chunk_tokens=1_000)

    actual = collect_sorted_rows(
        read_documents(spark, path), "start", "doc_id", "n_tokens", "ids"
    )
    expected = encoded_rows(BYTE_BPE, 2)
    assert sort_rows((row[1], unpack_token_ids(row[3])) for row in actual) == sort_rows(
        expected
    )
    assert [row[0] for row in actual] == [0, *accumulate(row[2] for row in actual[:-1])]
    assert [row[1] for row in actual] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
    ]

    stream = unpack_token_ids(b"".join(row[3] for row in actual))
    index = collect_sorted_rows(
        read_index(spark, path), "first_token", "n_tokens", "part"
    )
    assert [row[0] for row in index] + [len(stream)] == [
        0,
        *accumulate(row[1] for row in index),
    ]
    assert sum(row[1] != 1_000 for row in index) <= len({row[2] for row in index}) == 3
    for start, end in (990, 20_010), (len(stream), len(stream) + 5):
        ranges = collect_sorted_rows(read_token_range(spark, path, start, end))
        assert unpack_token_ids(b"".join(ids for _, ids in ranges)) == stream[start:end]

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path, tokenizer_path(BYTE_BPE), 2)
