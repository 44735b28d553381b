import random
import re

import numpy as np
import pytest

from epimart.llm.repeated_spans import remove_repeated_spans
from epimart.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_text,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_span_removal(rows, size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removal_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduplicated)
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(
    "alphabet", [[1], [1, 2], [1, 2, 3], [5, 3_000_000, 3_000_001]]
)
def test_suffix_array_matches_sorted_suffixes(alphabet):
    rng = random.Random(1)
    for length in [*range(60), 500, 1_000]:
        symbols = rng.choices(alphabet, k=length)
        expected = sorted(range(length), key=lambda start: symbols[start:])
        assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_span_removal_matches_brute_force(spark):
    passage = make_text("passage", 40)
    article = make_text("article", 300)
    texts = [
        f"{make_text(1, 30)} {passage}",
        f"{passage} {make_text(2, 30)} {passage}",
        f"#{passage[:100]}#",
        f"#{passage[:99]}#",
        # These two would repeat the passage if concatenated, but spans don't cross documents.
        "%" * 60 + passage[:60],
        passage[60:120] + "&" * 60,
        f"{article[:100]}{article[500:600]}",
        article,
        replace_words(article, 20, 150, 160),
        article,
        "z" * 100,
        "y" * 101,
        "äb" * 100_000,
        *["short"] * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, f"{passage}!"),
        (-5, article[300:700]),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_rows(actual) == reference_span_removal(rows, 100)


def test_skewed_anchors_are_split_without_missing_repeats(spark, configure):
    configure(NO_BROADCASTS)
    rng = random.Random(2)
    lines = [make_text(n, 6) for n in range(5)] + ["ab", "ba", "a" * 45]
    rows = [(n, "".join(rng.choices(lines, k=rng.randint(0, 9)))) for n in range(400)]
    actual = remove_repeated_spans(
        documents(spark, rows), min_bytes=50, bucket_bytes=1_000
    )
    assert collect_sorted_rows(actual) == reference_span_removal(rows, 50)
