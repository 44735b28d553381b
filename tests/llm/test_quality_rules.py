import random
import re
from collections import Counter

from epimart.llm.quality_rules import QualityRules, drop_repetitive, evaluate_repetition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    make_text,
)
from tests.support import sort_rows, collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    repeated_lines = [
        s for n, s in enumerate(lines) if s in lines[:n] and WORD_PATTERN.search(s)
    ]

    def get_ngrams(size):
        return [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]

    def count_duplicate_ngram_chars(size):
        first_seen, covered = {}, set()
        for pos, ngram in enumerate(get_ngrams(size)):
            if first_seen.setdefault(ngram, pos) < pos:
                covered.update(range(pos, pos + size))
        return sum(len(words[pos]) for pos in covered)

    trigram_counts = Counter(get_ngrams(3))
    repeated_starts = [
        pos for pos, trigram in enumerate(get_ngrams(3)) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(repeated_lines),
        len({pos + offset for pos in repeated_starts for offset in range(3)}),
        sum(
            len(word) for line in repeated_lines for word in WORD_PATTERN.findall(line)
        ),
        *map(count_duplicate_ngram_chars, QualityRules().dup_ngram_chars),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "b ",
        "é\t",
        "\n",
        "\r\n",
        "#",
        "a-word-of-many-bytes ",
        " ",
        "\x1c",
    ]
    rows = [
        (n, "".join(rng.choices(parts[: 2 + n % 9], k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    metrics = evaluate_repetition(documents(spark, rows)).drop("failed_rules", "kept")
    assert collect_sorted_rows(metrics) == sort_rows(
        (n, *reference_quality_counts(text)) for n, text in rows
    )


def test_reports_failed_rules_by_name(spark):
    boilerplate = "\n".join(
        f"subscribe-to-our-newsletter\n{make_text(n, 3)}" for n in range(20)
    )
    rows = [
        (1, make_text(1, 50)),
        (2, make_text(2, 49)),
        (3, make_text(3, 100) + "#" * 10),
        (4, make_text(4, 100) + "#" * 11),
        (5, boilerplate),
        (6, " ".join([make_text(6, 26), make_text(7, 48), make_text(6, 26)])),
        (7, "spam " * 60),
    ]
    ngram_rules = [f"repeated_{size}grams" for size in (3, 5, 7, 10)]
    assert collect_sorted_rows(
        evaluate_repetition(documents(spark, rows)), "doc_id", "failed_rules", "kept"
    ) == [
        (1, [], True),
        (2, ["too_few_words"], False),
        (3, [], True),
        (4, ["symbols"], False),
        (5, ["repeated_lines"], False),
        (6, ["repeated_words"], False),
        (7, ["repeated_words", *ngram_rules], False),
    ]


def test_drop_repetitive_preserves_clean_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_docs = drop_repetitive(docs)
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS[3:]
    )
    assert_columns_untouched(clean_docs, docs)
