"""All passwords and keys here are fake test values."""

import pytest

from epimart.llm.secret_scan import find_secrets, mask_secrets, find_secret_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    make_text,
)
from tests.support import sort_rows, collect_sorted_rows

HEX = "0123456789abcdef01234567"


def detect_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secret_spans(text, 0.5)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord = abc123", [("assign", "abc123")]),
        ("password = abc12", []),
        (f'"api_key": "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"z{HEX[:-1]}z", []),
        ("AKIA" + "X7" * 8, [("access", "AKIA" + "X7" * 8)]),
        ("AKIA" + "X" * 15, []),
        ("secret=token=abcdef", [("assign", "token=abcdef")]),
        # The long s and the Kelvin sign must not be case-folded to ASCII letters.
        ("ſecret=abcdef toKen=abcdef", []),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert detect_secrets(text) == expected


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ("db_pwd = 'tr0ub4dor&3'", ["tr0ub4dor&3"]),
        ('const signingKey: string = "a long phrase";', ["a long phrase"]),
        ('{"client": {"Authorization": "Bearer x9.Kq7"}}', ["Bearer x9.Kq7"]),
        ("smtp:\n  pass: w1nter!day  # rotate\n  port: 465", ["w1nter!day"]),
        ("export AWS_SECRET_ACCESS_KEY=wJ4/x9+Kq7", ["wJ4/x9+Kq7"]),
        ("<passphrase>open-s3same</passphrase>", ["open-s3same"]),
        ('<add key="DbCredential" value="k!9 2x#7"/>', ["k!9 2x#7"]),
        ('#define WIFI_PASS "h0me net"', ["h0me net"]),
        ("run --db-pwd=x9Kq7! --port=80", ["x9Kq7!"]),
        ("$conf['pwd'] => 'it\\'s m1ne'", ["it\\'s m1ne"]),
        ('private_key = """l1ne one\nl1ne two"""', ["l1ne one\nl1ne two"]),
        ('a = "x9!"\nb := a + "Kq7"\nuser = "admin1"\nself.pwd = b', ["x9!", "Kq7"]),
        ('HEAD=x9Kq\nTAIL="7!z"\nDB_PASS="${HEAD}$TAIL"', ["x9Kq", "7!z"]),
        ('a = "old v4lue"\na = "new v4lue"\npwd = a', ["new v4lue"]),
        ('pwd = (\n    "x9!"\n    "Kq7"\n)', ["x9!", "Kq7"]),
        (
            "tls:\n  private_key: |\n    l1ne one\n    two\n  port: 1",
            ["l1ne one\n    two"],
        ),
        ("app.ini: |-\n  user = admin1\n  pwd = x9Kq7!\n", ["x9Kq7!"]),
        ("FROM base\nENV DB_PASS x9Kq7!\nENV PORT 808080", ["x9Kq7!"]),
        ('ENV = "x9Kq7!"\npwd = ENV', ["x9Kq7!"]),
        ('value = os.getenv("DB_PASS", "x9Kq7!")', ["x9Kq7!"]),
        ('a = "x9Kq7!"; login.setUser("admin1"); login.setPassword(a)', ["x9Kq7!"]),
        ('a = "x9Kq7!"; options.get("a", "other v4lue"); pwd = a', ["x9Kq7!"]),
        ("DB_URL=postgres://app:x9Kq7!@db.example:5432/main", ["x9Kq7!"]),
        (
            "ftp://user:password@a.example ftp://u:${PW}@a.example http://a.example:808080/@b",
            [],
        ),
        (
            'passwords = ("primary", "fallback"); fields = pair("password", "username")',
            [],
        ),
        ("  pwd: |\n  colour: turqu0ise", []),
        ('a = "old v4lue"\na = read()\npwd = a', []),
        ('greeting = "hello th3re"; key = "colour"', []),
        ('pwd = "changeme"; pass = "${UNSET}"; passphrase = "********"', []),
        ('pwd = ask_user(); pass = settings.value; pwd_file = "/etc/app/p1"', []),
        ("Her secret of baking: patience and butter. A pass: northern roads only.", []),
    ],
)
def test_literals_are_scored_by_assignment_target(text, literals):
    assert detect_secrets(text) == [("literal", literal) for literal in literals]


def test_constant_propagation_avoids_exponential_growth():
    text = 'a = "x9Kq7!"\n' + "a = a + a\n" * 20_000 + "pwd = a\n" * 1_000
    assert detect_secrets(text) == [("literal", "x9Kq7!")]


@pytest.mark.parametrize(
    "text",
    [
        "a=" * 100_000 + "f(",
        "a= + " * 50_000 + '"x"',
        "z" * 10**6,
        " a: |\n" * 50_000,
        'a=("' * 60_000,
        "://a:" * 70_000,
    ],
    ids=len,
)
def test_scans_very_long_statements_in_linear_time(text):
    assert detect_secrets(text) == []


def test_spans_use_code_point_offsets_across_full_text(spark):
    long_text = make_text(1, 200_000)
    rows = [(1, "é🙂 token=abcdef"), (2, f"{long_text} pwd='x9Kq7!'"), *EDGE_CASE_ROWS]
    spans = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline_outer(secrets)"
    )
    assert collect_sorted_rows(
        spans, "doc_id", "kind", "start", "end", "name"
    ) == sort_rows(
        [
            (1, "assign", 9, 15, None),
            (2, "literal", len(long_text) + 6, len(long_text) + 12, "pwd"),
            *((doc_id, None, None, None, None) for doc_id, _ in EDGE_CASE_ROWS),
        ]
    )


def test_detects_secrets_without_equals_sign_or_colon(spark):
    rows = [
        (1, "ENV DB_PASS x9Kq7!"),
        (2, "define('DB_PASS', 'x9Kq7!')"),
        (3, 'setPwd("x9Kq7!")'),
    ]
    masked = mask_secrets(documents(spark, rows), mask="*")
    assert collect_sorted_rows(masked, "doc_id", "text") == [
        (n, t.replace("x9Kq7!", "*")) for n, t in rows
    ]


def test_masking_merges_overlaps_and_preserves_clean_rows(spark):
    rows = [(1, f'{HEX} and token = "{HEX}!x" end'), *EDGE_CASE_ROWS]
    docs = documents(spark, [(*row, -1) for row in rows], ", n_chars long")
    masked = mask_secrets(docs)
    expected_text = '<SECRET> and token = "<SECRET>" end'
    expected = [
        (1, expected_text, len(expected_text)),
        *((*row, -1) for row in EDGE_CASE_ROWS),
    ]
    assert collect_sorted_rows(masked, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert detect_secrets(expected_text) == []
    assert_columns_untouched(masked, docs)
