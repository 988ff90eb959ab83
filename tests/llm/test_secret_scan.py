"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthmill.llm import queries
from growthmill.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    (ASSIGNMENT_PATTERN, 2, 12),
    (r"AKIA[A-Z0-9]+", 0, 18),
    (r"[0-9a-f]+", 0, 16),
]


def reference_spans(text):
    spans = [
        (match.start(), rule_idx, match.end())
        for rule_idx, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (PATTERN_KINDS[rule_idx], start, end) for start, rule_idx, end in sorted(spans)
    ]


def find_literal_secrets(text):
    return [
        text[start:end]
        for kind, start, end, *_ in find_secrets(text)
        if kind == "literal"
    ]


def test_sample_corpus_matches_reference(spark, data_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    results = queries.secret_spans(spark, data_dir).collect()
    assert len(results) == len(texts) and any(row.n_assign for row in results)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            [span[0] for span in spans].count(kind) for kind in PATTERN_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == formatted_spans


FUZZ_FRAGMENTS = [
    "token",
    "ToKen",
    "API_KEY",
    "AKIA",
    "ABCDEFG1",
    "0123abcd",
    "x",
    "🌿",
    *"=:'\"+$ \n{}<>(",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_match_reference(text):
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if finding.kind != "literal"
    ] == reference_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('🌿 db_password: str = "tall green ladder"', ["tall green ladder"]),
        (
            '{"clientSecret": "p@ss \\" w0rd", "user": "somebody else"}',
            ['p@ss \\" w0rd'],
        ),
        ("export SMTP_PASS=Zq8!mm4x$Lp2", ["Zq8!mm4x$Lp2"]),
        ("settings['auth_key'] = b'k3y-m4terial'", ["k3y-m4terial"]),
        ("signingKey := `n0t-a-r3al-one`", ["n0t-a-r3al-one"]),
        ("<password>not my real one</password>", ["not my real one"]),
        ("- name: DB_PASSWORD\n  value: 'swordfish-77'", ["swordfish-77"]),
        ('<add key="ApiToken" value="made-up-value"/>', ["made-up-value"]),
        ('dsn = "Server=db;Pwd=x9!Kq2#vLm0p;Port=1"', ["x9!Kq2#vLm0p"]),
        ('PRIVATE_KEY = """line one\nline two"""', ["line one\nline two"]),
        (
            'a = "Zq8m"\nb = a\nc = "unrelated"\napi_key = b + "4xLp2"',
            ["Zq8m", "4xLp2"],
        ),
        ("PART=Zq8m4xLp2w\nTOKEN=${PART}", ["Zq8m4xLp2w"]),
        ("$a = 'Zq8m4'; $secret = $a . 'xLp2w';", ["Zq8m4", "xLp2w"]),
        ('t = "Zq8m4xLp"\nauthorization = f"Bearer {t}"', ["Zq8m4xLp", "Bearer "]),
        ('secret = ("Zq8" "m4")\nsecret += "xLp2"', ["Zq8", "m4", "xLp2"]),
        ('char password[] = "tall green ladder";', ["tall green ladder"]),
        ('var password string = "tall green ladder"', ["tall green ladder"]),
        ("define('DB_PASSWORD', 'tall green ladder');", ["tall green ladder"]),
        (
            "private_key: |-\n  line one\n   line two\nother: 1",
            ["line one\n   line two"],
        ),
        ("config: |\n  user=nobody\n  pwd=x9!Kq2#vLm0p", ["x9!Kq2#vLm0p"]),
        ('user, password = "bob smith", "tall green ladder"', ["tall green ladder"]),
        (
            'x = 1\n  secret, user := "tall green ladder", "bob smith"',
            ["tall green ladder"],
        ),
        (
            'connect(\n  host, password="tall green ladder", user="bob")',
            ["tall green ladder"],
        ),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'a = "Zq8m4xLp2w"\na = read()\npassword = a',
        'password = os.environ["DB_PASSWORD"]',
        'password = "${DB_PASSWORD}"',
        'password = "<your password>"',
        'password = "xxxxxxxxxxxx"',
        'password_file = "/run/secrets/db"',
        'tokenizer = "byte-level-50k"',
        'if password == "Zq8m4xLp2w": pass',
        'greeting = "Zq8m4xLp2w"',
        'print("password", "is too short")',
        "The secret: understanding. Password: required",
    ],
)
def test_ignores_harmless_assignments(text):
    assert find_literal_secrets(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "a:'''",
        'token="x" + ',
        "token = token + token\n",
        "a",
        "<a>",
        "a=${",
        "A",
    ],
)
def test_adversarial_text_takes_linear_time(unit):
    start_time = time.process_time()
    find_secrets('token = "Zq8m4xLp2w"\n' + unit * 30_000 + "=1")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("unit", ["a: |\n ", "a, b = 1, ", "set('a', ", "a[", "_set"])
def test_adversarial_blocks_lists_and_calls_take_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * 30_000 + "('a', 1)")
    assert time.process_time() - start_time < 10


def test_long_literal_with_many_references_is_evaluated_once():
    start_time = time.process_time()
    find_secrets(f'a = "<{"x" * 1_300_000}"\n' + "token=a\n" * 160_000)
    assert time.process_time() - start_time < 20


def test_appending_many_distinct_characters_uses_linear_memory():
    chunks = (
        "".join(chr(0x4E00 + (20 * n + k) % 20_000) for k in range(20))
        for n in range(100_000)
    )
    text = "".join(f'html += "{chunk}";\n' for chunk in chunks)
    tracemalloc.start()
    find_secrets(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 15 * len(text.encode())


@given(
    st.lists(st.tuples(*[st.sampled_from(["a", "b", "secret", None])] * 3), max_size=12)
)
def test_constant_propagation_matches_program_execution(statements):
    lines, literals_by_name, leaked = [], {}, set()
    for line_idx, (name, *terms) in enumerate(statements):
        operands = [
            term or f'"made-up-{line_idx}-{term_idx}"'
            for term_idx, term in enumerate(terms)
        ]
        lines.append(f"{name} = {' + '.join(operands)}")
        sources = (
            literals_by_name.get(term, ()) if term else [operand[1:-1]]
            for term, operand in zip(terms, operands)
        )
        literals_by_name[name] = set().union(*sources)
        leaked |= literals_by_name[name] if name == "secret" else set()
    assert set(find_literal_secrets("\n".join(lines))) == leaked


def test_scans_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        (99, "long " * 50_000 + "🌿 token=0123456789abcdef"),
    ]
    documents = add_conflicting_columns(create_documents_df(spark, rows), "secrets")
    scanned = scan_secrets(documents).collect()
    assert len(scanned) == len(rows) and sum(len(row.secrets) for row in scanned) == 3
    assert all(
        list(map(tuple, row.secrets)) == find_secrets(row.text or "") for row in scanned
    )
    assert_conflicting_columns_preserved(scanned[0])
    assert scan_secrets(documents.limit(0)).collect() == []
