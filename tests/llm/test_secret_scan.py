"""Test secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.llm.queries import secrets_report
from stayline.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    *"\"'`=:+ \n<>/($é😀",
    *"TOKEN ſecret api_key pwd AKIA 0123456789abcdef Q7Q7Q7 ${a} a".split(),
]


def find_regex_matches(text, assign_group=2):
    matches = [
        (m.start(assign_group), 0, m.end(2))
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(matches)
    ]


def find_lexer_secrets(text):
    return [
        (s.kind, text[s.start : s.end])
        for s in find_secrets(text)
        if s.kind in ("literal", "propagated")
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_lexer_preserves_regex_matches(text):
    secrets = find_secrets(text)
    assert [
        secret[:3] for secret in secrets if secret.kind in ("assign", "access", "hex")
    ] == find_regex_matches(text)
    assert all(
        0 <= secret.start < secret.end <= len(text) and 0.5 <= secret.score <= 1
        for secret in secrets
    )


@pytest.mark.parametrize(
    "template",
    [
        'dbPassword = "%s";',
        "it's here: pwd = '%s' and more prose",
        '{"user": "bob", "client_secret": "%s"}',
        "  signing-key: %s\n  other: 1",
        "export DB_PASS=%s",
        "passphrase := `%s`",
        "'auth' => '%s',",
        'config["credentials"] = b"%s"',
        'private_key: str = """%s"""',
        "<password>%s</password>",
        '<add key="AccessKey" value="%s"/>',
        "- name: DB_PASSWORD\n  value: %s",
        "define('DB_PASSWORD', '%s');",
        'client.setPassword("%s")',
        '#define WIFI_PASSWORD "%s"',
        "login --password %s --verbose",
        'pwd = os.environ.get("PWD_VAR", "%s")',
        'url = "Server=db;Uid=bob;Pwd=%s;"',
        "see postgres://bob:%s@db.invalid/shop",
    ],
)
def test_detects_literal_secret_in_each_syntax(template):
    assert find_lexer_secrets(template % "k9!Zq#7xW2~m") == [
        ("literal", "k9!Zq#7xW2~m")
    ]


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ('a = "k9!Zq#7xW2"\nb = a\nunused = "j8!Yp#6wV1"\npwd = b', ["k9!Zq#7xW2"]),
        ('x = "k9!Zq"\ny = "#7xW2"\npwd = x + y', ["k9!Zq", "#7xW2"]),
        ('x = "k9!Zq"\nx += "#7xW2"\npwd = f"{x}"', ["k9!Zq", "#7xW2"]),
        (
            'THE_LONG_NAMED_ONE=k9!Zq#7xW2\ncurl -H "Authorization: Bearer $THE_LONG_NAMED_ONE"',
            ["k9!Zq#7xW2"],
        ),
        ("PART=k9!Zq#7xW2\nDB_PASS=${PART}", ["k9!Zq#7xW2"]),
        (
            'a = "j8!Yp#6wV1"\na = "k9!Zq#7xW2"\npwd = a\na = "h7!Xo#5vU0"',
            ["k9!Zq#7xW2"],
        ),
    ],
)
def test_propagates_constants_to_sensitive_names(text, parts):
    assert find_lexer_secrets(text) == [("propagated", part) for part in parts]


@pytest.mark.parametrize(
    "text",
    [
        'title = "k9!Zq#7xW2@m"',
        'password_file = "/etc/app/k9Zq7xW2"',
        'pwd = "<your password>"',
        'pwd = "xxxxxxxxxxxx"',
        'pwd = "${FROM_OUTSIDE}"',
        "pwd = read_password2(prompt)",
        'if pwd == "k9!Zq#7xW2@m"',
        "They kept one secret: nobody, ever, knew it.",
        'pwd_error = "Please enter it again"',
        'tokenizer = "k9!Zq#7xW2@m"',
    ],
)
def test_does_not_flag_benign_assignments(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a:",
        'a="',
        "a = a + a\n",
        "a += 'x'\n",
        "<a>",
        "--a",
        "(",
        "a.",
        "name=a ",
        "set",
        "a:'+'",
        "x://",
    ],
)
def test_scans_repetitive_text_in_linear_time(unit):
    start = time.process_time()
    find_secrets(unit * 30_000)
    assert time.process_time() - start < 5


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [
        *edge_case_rows(),
        *[(None, f"😀 {random_text(1, 30_000)} AKIA{'Z' * 12}")] * 2,
    ]
    result = scan_secrets(documents(spark, rows)).collect()
    actual = [
        (doc_id, *(secret[:3] for secret in secrets)) for doc_id, secrets in result
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *find_regex_matches(text or "")) for doc_id, text in rows
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_redacts_overlapping_secrets_once_and_preserves_other_content(spark):
    rows = [*edge_case_rows(), (1, f"é token = '{'ab12' * 10}' and pwd='k9!Zq#7xW2'.")]
    redacted = "é token = '<SECRET>' and pwd='<SECRET>'."
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(-1))
    result = redact_secrets(docs_df, length_column="n_chars")
    expected = [*((*row, -1) for row in edge_case_rows()), (1, redacted, len(redacted))]
    assert result.dtypes == docs_df.dtypes and to_multiset(
        result.select("doc_id", "text", "n_chars")
    ) == to_multiset(expected)
    assert find_secrets(redacted) == []


def test_secrets_report_matches_reference_regexes(spark, medium_dir):
    texts = dict(read_rows(medium_dir))
    report = secrets_report(spark, medium_dir).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        matches = find_regex_matches(texts[row.doc_id], assign_group=0)
        base_spans = [":".join(map(str, match)) for match in matches]
        assert row[1:4] == tuple(
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))


def test_secrets_report_lists_full_matches_by_start_offset(spark, tmp_path):
    text = f"😀 Token = '{'ab12' * 8}' secret=short api_key:AKIA{'Z' * 12}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    secrets_row, null_text_row = sorted(secrets_report(spark, str(tmp_path)).collect())
    base_spans = ["assign:2:43", "hex:11:43", "assign:58:82", "access:66:82"]
    assert secrets_row[1:5] == (
        2,
        1,
        1,
        hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
    )
    assert [
        span for span in secrets_row.spans.split(",") if span in base_spans
    ] == base_spans
    assert null_text_row[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
