"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import time

import pyarrow as pa
import pytest

from bidwright.llm import secret_scan
from bidwright.llm.secret_scan import redact_secrets, scan_text, with_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import values


def spelt(text: str, *kinds: str) -> list[str]:
    """Return matched substrings of the given kinds, using a batch scan to cover the prefilter."""
    batch_results = secret_scan._scan_batch(pa.array([text]), 0.5)
    findings = next((findings for *_, findings in batch_results), [])
    assert findings == scan_text(text)
    return [
        text[finding.start : finding.end]
        for finding in findings
        if finding.kind in kinds
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂é Api_Key' : 'abc123' x", ["Api_Key' : 'abc123"]),
        ("token=abcde passwd=abcdef", ["passwd=abcdef"]),
        ("secret=token =abcdefgh", []),
        ("toKen=abcdefgh", []),
        ("AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16, ["AKIA" + "Z" * 16]),
        ("0" * 23 + "g" + "a1" * 12, ["a1" * 12]),
        ("token=" + "f" * 24, ["token=" + "f" * 24, "f" * 24]),
    ],
)
def test_detects_fixed_patterns(text, expected):
    assert spelt(text, *secret_scan.PATTERN_KINDS) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "Zq9!mud4"\nb = a\nconnect(db_pass=b)', ["Zq9!mud4"]),
        (
            'p = "Zq9"\nq = \'!mud\'\nconst authToken = p + q + "44";',
            ["Zq9", "!mud", "44"],
        ),
        ('x = "Zq9!mud4"\nx = "Other#77"\nself.pwd: str = x', ["Other#77"]),
        ('A=Zq9!mud4\nexport SIGNING_KEY="${A}"', ["Zq9!mud4"]),
        ('pwd = "Zq9"\npwd += "!mud4"', ["Zq9", "!mud4"]),
        ('{"user": "ann1234", "clientSecret": "Zq9\\"mud4"}', ['Zq9\\"mud4']),
        ("db:\n  passphrase: Zq9!mud4 # old\n  host: h.example", ["Zq9!mud4"]),
        (
            'env["PRIVATE_KEY"] = `Zq9!mud4`; pwd := "Other#77"',
            ["Zq9!mud4", "Other#77"],
        ),
        ("It's <Password>Zq9!mud4</Password>, isn't it?", ["Zq9!mud4"]),
        ('greeting = "Zq9!mud4"\npassword = read("vault7")', []),
        (
            'password_file = "/etc/app7/pw"\npublic_key = "Zq9!mud4"\nmonkey = "Zq9!mud4"',
            [],
        ),
        ('pwd = "changeme"\npwd = "${FROM_ENV}"\npwd = settings.database\n', []),
        ("The secret: nobody77 knows it.", []),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert spelt(text, "literal") == expected


@pytest.mark.parametrize(
    "unit", ["a = a + a\n", "a=", "a:", 'a="', '\\"', "key-", "a = 'x' ", "<a>"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    text = 'a = "Zq9!mud4"\n' + unit * 30_000 + '\npwd = "Other#77"'
    start_time = time.process_time()
    assert scan_text(text)[-1].name == "pwd" and time.process_time() - start_time < 10


def test_redaction_preserves_rows_and_replaces_only_secrets(spark):
    long_text = make_text(0, 200_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    rows = [
        *clean_rows,
        (20, f'{long_text} token = "{"ab12" * 10}" end'),
        (21, "é AKIA" + "Q" * 16),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "secrets", "redacted")
    assert values(with_secrets(docs).filter("size(secrets) > 0"), "doc_id") == [20, 21]

    redacted_df = redact_secrets(docs)
    expected = [
        *clean_rows,
        (20, f'{long_text} token = "[REDACTED]" end'),
        (21, "é [REDACTED]"),
    ]
    assert redacted_df.columns == docs.columns
    assert sorted(values(redacted_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert with_secrets(redacted_df).filter("size(secrets) > 0").count() == 0
    assert with_secrets(documents(spark, [])).count() == 0
