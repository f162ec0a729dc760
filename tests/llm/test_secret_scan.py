"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from tests.comparison import assert_same_rows, values
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from wardline.llm.queries import secret_findings
from wardline.llm.secret_scan import BASE_RULES, MASK, RULES, BlobLedger, Rule

# Maps each kind to (pattern without a length check, capture group of the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *'Token api_key secret ſecret = " AKIA ZZZZ99 é \U0001f511'.split(),
    ": ",
    " ",
    "\n",
    HEX[:16],
]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference(spark, tmp_path, either_strategy):
    rng = random.Random(1)
    rows = [(100 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=60))) for i in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:200],
        (9, f"{LONG_TEXT} token = '{HEX}'"),
        (None, f"{HEX} " * 3000),
        (7, HEX),
    ]
    findings_df = BlobLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, rows)
    )
    assert_same_rows(
        findings_df, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.env", 1, "password=made-up-one"),
        ("a.env", 2, "clean"),
        ("b.env", 1, "password=made-up-one"),
    ]
    keys = ["path", "revision"]
    ledger_dir = str(tmp_path)

    def make_history(*extra_rows: tuple):
        return spark.createDataFrame(
            [*history, *extra_rows], "path string, revision int, text string"
        )

    ledger, extended_df = BlobLedger(spark, ledger_dir, BASE_RULES), make_history(
        ("c.env", 1, "clean"), ("c.env", 2, "pin 1234")
    )
    assert [
        ledger.update(df, keys) for df in (make_history(), make_history(), extended_df)
    ] == [6, 0, 3]

    for digits, pin_spans in [(4, [("pin", 4, 8)]), (5, [])]:
        ledger = BlobLedger(
            spark, ledger_dir, [*BASE_RULES, Rule("pin", rf"\d{{{digits}}}")]
        )
        assert ledger.update(extended_df, keys) == 3
        spans = {row[:2]: row.spans for row in ledger.scan(extended_df, keys).collect()}
        assert spans["a.env", 1] == spans["b.env", 1] == [("assign", 9, 20)]
        assert (spans["a.env", 2], spans["c.env", 2]) == ([], pin_spans)


def test_report_spans_full_assignments_and_applies_min_length_to_values(
    spark, tmp_path
):
    cases = [
        (None, (0, 0, 0), ""),
        ("password=made-up", (0, 0, 0), ""),
        ("\U0001f511 API_Key': 'made-up1'", (1, 0, 0), "assign:2:21"),
        (f'token = "{HEX}"', (1, 0, 1), "assign:0:41,hex:9:41"),
        (f"passwd=no é secret=AKIA{'Z' * 12}", (1, 1, 0), "assign:12:35,access:19:35"),
    ]
    documents(spark, list(enumerate(text for text, *_ in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(secret_findings(spark, str(tmp_path)), expected)


def test_ledger_caches_value_and_whole_match_spans_separately(spark, tmp_path):
    for whole_match, start in [(False, 4), (True, 0)]:
        ledger = BlobLedger(
            spark,
            str(tmp_path),
            [Rule("pin", r"pin (\d+)", 1, whole_match=whole_match)],
        )
        assert_same_rows(
            ledger.scan(documents(spark, [(1, "pin 1234")])), [(1, [("pin", start, 8)])]
        )


def test_default_rules_detect_known_credential_formats(spark, tmp_path):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    urls = "db://me:made-up@db.example https://example.org:80/@me"
    text = f"{key} ghp_{'x' * 36} eyJmade-up-1.eyJmade-up-2.made-up-3 {urls}"
    [(_, spans)] = (
        BlobLedger(spark, str(tmp_path)).scan(documents(spark, [(1, text)])).collect()
    )
    assert [span.kind for span in spans] == [
        rule.kind for rule in RULES[len(BASE_RULES) :]
    ]
    assert text[spans[-1].start : spans[-1].end] == "made-up"


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tmp_path):
    secret_rows = [
        (20, f"é token=x{HEX}.y and AKIA{'Z' * 16}"),
        (21, HEX),
        (7, f"{HEX} {HEX}!"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *secret_rows])
    ledger = BlobLedger(spark, str(tmp_path))
    redacted_df = ledger.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    masked_rows = [
        (20, f"é token={MASK} and {MASK}"),
        (21, MASK),
        (7, f"{MASK} {MASK}!"),
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, *masked_rows]
    )
    assert not any(values(ledger.scan(documents(spark, masked_rows)), "spans"))


def test_handles_empty_input(spark, tmp_path):
    assert BlobLedger(spark, str(tmp_path)).scan(documents(spark, [])).isEmpty()
