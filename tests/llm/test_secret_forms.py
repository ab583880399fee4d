"""Secrets of all kinds in documents. Every key and token here is made up for the test."""

import hashlib
import re

import pytest

from aerocase.llm import queries, secret_ledger

LETTERS = "aB3" * 30
KEY = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nMIIB+/" + LETTERS + "\n-----END RSA PRIVATE KEY-----"
FORMS = {
    "private_key": KEY,
    "github": "ghp_" + LETTERS[:36],
    "slack": "xoxb-1234567890-" + LETTERS[:12],
    "google": "AIza" + LETTERS[:35],
    "stripe": "sk_live_" + LETTERS[:24],
    "jwt": f"eyJ{LETTERS[:20]}.eyJ{LETTERS[:30]}.{LETTERS[:43]}",
    "address": "reader:pass-word1@",
}
CLEAN = ["-----BEGIN RSA PRIVATE KEY-----\nnever ends", "ghp_short", "xoxo-love", "see https://example.org/a:b@c and mailto:a@b.org", "eyJ.eyJ.x", "AIza" + LETTERS[:50], None, ""]


def base_spans(text):
    kinds = {
        "assign": (r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (p, least)) in enumerate(kinds.items()) for m in re.finditer(p, text) if len(m[1]) >= least]
    return ",".join(span for *_, span in sorted(found))


def test_every_form_is_found_and_base_kinds_stay(spark, tmp_path):
    mixed = "é password=hunter22 " + " ".join("https://" + v if k == "address" else v for k, v in FORMS.items()) + " " + "0af9" * 8 + " AKIA" + "Q7" * 9
    texts = ["https://" + v + "example.org" if k == "address" else f"ü {v}." for k, v in FORMS.items()] + CLEAN + [mixed, mixed]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ledger = str(tmp_path / "ledger")
    rows = sorted(queries.secrets_in_documents(spark, str(tmp_path), ledger).collect())
    for row, (kind, value) in zip(rows, FORMS.items(), strict=False):
        start = texts[row.doc_id].index(value)
        assert f"{kind}:{start}:{start + len(value)}" in row.spans.split(",")
    for row, text in zip(rows, texts, strict=True):
        base = base_spans(text or "")
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) - {""} <= set(row.spans.split(","))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(base.count(k + ":") for k in ("assign", "access", "hex"))
        assert text not in CLEAN or row.spans == base
    scanned = spark.read.parquet(f"{ledger}/findings").count()
    assert sorted(queries.secrets_in_documents(spark, str(tmp_path), ledger).collect()) == rows
    assert spark.read.parquet(f"{ledger}/findings").count() == scanned


@pytest.mark.parametrize("part", ["a", "-", "eyJ", "://", "://a:", "xoxb-", "ghp_", "-----BEGIN PRIVATE KEY-----", " "])
def test_long_texts_take_linear_time(part):
    text = part * (1_000_000 // len(part))
    for rule in secret_ledger.FORM_RULES:
        assert len(rule.spans(text, re.compile(rule.pattern))) <= 1
