"""Tests for secret scanning. All passwords, tokens and keys here are synthetic."""

import hashlib
import math
import random
import re
import time

import pytest
from coverhouse.llm.corpus import read_table
from coverhouse.llm.jobs import secret_findings
from tests.compare import records, values
from tests.llm.made_up import EDGE_CASE_TEXTS

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def assert_findings_match_reference(findings_df, texts_by_id: dict):
    rows = records(findings_df)
    assert {row["doc_id"] for row in rows} == texts_by_id.keys()
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
            for match in re.finditer(pattern, texts_by_id[row["doc_id"]] or "")
            if len(match[group]) >= min_length
        )
        expected = ",".join(span for _, _, span in spans)
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [*map(expected.count, RULES)]
        assert (
            ",".join(span for span in row["spans"].split(",") if "random" not in span)
            == expected
        )


def test_corpus_findings_match_regex_reference(spark, delivered, documents):
    texts_by_id = {row["doc_id"]: row["text"] for row in documents}
    assert_findings_match_reference(secret_findings(spark, delivered), texts_by_id)


def test_handles_edge_cases_and_random_near_misses(spark, corpus):
    rng = random.Random(10)
    parts = ["token", "API_KEY", "paſswd", "=", ": ", '"', " ", "\n", "😀"]
    parts += [
        "AKIA",
        "ABCD1234",
        "abc123",
        "0123456789ab",
        "0123456789a",
        "token=",
        "secret='",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "é token=abcdef " * 20_000]
    rows = [*enumerate(texts), (None, "token=no_id_here")]
    assert_findings_match_reference(
        secret_findings(spark, corpus(documents=rows + rows[:2])), dict(rows)
    )
    assert secret_findings(spark, corpus()).isEmpty()
