"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import random
import re

from spreadwatch.llm import credentials, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    write_tables,
)

ACCESS_KEY_ID = "AKIA" + "TESTONLY12345678"
BARE_KEY = "madeUp/Key+0" * 3 + "abcd"
HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_high_entropy_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_high_confidence_findings_match_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n\n",
    ]
    fragments += ["abc", "AKIA", ACCESS_KEY_ID, HEX_TOKEN, HEX_TOKEN[1:], "user=me"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], f"é {HEX_TOKEN} " * 5000]
    data_dir = write_tables(tmp_path, documents=make_documents_table(enumerate(texts)))
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = find_high_entropy_spans(texts[doc_id] or "")
        assert counts == [
            sum(span.startswith(rule[0]) for span in expected) for rule in RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))


def test_low_confidence_parts_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        f"only {BARE_KEY} here": [],
        "user = ann at https://db.example.test": [],
        f"password=abc and {BARE_KEY}": [],
        f"{ACCESS_KEY_ID} and {BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}\n\n{BARE_KEY}": ["access"],
        f"{ACCESS_KEY_ID}\n[other]\n{BARE_KEY}": ["access"],
        f"{ACCESS_KEY_ID}{' ' * 200}{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}{' ' * 201}{BARE_KEY}": ["access", "bare_key"],
        f"host=db.test{' ' * 200}{BARE_KEY}": ["endpoint", "bare_key"],
        f"host=db.test{' ' * 201}{BARE_KEY}": [],
        "host: db.test:5432\nuser: ann\npassword: abc": [
            "endpoint",
            "login",
            "short_assign",
        ],
        "see redis://ann:abc@cache.test/0": ["endpoint", "url_password"],
        None: [],
    }
    rows = [(doc_id, text) for text in cases for doc_id in (None, 7, 7)]
    result_df = credentials.with_secret_spans(
        make_documents_df(spark, rows, "spans", "spans_key", "kind")
    )
    assert result_df.columns == ["doc_id", "text", "spans_key", "kind", "spans"]
    kinds = [
        (row.text, [span.kind for span in row.spans]) for row in result_df.collect()
    ]
    assert sorted(kinds, key=str) == sorted([*cases.items()] * 3, key=str)


def test_masks_secret_at_any_distance_from_key_id_in_same_scope(spark):
    token = "aws_session_token = " + "madeUp+Token/" * 60
    config_suffix = (
        f"{token}\naws_secret_access_key = {BARE_KEY}\n[other]\nchecksum = {BARE_KEY}"
    )
    key_ids = ACCESS_KEY_ID, ACCESS_KEY_ID.replace("AKIA", "ASIA")
    rows = [
        (None, f"[default]\naws_access_key_id = {key_id}\n{config_suffix}")
        for key_id in key_ids
    ]
    expected = (
        "[default]\naws_access_[SECRET]\naws_session_[SECRET]\naws_secret_access_key = [SECRET]\n"
        f"[other]\nchecksum = {BARE_KEY}"
    )
    masked_df = credentials.masked(make_documents_df(spark, rows))
    assert [row.text for row in masked_df.collect()] == [expected] * 2


def test_masking_merges_overlapping_spans_and_preserves_other_content(spark):
    filler = "😀é " * 700
    cases = {
        f'a token = "{HEX_TOKEN}" b': 'a [SECRET]" b',
        f"{ACCESS_KEY_ID} {filler}{HEX_TOKEN} {filler}{HEX_TOKEN}": f"[SECRET] {filler}[SECRET] {filler}[SECRET]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = make_documents_df(spark, enumerate(cases), "spans", "cuts", "blocks")
    masked_df = credentials.masked(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        "Python"
        not in credentials.extract_credential_parts(docs_df)
        ._jdf.queryExecution()
        .toString()
    )
    assert credentials.masked(docs_df).count() == 0
