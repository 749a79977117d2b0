"""Tests for secret scanning. All keys, passwords, accounts and hosts in this file are fake."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from fleetglass.llm import credentials, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp/0123456789+ABCDEFGHIJklmnopqrstuv"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def found(spark, texts, **options):
    df = credentials.scan_secrets(
        documents(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in df.collect()
    ]


def summarize_high_confidence_spans(text):
    assign_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assign_re, text, re.A | re.I)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (
            (start, kind, end)
            for kind in spans_by_kind
            for start, end in spans_by_kind[kind]
        ),
        key=lambda s: s[0],
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
    return *map(len, spans_by_kind.values()), sha256(serialized.encode()).hexdigest()


def test_query_high_confidence_spans_match_reference(spark, sample, tmp_path):
    boundary_cases = [
        f'😀é TOKEN" = "{FAKE_HEX_TOKEN}" api_key={FAKE_ACCESS_KEY_ID} {FAKE_ACCESS_KEY_ID[:-1]} {FAKE_HEX_TOKEN[:23]} x{FAKE_HEX_TOKEN[:24]}',
        "token=short token=token=abcdefg secret=token = abcdefg",
        "toKen=abcdefgh ſecret=abcdefgh password\t=abcdefgh Passwd:'a+b/c_d.e=f-g'",
        f"user=kim password=abcdef pwd={FAKE_HEX_TOKEN}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *(row["text"] for row in read_sample_rows(sample, "documents")),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = [
        (doc_id, *summarize_high_confidence_spans(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).drop("spans"), expected)


@pytest.mark.usefixtures("at_each_scale")
def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # The credentials are fake. Each text maps to (high-confidence spans, all spans).
    cases = {
        "é😀 my_Token = 'abcdef' token=short": ("assign:6:21", "assign:6:21"),
        f'token = "{FAKE_HEX_TOKEN}"': ("assign:0:41,hex:9:41", "assign:0:41,hex:9:41"),
        f"{FAKE_ACCESS_KEY_ID}TOKEN=abcdef": (
            "access:0:25,assign:20:32",
            "access:0:25,assign:20:32",
        ),
        "user=kim password=abcdef": ("assign:9:24", "account:5:8,assign:9:24"),
        "user=token=abcdef": ("assign:5:17", "assign:5:17,account:5:10"),
    }
    table = pa.table({"doc_id": range(len(cases)), "text": list(cases)})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = [
        (doc_id, sha256(high_confidence_spans.encode()).hexdigest(), all_spans)
        for doc_id, (high_confidence_spans, all_spans) in enumerate(cases.values())
    ]
    result = queries.secret_spans(spark, str(tmp_path))
    assert_same_rows(result.select("doc_id", "base_sha256", "spans"), expected)


def test_low_confidence_spans_require_nearby_complementary_span(spark):
    expected = {
        f"checksum {FAKE_SECRET_KEY}": [],
        "see https://docs.example.com or ask user=kim": [],
        f"{FAKE_SECRET_KEY} pwd=abc": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        "[live]\nuser=kim\n[test]\npwd=abc": [],
        "Server=db.example.com;Uid=kim;Pwd=a!b;": [
            ("endpoint", "db.example.com"),
            ("account", "kim"),
            ("passphrase", "a!b"),
        ],
        "sql://kim:pw@db.example.com:5432/x": [
            ("account", "kim"),
            ("passphrase", "pw"),
            ("endpoint", "db.example.com:5432"),
        ],
        "login: kim password: abcdef": [("account", "kim"), ("assign", "abcdef")],
    }
    assert found(spark, expected) == list(expected.values())


@pytest.mark.usefixtures("at_each_scale")
def test_spans_are_paired_anywhere_within_same_scope(spark):
    # The config lines and credentials are fake.
    padding = "retries=3\n" * 500
    expected = {
        f"user=kim\n{padding}pwd=abc": [("account", "kim"), ("passphrase", "abc")],
        f"{FAKE_SECRET_KEY}\n{padding}{FAKE_ACCESS_KEY_ID}": [
            ("opaque", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"user=kim\n{padding}\npwd=abc": [],
        f"user=kim\n{padding}[test]\npwd=abc": [],
        f"user=kim\n{padding}host=db.example.com": [],
    }
    assert found(spark, expected) == list(expected.values())


@pytest.mark.usefixtures("at_each_scale")
@pytest.mark.parametrize("max_gap", [7, 30])
def test_interval_join_matches_brute_force(spark, max_gap):
    rng = random.Random(max_gap)
    texts = []
    expected = []
    for _ in range(40):
        text, scope, spans = "", 0, []
        for i in range(rng.randrange(25)):
            kind, prefix = rng.choice([("account", "user="), ("passphrase", "pwd=")])
            value = f"x{i}" + "z" * rng.randrange(1, 70)
            spans.append(
                (kind, value, scope, len(text + prefix), len(text + prefix + value))
            )
            gap = "\n\n" if rng.random() < 0.1 else " " * rng.randrange(1, 32)
            text, scope = text + prefix + value + gap, scope + (gap == "\n\n")
        texts.append(text)
        expected.append(
            [
                (kind, value)
                for kind, value, scope, start, end in spans
                if any(
                    other_kind != kind
                    and other_scope == scope
                    and max(other_start - end, start - other_end) <= max_gap
                    for other_kind, _, other_scope, other_start, other_end in spans
                )
            ]
        )
    assert found(spark, texts, max_gap=max_gap) == expected


def test_scan_is_not_quadratic_in_span_count(spark):
    assert len(found(spark, ["user=kim pwd=abc " * 20_000])[0]) == 40_000


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (1, FAKE_ACCESS_KEY_ID),
        (1, FAKE_SECRET_KEY),
        (None, FAKE_HEX_TOKEN),
        (None, FAKE_HEX_TOKEN),
    ]
    docs = with_clashing_columns(documents(spark, rows), "secrets", "start", "scope")
    scanned_df = credentials.scan_secrets(docs)
    assert_columns_preserved(scanned_df, "start", "scope")
    counts = scanned_df.select("text", size("secrets"))
    assert_same_rows(
        counts,
        [
            (FAKE_ACCESS_KEY_ID, 1),
            (FAKE_SECRET_KEY, 0),
            (FAKE_HEX_TOKEN, 1),
            (FAKE_HEX_TOKEN, 1),
        ],
    )
    assert credentials.scan_secrets(docs.limit(0)).isEmpty()


def test_overlapping_spans_are_redacted_once(spark):
    texts = [
        f"{FAKE_HEX_TOKEN} é😀 token={FAKE_HEX_TOKEN}.x end",
        "nothing here",
        "",
        None,
    ]
    scanned_df = credentials.scan_secrets(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    redacted_df = scanned_df.select(
        credentials.redact_secrets(col("text"), col("secrets"), "#")
    )
    assert [row[0] for row in redacted_df.collect()] == [
        "# é😀 token=# end",
        *texts[1:],
    ]
