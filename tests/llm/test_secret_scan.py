"""Test the secret scanner's combined automaton against Python regexes. All credentials are fake."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.automata import compile_patterns
from shelfline.llm.secret_scan import (
    DEFAULT_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"password PassWD secret Token api_key APIKEY to ken ſecret = : ' \" AKIA A7B8C9D0".split(),
    *"0123456789abcdef deadbeef g é 🙂 . ghp_ AIza eyJ .eyJ :// @ /".split(),
    *(
        " ",
        "\n",
        "Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END RSA PRIVATE KEY-----",
    ),
]
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def scanner():
    return Scanner()


def find_secrets_with_regex(text):
    matches = [
        (match.start("secret"), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_bytes
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def run_scanner(scanner, *texts):
    spans_by_text = scanner.scan(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_by_text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30).map("".join), min_size=1
    )
)
def test_spans_match_per_rule_regexes(scanner, texts):
    assert run_scanner(scanner, *texts) == [
        find_secrets_with_regex(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é🙂 API_KEY : '12345678'", [("assign", 14, 22)]),
        ("token=1234567", []),
        ("token=token: 12345678", []),
        (f"secret={HEX}", [("assign", 7, 39), ("hex", 7, 39)]),
        (f"{HEX[1:]} {ACCESS[:15]} x{ACCESS[:16]}", [("access", 49, 65)]),
        ("see ftp://ann:tulip@host/", [("url_login", 10, 20)]),
        ("passwd" + " " * 900 + "=" + "z" * 70_000, [("assign", 907, 70_907)]),
    ],
    ids=range(7),
)
def test_known_cases(scanner, text, spans):
    assert run_scanner(scanner, text) == [spans]


def test_matches_do_not_cross_document_boundaries(scanner):
    assert (
        run_scanner(scanner, HEX[:16], HEX[16:], "token=", None, "12345678") == [[]] * 5
    )


def test_automata_are_minimal():
    # Four live states plus the dead state.
    assert len(compile_patterns(["(a|b)*abb|(b|a)*abb"]).moves) == 5


def test_rejects_lookahead_patterns():
    with pytest.raises(ValueError, match="ASSERT"):
        compile_patterns(["a(?=b)"])


def test_scans_edge_case_rows_and_redacts_secrets(session):
    rows = [
        (1, f"é token = '{HEX}' and {ACCESS}."),
        (None, "x " * 400_000 + HEX),
        *make_edge_case_rows(),
    ]
    docs = documents(session, rows)
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(docs).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        (n, find_secrets_with_regex(text)) for n, text in rows
    )

    rows[:2] = (1, "é token = '[SECRET]' and [SECRET]."), (
        None,
        "x " * 400_000 + "[SECRET]",
    )
    expected = documents(session, rows).collect()
    assert normalize_rows(redact_secrets(docs).collect()) == normalize_rows(expected)
    assert find_secrets(documents(session, [])).collect() == []


def test_query_hashes_only_base_spans(spark, tmp_path):
    rows = [(1, f"{ACCESS} Bearer {'Z' * 24} secret={HEX}"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "access:0:20,assign:53:92,hex:60:92"
    assert normalize_rows(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            1,
            sha256(base_spans.encode()).hexdigest(),
            base_spans.replace(",", ",bearer:28:52,", 1),
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_query_includes_key_in_assignment_span_but_applies_min_length_to_value(
    spark, tmp_path
):
    rows = [
        (1, "é🙂 API_KEY : '12345678'"),
        (2, "password=1234567"),
        (3, f"{HEX}apikey=12345678"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    assert dict(report.collect()) == {
        1: "assign:3:22",
        2: "",
        3: "hex:0:33,assign:32:47",
    }
