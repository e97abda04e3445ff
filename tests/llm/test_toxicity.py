"""Test the abuse grammar on individual sentences, and learned lexicon accuracy on held-out rows.

All insults and threats here are made up for the tests.
"""

import random
import zlib

import pandas as pd
import pytest

from shelfline.llm import queries
from shelfline.llm.abuse_lexicon import ENGLISH_LEXICON, learn_lexicon
from shelfline.llm.clause_grammar import Symbol
from shelfline.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.corpus import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)

TOXIC_TEXTS = [
    "You are an IDIOT.",
    "You’re pathetic",
    "I am going to find and hurt you!",
    "You are not clever, you moron.",
    "She said \"hello\". You are 'scum'.",
    'An open " quote\nyou loser',
    "Stupid. Worthless. Disgusting.",
    "Stupid, worthless, disgusting.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said that you are an idiot.",
    'The note read "I will kill you. You moron."',
    "What a stupid bug.",
    "This will kill the process.",
    "Thank you. The trash goes out today.",
    "Did the fall hurt you?",
    ("A stupid delay. " + "All is well. " * 100) * 5,
    "What a stupid, ugly bug.",
    "He said that you are a stupid, ugly, worthless, pathetic fool.",
]


def test_toxicity_depends_on_clause_context(session):
    rows = score_toxicity(
        documents(session, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)))
    ).collect()
    by_text = {(TOXIC_TEXTS + NON_TOXIC_TEXTS)[row.doc_id]: row for row in rows}
    assert {text for text, row in by_text.items() if row.score >= 0.5} == set(
        TOXIC_TEXTS
    )
    assert tuple(*by_text[TOXIC_TEXTS[2]].clauses) == (
        0,
        "threat",
        pytest.approx(0.6 * 3),
    )
    assert tuple(*by_text[NON_TOXIC_TEXTS[0]].clauses) == (
        0,
        "insult",
        pytest.approx(0.3 * 0.05 * 3),
    )
    assert tuple(*by_text[NON_TOXIC_TEXTS[6]].clauses) == (
        1,
        "insult",
        pytest.approx(0.3),
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(session):
    docs = documents(
        session, [(1, generate_text(1, 90_000) + ". You idiot"), *make_edge_case_rows()]
    )
    clean_docs = documents(session, make_edge_case_rows())
    assert normalize_rows(drop_toxic(docs).collect()) == normalize_rows(
        clean_docs.collect()
    )
    assert [row.score for row in score_toxicity(clean_docs).collect()] == [0] * len(
        make_edge_case_rows()
    )
    assert score_toxicity(documents(session, [])).collect() == []


def test_learns_lexicon_for_unknown_language(session):
    def make_text(n):
        """Generate text where "grum" is always abusive and "flep" is toxic only when repeated."""
        rng = random.Random(n)
        stems = {0: ["grum"], 1: ["flep"] * 3, 2: ["flep"]}.get(n % 10, [])
        words = [stem + "".join(rng.choices("aeiouwxyz", k=3)) for stem in stems]
        return ". ".join([generate_text(n, 40), *words])

    near_duplicates = [(1000 + n, f"{make_text(0)} {n}") for n in range(10)]
    rows = [(n, make_text(n)) for n in range(600)] + near_duplicates
    label_rows = [
        (n, int(n % 10 < 2 or n >= 1000)) for n, _ in rows if not 300 <= n < 600
    ]
    labels = session.createDataFrame(
        [*label_rows, (None, 1), (305, None)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(documents(session, rows), labels)
    learned = {
        entry: symbol
        for entry, symbol in lexicon.items()
        if entry not in ENGLISH_LEXICON
    }
    assert learned == {"grum*": Symbol.ABUSIVE, "flep*": Symbol.CHARGED}
    for row in score_toxicity(documents(session, rows[300:600]), lexicon).collect():
        assert (row.score >= 0.5) == (row.doc_id % 10 < 2)


def test_predicts_held_out_rows_without_label_leakage(spark, shop_dir, tmp_path):
    labels = pd.read_parquet(f"{shop_dir}/labels.parquet")
    scores = queries.toxicity_scores(spark, shop_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scores.doc_id
    ]
    merged = scores.merge(labels)
    assert (merged.predicted == merged.toxic).mean() > max(0.9, 1 - merged.toxic.mean())

    merged["toxic"] = merged.toxic.where(~merged.held_out, 1 - merged.toxic)
    merged[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{shop_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert queries.toxicity_scores(spark, str(tmp_path)).toPandas().equals(scores)
