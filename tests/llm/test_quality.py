"""Test quality counts against reference SQL, and classifier accuracy on held-out rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.llm import queries, queries_sql
from shelfline.llm.quality import platt_scaling, score_quality, train_quality_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.sql_check import assert_matches_sql

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(n):
    """Generate prose, corrupting every fourth document in one of three ways."""
    words = generate_text(n, 30 + n % 70).split(" ")
    corrupted = {
        0: " | ".join(words),
        4: "$$$ ".join(words),
        8: "!! ".join(words).upper(),
    }
    return corrupted.get(n % 12, " ".join(words))


def test_counts_match_sql_on_stored_and_edge_case_rows(spark, shop_dir, tmp_path):
    texts = [
        "a b\n \n \na b\na b\r\n<#>\n<#>",
        "x " * 5,
        "x " * 6,
        "a b c d e f a b c d e",
    ]
    texts += [
        f"{generate_text(1, 5)} {generate_text(2, gap)} {generate_text(1, 5)}"
        for gap in (39, 40)
    ]
    edge_case_docs = (
        documents(spark, [*enumerate(texts, 500), *make_edge_case_rows()])
        .select("doc_id", "text")
        .toArrow()
    )
    stored_docs = pq.read_table(
        f"{shop_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(
        pa.concat_tables([stored_docs, edge_case_docs]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{shop_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    result = queries.quality_verdicts(spark, str(tmp_path))
    counts = result.drop("kept", "probability", "tier")
    assert_matches_sql(counts, queries_sql.QUALITY_COUNTS, str(tmp_path))
    assert result.filter("kept != (NOT base_failed AND probability >= 0.5)").isEmpty()


def test_model_rejects_unseen_low_quality_documents_regardless_of_partitioning(session):
    rows = [(n, make_synthetic_text(n)) for n in range(900)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(600)] + [
        (None, 0),
        (601, None),
        (1, 1),
    ]
    labels = session.createDataFrame(label_rows, LABEL_SCHEMA)
    model_a, model_b = (
        train_quality_model(
            documents(session, rows, partitions=n), labels, max_rows=500
        )
        for n in (1, 4)
    )
    assert (model_a.weights == model_b.weights).all() and model_a.slope == model_b.slope
    for row in score_quality(documents(session, rows[600:]), model_a).collect():
        assert not row.base_failed and row.kept == (row.doc_id % 4 > 0) == (
            row.tier != "low"
        )


def test_falls_back_to_rules_without_labels(session):
    docs = documents(session, make_edge_case_rows())
    model = train_quality_model(docs, session.createDataFrame([], LABEL_SCHEMA))
    rows = score_quality(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.probability == 0.5 and row.kept == (row.n_words >= 10) for row in rows
    )
    assert score_quality(documents(session, []), model).collect() == []


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(scale=8, size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 0.3 * margins))).astype(int)
    assert platt_scaling(margins, labels) == pytest.approx((0.3, -1), abs=0.05)
