"""Test the corpus pipeline on synthetic cases. The insults and credentials are made up."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm.frames import stored
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def write_documents(spark, data_dir, rows):
    sources = [("web", "books", "web", None)[n % 4] for n in range(len(rows))]
    docs = documents(spark, rows, sources).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, generate_text(n, 200)) for n in range(60)] + make_edge_case_rows()
    rows += [(-1, generate_text(0, 200) + ". You idiot."), (60, generate_text(1, 200))]
    rows += [
        (61, replace_random_words(generate_text(2, 200), 2, 0)),
        (62, "log in with password=correcthorse today"),
    ]
    docs = write_documents(spark, tmp_path, rows)
    schema, results = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = stored(stage(spark, docs, str(tmp_path)))
        results[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert Counter(doc_id for doc_id, _ in rows) - ids["toxicity"] == {-1: 1}
    assert ids["toxicity"] - ids["near_duplicates"] == {
        60: 1,
        61: 1,
        1004: 1,
        1050: 1,
        1051: 1,
    }
    (redacted,) = set(results["secrets"]) - set(results["near_duplicates"])
    assert (redacted.text, redacted.n_chars) == (
        "log in with password=[SECRET] today",
        35,
    )
    assert ids["secrets"] == ids["near_duplicates"]
    assert set(results["mixing"]) <= set(results["secrets"])
    assert max(Counter(results["mixing"]).values()) == 3
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == ids["mixing"]
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["sequence_id", "offset"]
