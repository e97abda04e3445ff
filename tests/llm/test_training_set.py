"""Test the pipeline's training set output and resuming an interrupted build."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfline.llm.queries import default_tokenizer
from tests.llm.corpus import documents, generate_text


def test_interrupted_build_resumes_and_token_ids_decode_to_texts(
    session, tmp_path, monkeypatch
):
    # The password is made up for the test.
    rows = [(1, generate_text(1, 30)), (2, "password = not-a-real-one"), (3, None)]
    documents(session, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build(**stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*stages.items(), ("packing", None)]
        )
        return corpus_pipeline.build_sequences(
            session, str(tmp_path), f"{tmp_path}/output"
        )

    def fail_after_partial_write(spark, docs, sf_dir):
        attempt_dir = tmp_path / "output" / "mixing" / "0"
        attempt_dir.mkdir(parents=True)
        (attempt_dir / "part-00000.parquet").write_text("half a file")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        build(secrets=corpus_pipeline.redact, mixing=fail_after_partial_write)
    [sequence] = build(
        secrets=lambda *_: pytest.fail("A finished stage ran again"),
        mixing=lambda spark, docs, sf_dir: docs,
    ).collect()

    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    texts = dict(
        zip(sequence.doc_ids, (tokenizer.decode(ids[:-1].tolist()) for ids in pieces))
    )
    assert texts == {1: rows[0][1], 2: "password = [SECRET]", 3: ""}
    assert (tmp_path / "output" / "mixing" / "0" / "part-00000.parquet").exists()
