"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema. ``sf_dir`` is the data directory, which also contains
``labels``. Stages never truncate long texts, and return empty output for empty input. Extra
columns, regardless of name, pass through every stage but the last unchanged.

``run`` returns the position of each text chunk in the packed sequences. ``build_sequences``, which
is called when this file runs as a script, produces the token ids and is resumable.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.frames import stored, load_or_compute
from shelfline.llm.minhash_dedup import drop_near_duplicates
from shelfline.llm.mixing import mix_sources, rotating_weights
from shelfline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from shelfline.llm.queries import (
    default_tokenizer,
    lexicon_from_labels,
    pack_with_checksums,
)
from shelfline.llm.secret_scan import redact_secrets
from shelfline.llm.toxicity import drop_toxic
from shelfline.session import create_job_session
from shelfline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, lexicon_from_labels(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps one row, with the smallest id. Rows with no words or a null id are not grouped.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` (null for null text).

    All rows are kept, including duplicates and rows with a null id.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3, with the null source last.

    The total word count is roughly preserved. A document appears up to three times and keeps its id.
    """
    return mix_sources(docs, rotating_weights)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens. A null or empty text becomes one end token.

    Duplicate rows are packed separately, and null ids are preserved.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Empty input produces no rows. Extra columns are preserved until the packing stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assemble_sequences(
        pack_pieces(tokenize_and_split(docs, default_tokenizer()))
    )


def build_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Build the training set, with token ``ids``, ``doc_ids`` and their ``offsets`` per sequence.

    Each stage is checkpointed in ``output_dir`` under its name, the last under ``sequences``. A
    rerun resumes after the last completed stage, so new input requires a new directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", _tokenize_and_pack)]:
        docs = load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument("output_dir", help="a new folder, or that of a stopped run")
    args = parser.parse_args()
    sequences = build_sequences(
        create_job_session("corpus pipeline"), args.data_dir, args.output_dir
    )
    sequences.agg(
        F.count("*").alias("sequences"), F.sum("length").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
