"""Exact word-level substring deduplication using super-k-mer partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import window_ranks
from shelfline.llm.fragments import WindowScheme, remove_repeated_windows
from shelfline.llm.texts import WordBatch


def remove_repeated_words(
    docs: DataFrame, window_words: int = 35, bucket_fragments: int = 1000
) -> DataFrame:
    """Remove every window of ``window_words`` words that occurs more than once in the corpus.

    Consecutive windows that share a minimiser are shuffled to its bucket as one fragment, and each
    bucket's windows are sorted to get exact counts (see ``fragments``). Buckets with more than
    ``bucket_fragments`` fragments are split. All occurrences are removed, including the first and
    any repeats within a document.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans
    as word offsets (``start``, exclusive ``end``) and ``kept_text``, the remaining words joined by
    single spaces.

    Null texts have no words, and nothing is removed from texts shorter than a window. Long texts
    are not truncated. Each row is a separate document even if its id is null or duplicated, so
    duplicate rows count as repeats. Empty input returns no rows. Other columns are ignored
    regardless of their names.
    """
    scheme = WindowScheme(WordBatch, window_words, window_ranks)
    return remove_repeated_windows(docs, scheme, bucket_fragments).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "removed",
        F.col("kept").cast("string").alias("kept_text"),
    )
