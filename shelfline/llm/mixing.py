"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as fit in its target, and the remainder is sampled with a threshold on the hash. The
threshold comes from a histogram of word counts by source and hash prefix; only the bucket that
contains the target is refined with a longer prefix. Samples are nested: a larger target selects a
superset of what a smaller one does.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import null_safe_join, stored
from shelfline.llm.texts import WORD_PATTERN
from shelfline.operators.ranking import with_row_number

_DRAW_BITS, _HISTOGRAM_BITS = 60, 10

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def rotating_weights(sources: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights that cycle from 1 to ``period`` over sources sorted by name, nulls last."""
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    return ranked.withColumn("weight", (F.col("place") - 1) % period + 1).drop("place")


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return stored(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    if min(weights.values(), default=0) < 0:
        raise ValueError("Weights cannot be negative")
    pairs = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = sources.sparkSession.createDataFrame(
        pairs, "source string, weight double"
    )
    return null_safe_join(sources, weights_df, ["source"], "left").fillna({"weight": 0})


def _allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source whose sampled word count is closest to ``wanted``."""
    ranges = targets.withColumns({"low": F.lit(0), "high": F.lit(1 << _DRAW_BITS)})
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    aggs = (
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    for shift in range(_DRAW_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        ranges = stored(
            null_safe_join(sizes, ranges, ["source"], "inner")
            .filter("draw BETWEEN low AND high")
            .groupBy("source", "wanted", F.shiftright("draw", shift).alias("bucket"))
            .agg(*aggs)
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .filter("0 <= wanted AND wanted < words")
        )
        if ranges.filter("low < high").isEmpty():
            break
    return ranges.selectExpr("source", "low + int(2 * wanted >= words) AS threshold")


def _build_mix_plan(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its ``target``, full ``epochs`` and sampling ``threshold``."""
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = _allocate_targets(
        stored(_with_weights(sources, weights)), share, max_epochs
    ).selectExpr(
        *("source", "source_size", "target"),
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )
    thresholds = _compute_sampling_thresholds(sizes, targets.select("source", "wanted"))
    return stored(null_safe_join(targets, thresholds, ["source"], "left"))


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)


def mix_counts(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document (``doc_id``, ``text``, ``source``) is sampled.

    The budget is ``share`` times the corpus word count, split across sources by ``weights``: either
    a mapping (missing sources get weight 0) or a function that adds a ``weight`` column to a
    DataFrame of sources. Each target is capped at ``max_epochs`` times the source size. Documents
    are never split, so a source misses its target by at most half a document.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` (words sampled),
    ``source`` and ``copies`` for each input row. Null text has size 0, and a null source is treated
    as its own source. Ids may be null. Duplicate rows are sampled together, as if they were one
    long document. Empty input returns no rows. The result depends on the rows and the seed, not on
    partitioning. Other columns are ignored, regardless of their names.
    """
    sizes = _measure_documents(docs, seed)
    joined = null_safe_join(
        sizes, _build_mix_plan(sizes, weights, share, max_epochs), ["source"], "inner"
    )
    sampled_words = (F.col("size") * _copy_count()).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        _copy_count().alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Return the mixed corpus, repeating each row the number of times given by ``mix_counts``.

    Copies keep their id. The schema is unchanged, and input columns never clash with internal ones.
    """
    plan = _build_mix_plan(_measure_documents(docs, seed), weights, share, max_epochs)
    nested = docs.select("source", _sampling_hash(seed), F.struct("*").alias("doc"))
    repeat_expr = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    return (
        null_safe_join(nested, plan, ["source"], "inner")
        .select("doc", repeat_expr)
        .select("doc.*")
    )
