"""Quality filtering with repetition heuristics and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on word unigrams, word bigrams and character trigrams. Tasks
train on separate partitions of a labelled sample and their weights are averaged (Zinkevich et al.,
"Parallelized stochastic gradient descent", 2010). Margins are then calibrated into probabilities on
held-out rows (Platt scaling), so that fixed thresholds are comparable across models.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays
from shelfline.llm.frames import sample_labelled_docs
from shelfline.llm.texts import WordBatch, as_bytes, split_batches, map_texts

_FEATURE_BITS = 18
_WORD_GRAMS, _CHARACTER_GRAMS = (1, 2), (3,)
_ROWS_PER_TRAINER = 2500
_EPOCHS = 10
_LEARNING_RATE = 4.0
_CALIBRATION_FOLDS = 5

# Symbols typical of markup and spam, and thresholds for the heuristic filters.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    counts = arrays.window_counts(words.bounds, _REPEAT_WINDOW)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    ranks = arrays.window_ranks(words.codes, _REPEAT_WINDOW)[starts]
    _, inverse, frequencies = np.unique(
        ranks * len(counts) + arrays.segment_ids(counts),
        return_inverse=True,
        return_counts=True,
    )
    repeats = starts[frequencies[inverse] > 1]
    in_repeat = arrays.coverage_mask(
        repeats, repeats + _REPEAT_WINDOW, len(words.codes)
    )
    return arrays.segment_sums(in_repeat, words.bounds)


def _compute_text_stats(texts: pa.Array, words: WordBatch) -> tuple:
    encoded = as_bytes(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return (
        np.diff(words.bounds),
        arrays.segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds
        ),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
    )


def _extract_features(
    texts: pa.Array, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as sparse (row, column, value) arrays.

    Each value is the square root of the feature's relative frequency, so rows have unit L2 norm.
    """
    characters = np.frombuffer(
        b"".join(as_bytes(texts)).decode().encode("utf-32-le"), "<u4"
    )
    character_bounds = arrays.lengths_to_bounds(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )
    keys = []
    for units, bounds, ngram_sizes in (
        (words.hashes(), words.bounds, _WORD_GRAMS),
        (characters, character_bounds, _CHARACTER_GRAMS),
    ):
        for size in ngram_sizes:
            counts = arrays.window_counts(bounds, size)
            hashes = arrays.window_hashes(units, size)[
                arrays.concat_ranges(bounds[:-1], counts)
            ]
            cols = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
            keys.append(arrays.segment_ids(counts) << _FEATURE_BITS | cols)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_BITS
    cols = keys & ((1 << _FEATURE_BITS) - 1)
    return rows, cols, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _logistic(margins):
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and a linear calibration from margins to log-odds of high quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array, words: WordBatch) -> np.ndarray:
        rows, cols, values = _extract_features(texts, words)
        return np.bincount(rows, self.weights[cols] * values, len(texts)).astype(
            np.float64
        )

    def probabilities(self, texts: pa.Array, words: WordBatch) -> np.ndarray:
        return _logistic(self.slope * self.margins(texts, words) + self.intercept)


def _iter_training_examples(
    labelled: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each row's feature indices, feature values and label in a deterministic order."""
    ordered = labelled.sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    for batch in split_batches(ordered.to_batches()):
        rows, cols, values = _extract_features(batch["text"], WordBatch(batch["text"]))
        splits = np.searchsorted(rows, np.arange(1, len(batch)))
        by_row = np.split(cols.astype(np.int32), splits), np.split(
            values.astype(np.float32), splits
        )
        yield from zip(*by_row, batch["label"].to_pylist())


def _train(labelled: pa.Table) -> pa.Table:
    """Fit weights by SGD on the log loss, with a linearly decaying learning rate."""
    examples = list(_iter_training_examples(labelled))
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    for epoch in range(_EPOCHS):
        lr = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        rng.shuffle(examples)
        for cols, values, label in examples:
            row_weights = weights[cols]
            weights[cols] = (
                row_weights + lr * (label - _logistic(row_weights @ values)) * values
            )
    return pa.table({"trainer": labelled["trainer"][:1], "weights": [weights]})


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using damped Newton steps.

    Platt's label smoothing and weak L2 regularisation towards the identity prevent extreme fits on
    small or single-class samples.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])

    def loss(coef: np.ndarray) -> float:
        logits = inputs @ coef
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            (coef - identity) ** 2
        ).sum() / 2

    coef = identity
    for _ in range(50):
        probs = _logistic(inputs @ coef)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + coef - identity)
        coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coef[0]), float(coef[1])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit and calibrate the classifier on at most ``max_rows`` (``doc_id``, ``quality``) labels.

    A fifth of the sample is held out for calibration. Null labels are skipped. With no labels, the
    model predicts a probability of 0.5 for every text.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    # Split by text hash so that duplicates cannot leak from training into calibration.
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    n_trainers = max(1, sample.count() // _ROWS_PER_TRAINER)
    submodels = (
        sample.filter(~is_calibration)
        .withColumn("trainer", F.pmod("draw", F.lit(n_trainers)))
        .groupBy("trainer")
        .applyInArrow(_train, "trainer long, weights array<float>")
        .toArrow()
        .sort_by("trainer")
    )
    weights = (
        pc.list_flatten(submodels["weights"]).to_numpy().reshape(-1, 1 << _FEATURE_BITS)
    )
    model = QualityModel(weights.sum(axis=0) / max(len(submodels), 1))

    def predict(texts):
        return [model.margins(texts, WordBatch(texts))]

    holdout = map_texts(
        sample.filter(is_calibration), predict, "margin double", keep=("label",)
    )
    holdout = holdout.toArrow().sort_by(
        [("margin", "ascending"), ("label", "ascending")]
    )
    slope, intercept = platt_scaling(
        holdout["margin"].to_numpy(), holdout["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_cutoff: float = 0.5,
    high_cutoff: float = 0.9,
) -> DataFrame:
    """Compute text statistics and quality scores in one pass over Arrow batches, without a shuffle.

    Returns one row per document with ``doc_id`` and:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 5-grams repeated within the text;
    - ``base_failed``: true if there are fewer than 10 words or over 20% are in repeated 5-grams;
    - ``kept``: true if ``base_failed`` is false and ``probability`` is at least ``keep_cutoff``;
    - ``probability``: the predicted probability of high quality;
    - ``tier``: high at or above ``high_cutoff``, medium at or above ``keep_cutoff``, otherwise low.

    Null or empty texts get zero counts and fail. Long texts are not truncated. Rows are scored
    independently, so ids may be null or duplicated. Empty input returns no rows. Other columns are
    ignored regardless of their names.
    """

    def score_batch(texts):
        words = WordBatch(texts)
        return *_compute_text_stats(texts, words), model.probabilities(texts, words)

    output_ddl = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "probability double"]
    )
    n_words = F.col("n_words")
    probability = F.col("probability")
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < _MIN_WORDS) | is_repetitive
    tier = F.when(probability >= high_cutoff, "high").when(
        probability >= keep_cutoff, "medium"
    )
    return map_texts(docs, score_batch, output_ddl).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= keep_cutoff)).alias("kept"),
        "probability",
        tier.otherwise("low").alias("tier"),
    )
