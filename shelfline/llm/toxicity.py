"""Toxicity scoring based on abusive clauses rather than individual words."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.abuse_lexicon import ENGLISH_LEXICON, Lexicon, classify, tokenize
from shelfline.llm.arrays import segment_sums
from shelfline.llm.clause_grammar import (
    TRIGGERS,
    Transducer,
    build_abuse_grammar,
    match_clauses,
)
from shelfline.llm.frames import map_batches
from shelfline.llm.texts import split_batches, map_texts

# Per-clause exponential decay of the accumulated weight, so that a few mild words pages apart
# do not add up to a toxic score.
_DECAY_FACTOR = 0.99


def _max_decayed_weight(clauses: list[tuple]) -> float:
    max_total = total = 0.0
    for (prev_position, _, _), (position, _, weight) in pairwise(
        [(0, None, 0.0), *clauses]
    ):
        total = total * _DECAY_FACTOR ** (position - prev_position) + weight
        max_total = max(max_total, total)
    return max_total


def _score(
    texts: pa.Array, lexicon: Lexicon, grammar: Transducer
) -> tuple[np.ndarray, list]:
    tokens = tokenize(texts)
    symbols = classify(tokens, lexicon)
    bounds = tokens.bounds
    weights = np.zeros(len(texts))
    clauses = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(segment_sums(np.isin(symbols, TRIGGERS), bounds)):
        row_symbols = symbols[bounds[row] : bounds[row + 1]].tolist()
        clauses[row] = list(match_clauses(grammar, row_symbols))
        weights[row] = _max_decayed_weight(clauses[row])
    return 1 - np.exp(-weights), clauses


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``clauses``.

    Each clause has its ``number`` in the text, its ``kind`` (insult or threat) and its ``weight``
    (see ``clause_grammar``). Weights accumulate with exponential decay, and the score is
    ``1 - exp(-weight)`` at the peak of that sum. Use ``abuse_lexicon.learn_lexicon`` to adapt the
    lexicon to labelled documents in any language.

    Null and empty texts score 0. Long texts are not truncated, and scores are not normalized by
    length. Ids may be null or duplicated. Empty input returns no rows. No shuffle is required.
    Other columns are ignored, regardless of their names.
    """
    schema = (
        "score double, clauses array<struct<number: int, kind: string, weight: double>>"
    )
    return map_texts(
        docs, partial(_score, lexicon=lexicon, grammar=build_abuse_grammar()), schema
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    grammar = build_abuse_grammar()

    def filter_batches(batches):
        for batch in split_batches(batches):
            scores, _ = _score(batch["text"], lexicon, grammar)
            yield batch.filter(scores < threshold).columns

    return map_batches(docs, filter_batches, docs.schema)
