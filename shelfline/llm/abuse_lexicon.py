"""Token classes for the abuse grammar: an English seed lexicon and abusive terms learned from labels.

A lexicon maps *entries* to classes. An entry is a lowercase word, or a stem of four to seven
letters such as ``idiot*``, which matches any longer word with that prefix.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import lengths_to_bounds, segment_ids, segment_sums
from shelfline.llm.clause_grammar import Symbol
from shelfline.llm.frames import sample_labelled_docs, map_batches
from shelfline.llm.texts import (
    ByteBatch,
    WordBatch,
    to_binary_array,
    split_batches,
    map_texts,
)

Lexicon = Mapping[str, Symbol]

_LINE_END = "¶"
# Common English words and punctuation for each token class.
_ENGLISH_WORDS = {
    Symbol.RUDE: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak garbage
        idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic pig scum
        scumbag stupid trash ugly useless vermin vile worthless""",
    Symbol.INTENT: "going gonna i'll should wanna want we'll will",
    Symbol.HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.PERSON: """
        he he's her him she she's them they they're u ur you you're your yourself yourselves""",
    Symbol.NEGATOR: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never nobody nor not
        shouldn't wasn't weren't won't wouldn't""",
    Symbol.REPORTING: """
        alleged called claimed claims quoted reported said says shouted testified told wrote""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : ( ) but",
    Symbol.STOP: ". ! ? ; …",
    Symbol.LINE_END: _LINE_END,
}
ENGLISH_LEXICON = {
    word: symbol for symbol, words in _ENGLISH_WORDS.items() for word in words.split()
}

_STEM_LENGTHS = (4, 5, 6, 7)
# Class of a learned entry, keyed by the number of occurrences needed to flag a text as toxic.
_SYMBOL_BY_MIN_COUNT = {1: Symbol.ABUSIVE, 2: Symbol.CHARGED}
# Minimum number of toxic texts an entry must be the first (pass 1) or second (pass 2) to cover.
_MIN_COVERAGE = (3, 20)
_COUNT_BATCH_BYTES = 4 << 20


def tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words (keeping inner apostrophes), punctuation and newline tokens."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    texts = pc.replace_substring(texts, "\n", _LINE_END)
    return WordBatch(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s']|\B'|'\B", r" \0 ")
    )


def _candidate_entries(words: pa.Array) -> Iterator[pa.Array]:
    """Yield stems by increasing length (null where a word is too short), then the full words."""
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
    yield words


def classify(tokens: WordBatch, lexicon: Lexicon) -> np.ndarray:
    """Return each token's class, taking the highest among its matching lexicon entries."""
    lexicon_keys = pa.array(list(lexicon), pa.string())
    classes = pa.array(lexicon.values(), pa.int8())
    matches = [
        classes.take(pc.index_in(entries, lexicon_keys))
        for entries in _candidate_entries(tokens.vocabulary)
    ]
    return (
        pc.max_element_wise(*matches).fill_null(Symbol.OTHER).to_numpy()[tokens.codes]
    )


def _count_entries(batches):
    """Yield per-batch toxic and clean document counts for each entry and minimum occurrence count."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        tokens = tokenize(batch["text"])
        labels = batch["label"].to_numpy()
        token_rows = segment_ids(np.diff(tokens.bounds))
        for entries in _candidate_entries(tokens.vocabulary):
            encoded = entries.dictionary_encode(null_encoding="encode")
            keys = (
                encoded.indices.to_numpy()[tokens.codes].astype(np.int64) * len(batch)
                + token_rows
            )
            keys, term_counts = np.unique(keys, return_counts=True)
            for min_count in _SYMBOL_BY_MIN_COUNT:
                entry_ids, matched_rows = np.divmod(
                    keys[term_counts >= min_count], len(batch)
                )
                unique_ids, doc_counts = np.unique(entry_ids, return_counts=True)
                toxic_counts = segment_sums(
                    labels[matched_rows], lengths_to_bounds(doc_counts)
                )
                yield encoded.dictionary.take(unique_ids), [min_count] * len(
                    unique_ids
                ), toxic_counts, doc_counts - toxic_counts


def _occurrence_matrix(docs: DataFrame, candidates: pa.Table) -> np.ndarray:
    """Return a candidate-by-document mask of where each candidate meets its minimum count."""
    entries = candidates["entry"].combine_chunks()
    first_indices = pc.index_in(entries, entries).to_numpy()
    min_counts = candidates["times"].to_numpy()

    def build_bitmasks(texts):
        tokens = tokenize(texts)
        term_counts = np.zeros((len(texts), len(entries) + 1), np.int32)
        token_rows = segment_ids(np.diff(tokens.bounds))
        for vocab_entries in _candidate_entries(tokens.vocabulary):
            entry_indices = (
                pc.index_in(vocab_entries, entries).fill_null(len(entries)).to_numpy()
            )
            np.add.at(term_counts, (token_rows, entry_indices[tokens.codes]), 1)
        packed = np.packbits(term_counts[:, first_indices] >= min_counts, axis=1)
        return [
            to_binary_array(packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1])
        ]

    bitmasks = (
        map_texts(docs, build_bitmasks, "marks binary", keep=())
        .toArrow()["marks"]
        .combine_chunks()
    )
    packed = ByteBatch(bitmasks).codes.reshape(len(bitmasks), -1)
    return np.unpackbits(packed, axis=1, count=len(entries)).view(bool).T


def _select_covering_entries(
    occurrences: np.ndarray, candidates: pa.Table, seed_indices: list[int]
) -> list[int]:
    """Select entries by greedy set cover of the toxic texts, starting from ``seed_indices``.

    A harmless word that happens to occur only in toxic texts adds no coverage beyond the actual
    insults in those texts, so it is excluded. Other stems of a selected word are also excluded.
    Ties go to the earlier entry.
    """
    stems = np.strings.rstrip(candidates["entry"].to_pylist(), "*")

    def prefix_match_mask(index: int) -> np.ndarray:
        stem = stems[index]
        return np.strings.startswith(stems, stem) | np.strings.startswith(stem, stems)

    selected = list(seed_indices)
    coverage = occurrences[seed_indices].sum(axis=0)
    for target_coverage, min_gain in enumerate(_MIN_COVERAGE, 1):
        gains = (
            occurrences[:, coverage < target_coverage].sum(axis=1)
            - candidates["clean"].to_numpy()
        )
        for index in selected:
            gains[prefix_match_mask(index)] = 0
        while gains[best := int(gains.argmax())] >= min_gain:
            selected.append(best)
            coverage += occurrences[best]
            gains -= occurrences[
                :, occurrences[best] & (coverage == target_coverage)
            ].sum(axis=1)
            gains[prefix_match_mask(best)] = 0
    return selected


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
    max_rows: int = 20_000,
    max_candidates: int = 4096,
    min_precision: float = 0.9,
) -> Lexicon:
    """Extend ``seed_lexicon`` with words and stems, in any language, that predict toxicity.

    Trains on at most ``max_rows`` labels (``doc_id``, ``toxic``). Candidates are the
    ``max_candidates`` most frequent entries with a precision of at least ``min_precision``.
    Null labels are ignored. If there are no labels, ``seed_lexicon`` is returned unchanged.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows)
    grammar_words = [
        entry for entry, symbol in seed_lexicon.items() if symbol != Symbol.RUDE
    ]
    toxic = F.col("toxic")
    clean = F.col("clean")
    entry = F.col("entry")
    candidates = (
        map_batches(
            sample, _count_entries, "entry string, times int, toxic long, clean long"
        )
        .filter(entry.rlike(r"\p{L}") & ~entry.isin(grammar_words))
        .groupBy("entry", "times")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic >= min_precision * (toxic + clean))
        .filter((toxic >= min(_MIN_COVERAGE)) | entry.isin(list(seed_lexicon)))
        # Among entries that cover the same texts, prefer the most specific one.
        .orderBy(
            toxic.desc(),
            clean,
            "times",
            entry.endswith("*"),
            F.length(entry).desc(),
            entry,
        )
        .limit(max_candidates)
        .toArrow()
    )
    entries = candidates["entry"].to_pylist()
    min_counts = candidates["times"].to_pylist()
    if not entries:
        return seed_lexicon
    seed_indices = [
        index
        for index, word in enumerate(entries)
        if word in seed_lexicon and min_counts[index] == 1
    ]
    occurrences = _occurrence_matrix(sample.filter("label = 1"), candidates)
    lexicon = dict(seed_lexicon)
    for index in _select_covering_entries(occurrences, candidates, seed_indices):
        current_symbol = lexicon.get(entries[index], Symbol.OTHER)
        lexicon[entries[index]] = max(
            current_symbol, _SYMBOL_BY_MIN_COUNT[min_counts[index]]
        )
    return lexicon
