"""Secret detection and redaction, with all rules compiled into one automaton.

A single pass over the bytes finds every offset at which a rule accepts, regardless of the number of
rules. Small per-rule automata run only at those rare offsets, scanning backwards for the start of
the match and forwards for its end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.arrays import lengths_to_bounds
from shelfline.llm.automata import SEPARATOR, compile_patterns
from shelfline.llm.frames import map_batches
from shelfline.llm.texts import as_bytes, split_batches, to_list_array, map_texts


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``context`` pattern followed by a ``secret`` pattern.

    Both patterns are greedy. The reported span includes the context if ``with_context`` is set.
    Secrets shorter than ``min_bytes`` are matched but not reported.
    """

    kind: str
    secret: str
    context: str = ""
    min_bytes: int = 1
    with_context: bool = False

    @property
    def pattern(self) -> str:
        return f"({self.context})({self.secret})"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        context="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_bytes=8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_bytes=16),
    Rule("hex", "[0-9a-f]{32,}"),
)
# The published token prefixes of common services, and standard credential formats.
FORMAT_RULES = (
    Rule(
        "service_token",
        "(gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        min_bytes=24,
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", min_bytes=32),
    Rule("bearer", "[A-Za-z0-9+/_.=~-]+", context="Bearer ", min_bytes=24),
    Rule("url_login", r"[^\x00-\x20/:@]+:[^\x00-\x20/@]+@", context="://"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _SpanLocator:
    """Per-rule automata that resolve accepting offsets into match spans."""

    def __init__(self, rule: Rule):
        self.backwards = compile_patterns([rule.pattern], backwards=True)
        self.context = compile_patterns([rule.context])
        self.secret = compile_patterns([rule.secret])
        self.min_bytes = rule.min_bytes
        self.with_context = rule.with_context

    def spans(
        self, data: memoryview, accept_offsets: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of secrets from non-overlapping matches, left to right."""
        end = 0
        for pos in accept_offsets:
            if pos > end and (
                match_len := self.backwards.longest_match(data[end:pos][::-1])
            ):
                start = (
                    pos
                    - match_len
                    + self.context.longest_match(data[pos - match_len :])
                )
                end = start + self.secret.longest_match(data[start:])
                if end - start >= self.min_bytes:
                    yield (pos - match_len if self.with_context else start), end


class Scanner:
    """A compiled rule set, small enough to serialise in task closures."""

    def __init__(self, rules: Sequence[Rule] = DEFAULT_RULES):
        self.kinds = pa.array([rule.kind for rule in rules])
        self.combined = compile_patterns([rule.pattern for rule in rules], search=True)
        self.locators = [_SpanLocator(rule) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's (``kind``, ``start``, ``end``) spans, sorted by start and then rule.

        Offsets are in code points.
        """
        encoded = as_bytes(texts)
        data = bytes([SEPARATOR]).join(encoded)
        states = self.combined.states_after(data)
        hits = np.flatnonzero((self.combined.accepts > 0).take(states))
        accept_masks = self.combined.accepts[states[hits]]
        matches = []
        for rule_id, locator in enumerate(self.locators):
            accept_offsets = (hits[accept_masks >> rule_id & 1 == 1] + 1).tolist()
            matches += (
                (s, rule_id, e)
                for s, e in locator.spans(memoryview(data), accept_offsets)
            )
        starts, rule_ids, ends = np.array(sorted(matches), np.int64).reshape(-1, 3).T

        text_offsets = lengths_to_bounds(np.array([len(text) + 1 for text in encoded]))
        bounds = np.searchsorted(starts, text_offsets)
        byte_offsets = np.array(
            [np.repeat(text_offsets[:-1], np.diff(bounds)), starts, ends]
        )
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        fields = [self.kinds.take(rule_ids), starts - text_starts, ends - text_starts]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]), bounds
        )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` spans (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. Spans are sorted by start and then by rule. Spans from the same rule
    never overlap, but spans from different rules may. Null or empty texts get an empty list, and
    long texts are not truncated. Rows are scanned independently, so ids may be null or duplicated.
    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    scanner = Scanner(rules)
    output_ddl = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, lambda texts: [scanner.scan(texts)], output_ddl)


def _redact_text(text: str, spans: list[dict], placeholder: str) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span["start"] >= last_end:
            parts += text[last_end : span["start"]], placeholder
        last_end = max(last_end, span["end"])
    return "".join(parts) + text[last_end:]


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping spans become one placeholder. Null texts and texts without secrets are unchanged.
    """
    scanner = Scanner(rules)

    def redact_batches(batches):
        for batch in split_batches(batches):
            rows = zip(
                batch["text"].to_pylist(), scanner.scan(batch["text"]).to_pylist()
            )
            redacted = [
                _redact_text(text, spans, placeholder) if spans else text
                for text, spans in rows
            ]
            yield [
                redacted if name == "text" else batch[name]
                for name in batch.schema.names
            ]

    return map_batches(docs, redact_batches, docs.schema)
