"""Byte-level DFAs, compiled from regular expressions into transition tables.

Patterns are ASCII and may use literals, character classes, groups, ``|``, quantifiers and
``(?i:...)``. They are parsed with Python's built-in regex parser.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from re import IGNORECASE, _parser

import numpy as np

# Delimiter for concatenated texts. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
_ANY_BYTE = frozenset(range(SEPARATOR))
_LANE_BYTES = 256


def _matched_bytes(opcode, value, ignore_case: bool) -> frozenset[int]:
    """Return the bytes matched by a parsed literal, range or character class."""
    match opcode.name:
        case "LITERAL" | "RANGE":
            low, high = value if opcode.name == "RANGE" else (value, value)
            byte_range = bytes(range(low, high + 1))
            return frozenset(byte_range + byte_range.swapcase() * ignore_case)
        case "NOT_LITERAL":
            return _ANY_BYTE - _matched_bytes(_parser.LITERAL, value, ignore_case)
        case "IN" if value[0][0].name == "NEGATE":
            return _ANY_BYTE - _matched_bytes(opcode, value[1:], ignore_case)
        case "IN":
            return frozenset().union(
                *(_matched_bytes(*item, ignore_case) for item in value)
            )
    raise ValueError(f"Patterns cannot use {opcode.name}")


class _NFA:
    """An NFA whose nodes have either one transition on a set of bytes or epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reads: list[frozenset[int] | None] = []
        self.targets: list[list[int]] = []

    def node(
        self, targets: Sequence[int] = (), reads: frozenset[int] | None = None
    ) -> int:
        self.reads.append(reads)
        self.targets.append(list(targets))
        return len(self.reads) - 1

    def add(self, parsed, target: int, ignore_case: bool = False) -> int:
        """Add nodes that match a parsed pattern and lead to ``target``; return the entry node."""
        for opcode, value in parsed if self.backwards else reversed(list(parsed)):
            match opcode.name, value:
                case "SUBPATTERN", (_, flags, 0, subpattern):
                    target = self.add(
                        subpattern, target, ignore_case or bool(flags & IGNORECASE)
                    )
                case "BRANCH", (_, branches):
                    target = self.node(
                        [self.add(branch, target, ignore_case) for branch in branches]
                    )
                case "MAX_REPEAT", (min_repeats, max_repeats, subpattern):
                    exit_node = target
                    if max_repeats == _parser.MAXREPEAT:
                        target = self.node([exit_node])
                        self.targets[target].append(
                            self.add(subpattern, target, ignore_case)
                        )
                    else:
                        for _ in range(max_repeats - min_repeats):
                            target = self.node(
                                [exit_node, self.add(subpattern, target, ignore_case)]
                            )
                    for _ in range(min_repeats):
                        target = self.add(subpattern, target, ignore_case)
                case _:
                    target = self.node(
                        [target], _matched_bytes(opcode, value, ignore_case) & _ANY_BYTE
                    )
        return target

    def closure(self, nodes: Sequence[int]) -> frozenset[int]:
        """Return the epsilon closure of the given nodes."""
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                if self.reads[node] is None:
                    stack += self.targets[node]
        return frozenset(visited)


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``moves[state, byte]`` is the next state; ``accepts[state]`` has a bit per pattern."""

    moves: np.ndarray
    accepts: np.ndarray
    start: int

    def minimised(self) -> "Automaton":
        """Return the minimal DFA, merging equivalent states by partition refinement."""
        unique_transitions = np.unique(self.moves, axis=1)
        blocks, n_blocks = self.accepts, 0
        while True:
            signatures = np.column_stack([blocks, blocks[unique_transitions]])
            _, representatives, blocks = np.unique(
                signatures, axis=0, return_index=True, return_inverse=True
            )
            if len(representatives) == n_blocks:
                transitions = blocks[self.moves[representatives]].astype(
                    np.int32, order="C"
                )
                return Automaton(
                    transitions, self.accepts[representatives], int(blocks[self.start])
                )
            n_blocks = len(representatives)

    def longest_match(self, data: memoryview) -> int:
        """Return the length of the longest accepted prefix of ``data``, or 0 if there is none."""
        state = self.start
        match_length = 0
        dead_state = self.moves.item(self.start, SEPARATOR)
        for length, byte in enumerate(data, 1):
            state = self.moves.item(state, byte)
            if state == dead_state:
                break
            if self.accepts.item(state):
                match_length = length
        return match_length

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes that run speculatively from the start state, in lockstep.
        A sequential pass then corrects each lane's leading states until they converge.
        """
        padded = data + bytes([SEPARATOR]) * (-len(data) % _LANE_BYTES)
        lanes = (
            np.frombuffer(padded, np.uint8)
            .reshape(-1, _LANE_BYTES)
            .T.astype(np.int32, "C")
        )
        transitions = self.moves.ravel()
        lane_states = self.start
        for step in lanes:
            lane_states = step[:] = transitions.take(step + (lane_states << 8))
        states = lanes.T.ravel()
        for lane_start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            state = states.item(lane_start - 1)
            for offset in range(lane_start, lane_start + _LANE_BYTES):
                state = self.moves.item(state, padded[offset])
                if state == states.item(offset):
                    break
                states[offset] = state
        return states[: len(data)]


def compile_patterns(
    patterns: Sequence[str], search: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into one minimal DFA using subset construction.

    The DFA accepts when a pattern fully matches the input consumed so far. With ``backwards``, it
    expects the input in reverse. With ``search``, a match may start anywhere and is no longer
    tracked once accepted, which avoids a state for every combination of partial matches.
    """
    if not 1 <= len(patterns) <= 63:
        raise ValueError("One automaton takes from 1 to 63 patterns")
    nfa, finals, entries, final_by_node = _NFA(backwards), [], [], []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode("ascii"))
        finals.append(nfa.node())
        entries.append(
            nfa.add(parsed, finals[-1], bool(parsed.state.flags & IGNORECASE))
        )
        final_by_node += [finals[-1]] * (len(nfa.reads) - len(final_by_node))

    signatures = np.array(
        [[byte in (reads or ()) for reads in nfa.reads] for byte in range(256)]
    )
    _, representatives, byte_classes = np.unique(
        signatures, axis=0, return_index=True, return_inverse=True
    )
    start = nfa.closure(entries)
    closures = [nfa.closure(targets) for targets in nfa.targets]
    if search:
        closures = [
            frozenset([final]) if final in nodes else nodes
            for final, nodes in zip(final_by_node, closures)
        ]

    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        byte_nodes = [node for node in subset if nfa.reads[node]]
        transitions.append([])
        for byte in representatives.tolist():
            reachable = (
                closures[node] for node in byte_nodes if byte in nfa.reads[node]
            )
            target = (start if search else frozenset()).union(*reachable)
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
    accepts = [
        sum((final in subset) << i for i, final in enumerate(finals))
        for subset in subsets
    ]
    return Automaton(
        np.array(transitions)[:, byte_classes], np.array(accepts), 0
    ).minimised()
