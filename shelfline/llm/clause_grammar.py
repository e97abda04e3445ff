"""A grammar for abusive clauses, composed from five weighted finite-state transducers.

Each transition reads a symbol, emits one and applies a multiplicative weight. The first two
transducers detect a *cue*: a threat, or an insult, which scores higher after other insults in the
same clause. The next two downweight cues in negated or reported speech, and the last upweights
clauses that target a person. A clause's score is its highest cue weight times its final arc weight.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    """The grammar's input word classes and output cues."""

    OTHER = 0
    RUDE = auto()
    CHARGED = auto()
    ABUSIVE = auto()
    INTENT = auto()
    HARM = auto()
    PERSON = auto()
    NEGATOR = auto()
    REPORTING = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    LINE_END = auto()
    INSULT = auto()
    THREAT = auto()


_CUES = (Symbol.INSULT, Symbol.THREAT)
_CLAUSE_ENDS = (Symbol.STOP, Symbol.LINE_END)
# A text can only produce a cue if it contains one of these word classes.
TRIGGERS = (Symbol.RUDE, Symbol.CHARGED, Symbol.ABUSIVE, Symbol.HARM)

# The toxicity threshold is a total of ln 2 = 0.69, reached by three rude cues, two charged cues, an
# abusive cue or any cue with a target. A single negated or reported clause always stays below it.
_INSULT_WEIGHTS = {Symbol.RUDE: 0.3, Symbol.CHARGED: 0.4, Symbol.ABUSIVE: 2.0}
_THREAT_WEIGHT = 0.6
_TARGET_WEIGHT = 3.0
_NEGATED_WEIGHT = 0.05
_REPORTED_WEIGHT = 0.1
# Number of words in scope after an intent marker or a negator.
_INTENT_REACH, _NEGATION_REACH = 4, 3
# Cap on the multiplier for repeated insults within a clause.
_MAX_ACCUMULATED_INSULTS = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], tuple]
    ) -> "Transducer":
        """Tabulate ``transition`` for all states reachable from ``start``, which gets id 0."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], int(output), weight))
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``second`` and multiplies weights."""

        def transition(states, symbol):
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of((0, 0), transition)


def _insult_transition(pile, symbol):
    """Upweight repeated insults in a clause ("stupid, ugly fool"), capped at the abusive weight."""
    if symbol in _INSULT_WEIGHTS:
        pile = min(pile + 1, _MAX_ACCUMULATED_INSULTS)
        weight = min(pile * _INSULT_WEIGHTS[symbol], _INSULT_WEIGHTS[Symbol.ABUSIVE])
        return pile, Symbol.INSULT, weight
    return 0 if symbol in _CLAUSE_ENDS else pile, symbol, 1.0


def _update_scope(reach: int, symbol: Symbol, trigger: Symbol, scope_size: int) -> int:
    """Return the number of words left in scope. ``trigger`` restarts it; punctuation ends it."""
    if symbol == trigger:
        return scope_size
    return 0 if symbol in (Symbol.PAUSE, *_CLAUSE_ENDS) else max(reach - 1, 0)


def _threat_transition(reach, symbol):
    """Emit a threat for a harm verb in the scope of an intent marker, as in "going to hurt"."""
    if reach and symbol == Symbol.HARM:
        return 0, Symbol.THREAT, _THREAT_WEIGHT
    return _update_scope(reach, symbol, Symbol.INTENT, _INTENT_REACH), symbol, 1.0


def _negation_transition(reach, symbol):
    if reach and symbol in _CUES:
        return reach, symbol, _NEGATED_WEIGHT
    return _update_scope(reach, symbol, Symbol.NEGATOR, _NEGATION_REACH), symbol, 1.0


def _reported_speech_transition(state, symbol):
    """Downweight cues inside single-line quotations or after a reporting verb such as "said"."""
    is_quoted, is_reported = state
    weight = _REPORTED_WEIGHT if symbol in _CUES and (is_quoted or is_reported) else 1.0
    is_quoted = symbol != Symbol.LINE_END and is_quoted != (symbol == Symbol.QUOTE)
    is_reported = symbol not in _CLAUSE_ENDS and (
        is_reported or symbol == Symbol.REPORTING
    )
    return (is_quoted, is_reported), symbol, weight


def _target_transition(is_aimed, symbol):
    if symbol in _CLAUSE_ENDS:
        return False, Symbol.STOP, _TARGET_WEIGHT if is_aimed else 1.0
    return is_aimed or symbol == Symbol.PERSON, symbol, 1.0


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, negation, reported-speech and target transducers."""
    transducers = (
        Transducer.of(0, _insult_transition),
        Transducer.of(0, _threat_transition),
        Transducer.of(0, _negation_transition),
        Transducer.of((False, False), _reported_speech_transition),
        Transducer.of(False, _target_transition),
    )
    return reduce(Transducer.compose, transducers)


def match_clauses(grammar: Transducer, symbols: Iterable[int]) -> Iterator[tuple]:
    """Yield (clause index, cue type, weight) for each clause of a text that contains a cue."""
    state = 0
    clause_index = 0
    max_weight = 0.0
    cue_type = None
    stop = int(Symbol.STOP)
    first_cue = int(min(_CUES))
    for symbol in (*symbols, Symbol.LINE_END):
        state, output, weight = grammar.arcs[state][symbol]
        if output == stop:
            if max_weight:
                yield clause_index, Symbol(cue_type).name.lower(), max_weight * weight
            clause_index, max_weight = clause_index + 1, 0.0
        elif output >= first_cue and weight > max_weight:
            max_weight, cue_type = weight, output
