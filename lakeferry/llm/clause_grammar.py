"""A weighted finite-state grammar for detecting abusive clauses, composed of five small transducers.

The input is a clause represented as a sequence of word classes. Each transducer rewrites the sequence
for the next one and may attach a weight to an arc. A weight is a product of named factors, so the
grammar is independent of their fitted values. The first two transducers tag abuse; the other three
weight it by context.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import cache, reduce
from itertools import pairwise, starmap
from typing import NamedTuple


class Symbol(IntEnum):
    OTHER = 0
    INSULT = auto()
    INSULT_OR_THING = auto()
    VIOLENCE = auto()
    VIOLENCE_OR_CHORE = auto()
    VIOLENCE_AFTER_OBJECT = auto()
    DEATH = auto()
    INTENT = auto()
    OWN_INTENT = auto()
    WISH = auto()
    URGING = auto()
    TARGET = auto()
    PEOPLE_OR_THINGS = auto()
    ADDRESS = auto()
    OBJECT = auto()
    DEFINITE = auto()
    INDEFINITE = auto()
    THING = auto()
    NEGATION = auto()
    OPINION = auto()
    WRITER = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    CONTRAST = auto()
    # Emitted by the grammar; never present in the input.
    RECIPIENT = auto()
    SPARED = auto()
    ABUSE = auto()
    THREAT = auto()


# Window sizes: the number of subsequent words for which each cue stays active.
INTENT_REACH = 5
VIOLENCE_REACH = 2
OBJECT_REACH = 3
TARGET_REACH = 5
NEGATION_REACH = 4
REPORT_REACH = 12
SUBJECT_REACH, WISH_REACH = 6, 4

_BREAK_SYMBOLS = (Symbol.PAUSE, Symbol.CONTRAST)
_DEFINITE_VICTIM_SYMBOLS = (Symbol.TARGET, Symbol.ADDRESS, Symbol.OBJECT)
_VICTIM_SYMBOLS = (*_DEFINITE_VICTIM_SYMBOLS, Symbol.PEOPLE_OR_THINGS, Symbol.RECIPIENT)
_PERSON_SYMBOLS = (*_VICTIM_SYMBOLS, Symbol.SPARED)

Weight = tuple[str, ...]
Arc = tuple[Hashable, Symbol, Weight]


class Transducer(NamedTuple):
    """A deterministic transducer in which every state is final. ``arc`` returns (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and multiplies their weights."""

    def arc(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight + second_weight

    return Transducer((first.start, second.start), arc)


def _update_cue_window(left: int, symbol: Symbol, cue: Symbol, window_size: int) -> int:
    return window_size if symbol == cue else max(left - 1, 0)


def _insult_arc(previous: Symbol, symbol: Symbol) -> Arc:
    """Tag insults as abuse, weighted up when consecutive ("stupid idiot") and down when literal ("the trash")."""
    if symbol in (Symbol.INSULT, Symbol.INSULT_OR_THING):
        is_literal = (previous, symbol) == (Symbol.DEFINITE, Symbol.INSULT_OR_THING)
        return (
            Symbol.ABUSE,
            Symbol.ABUSE,
            ("piled",) * (previous == Symbol.ABUSE) + ("literal",) * is_literal,
        )
    return (
        previous if previous == Symbol.ABUSE and symbol in _BREAK_SYMBOLS else symbol,
        symbol,
        (),
    )


class _ThreatState(NamedTuple):
    """Words remaining in each threat cue's window. A clause-initial verb is an imperative with an implied subject."""

    subject: int = 1
    intent: int = 0
    violence: int = 0
    chore: int = 0
    victim: int = 0
    wish: int = 0
    addressee: int = 0


def _threat_arc(scene: _ThreatState, symbol: Symbol) -> Arc:
    """Tag threats: violence whose subject and object are both people, or a wish for the reader's death.

    "I will kill you" is a threat; "kill the process" and "the pan will burn you" are not. Verbs with an
    everyday sense require a definite victim, which excludes "beat them well" and "shoot you an email".
    In some languages the object precedes the verb and the subject may be omitted: "te voy a matar".
    """
    if (
        (scene.violence and symbol in _VICTIM_SYMBOLS)
        or (scene.chore and symbol in _DEFINITE_VICTIM_SYMBOLS)
        or (scene.victim and symbol == Symbol.VIOLENCE_AFTER_OBJECT)
        or (scene.wish and scene.addressee and symbol == Symbol.DEATH)
    ):
        return (
            _ThreatState(SUBJECT_REACH),
            Symbol.THREAT,
            ("intended",) * bool(scene.intent or scene.wish),
        )
    intent = _update_cue_window(
        scene.intent,
        Symbol.INTENT if symbol == Symbol.OWN_INTENT else symbol,
        Symbol.INTENT,
        INTENT_REACH,
    )
    if symbol in (*_BREAK_SYMBOLS, Symbol.QUOTE):
        return _ThreatState(max(scene.subject, 1), intent), symbol, ()
    verb = symbol if scene.subject else Symbol.OTHER
    next_state = _ThreatState(
        _update_subject_window(scene.subject, symbol),
        intent,
        _update_cue_window(scene.violence, verb, Symbol.VIOLENCE, VIOLENCE_REACH),
        _update_cue_window(scene.chore, verb, Symbol.VIOLENCE_OR_CHORE, 1),
        _update_cue_window(scene.victim, symbol, Symbol.OBJECT, OBJECT_REACH),
        _update_cue_window(scene.wish, symbol, Symbol.WISH, WISH_REACH),
        _update_cue_window(scene.addressee, symbol, Symbol.ADDRESS, WISH_REACH),
    )
    return next_state, symbol, ()


def _update_subject_window(left: int, symbol: Symbol) -> int:
    """Treat a person as the subject of subsequent verbs until the window expires or a thing is mentioned."""
    if symbol in (Symbol.WRITER, Symbol.OWN_INTENT, *_PERSON_SYMBOLS):
        return SUBJECT_REACH
    if symbol in (Symbol.DEFINITE, Symbol.INDEFINITE, Symbol.THING):
        return 0
    return left if symbol in (Symbol.URGING, Symbol.INTENT) else max(left - 1, 0)


def _target_arc(left: int, symbol: Symbol) -> Arc:
    """Mark an insult as targeted when it closely follows a reference to a person: "you are such a clown"."""
    weight = ("aimed",) * (symbol == Symbol.ABUSE and left > 0)
    return (
        TARGET_REACH if symbol in _PERSON_SYMBOLS else max(left - 1, 0),
        symbol,
        weight,
    )


def _negation_arc(state: tuple[int, bool, bool], symbol: Symbol) -> Arc:
    """A negation reaches up to a comma or to name-calling: "you are not stupid", but "I don't care you idiot".

    A verb of opinion hands it on to what is thought: "I don't think that you are an idiot".
    """
    remaining, after_opinion, is_vocative = state
    remaining = (
        0
        if symbol in _BREAK_SYMBOLS or (symbol == Symbol.ABUSE and is_vocative)
        else remaining
    )
    weight = ("negated",) * (symbol in (Symbol.ABUSE, Symbol.THREAT) and remaining > 0)
    # French places a second negation particle after the verb: "je ne pense pas que".
    if remaining and (
        symbol == Symbol.OPINION or (symbol == Symbol.NEGATION and after_opinion)
    ):
        return (NEGATION_REACH + 1, True, False), symbol, weight
    is_vocative = symbol == Symbol.ADDRESS and not after_opinion
    return (
        (
            _update_cue_window(remaining, symbol, Symbol.NEGATION, NEGATION_REACH),
            False,
            is_vocative,
        ),
        symbol,
        weight,
    )


def _reported_speech_arc(state: tuple[int, bool, bool], symbol: Symbol) -> Arc:
    """Mark abuse and threats as reported when quoted, or shortly after a third party's "said" and before a "but"."""
    remaining, in_quotes, after_writer = state
    weight = ("reported",) * (
        symbol in (Symbol.ABUSE, Symbol.THREAT) and (remaining > 0 or in_quotes)
    )
    if symbol == Symbol.QUOTE:
        return (0, not in_quotes, False), symbol, ()
    is_own_speech = symbol == Symbol.CONTRAST or (
        symbol == Symbol.REPORT and after_writer
    )
    remaining = (
        0
        if is_own_speech
        else _update_cue_window(remaining, symbol, Symbol.REPORT, REPORT_REACH)
    )
    return (remaining, in_quotes, symbol == Symbol.WRITER), symbol, weight


_CASCADE = (
    Transducer(Symbol.OTHER, _insult_arc),
    Transducer(_ThreatState(), _threat_arc),
    Transducer(0, _target_arc),
    Transducer((0, False, False), _negation_arc),
    Transducer((0, False, False), _reported_speech_arc),
)
_GRAMMAR = reduce(compose, _CASCADE)
# The composition is expanded lazily: each arc is computed on first use and cached.
_cached_arc = cache(_GRAMMAR.arc)


def read_clause(symbols: Iterable[Symbol]) -> Iterator[tuple[int, Symbol, Weight]]:
    """Yield the position, output symbol and weight of each abuse or threat in a clause."""
    state = _GRAMMAR.start
    for position, symbol in enumerate(
        starmap(_apply_lookahead, pairwise([*symbols, Symbol.OTHER]))
    ):
        state, output, weight = _cached_arc(state, symbol)
        if output >= Symbol.ABUSE:
            yield position, output, weight


def _apply_lookahead(symbol: Symbol, following: Symbol) -> Symbol:
    """Use one word of lookahead to tag recipients and negated German objects: "ich töte dich nicht"."""
    if symbol in _DEFINITE_VICTIM_SYMBOLS and following == Symbol.INDEFINITE:
        return Symbol.RECIPIENT
    return (
        Symbol.SPARED
        if (symbol, following) == (Symbol.OBJECT, Symbol.NEGATION)
        else symbol
    )
