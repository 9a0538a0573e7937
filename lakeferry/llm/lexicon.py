"""Vocabulary for the clause grammar, and the tokenization and matching of a text's clauses against it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import ahocorasick

from lakeferry.llm.clause_grammar import Symbol, Weight, read_clause

# English cue words by symbol. The built-in insults are only seeds: training adds more from the corpus, in any language.
CUES = {
    Symbol.VIOLENCE: "kill murder stab strangle hurt choke torture",
    Symbol.VIOLENCE_OR_CHORE: "shoot punch beat hang burn slap drown",
    Symbol.DEATH: "die died dead rot",
    Symbol.INTENT: "will gonna going shall must wanna",
    Symbol.OWN_INTENT: "i'll we'll",
    Symbol.WISH: "hope wish should deserve",
    Symbol.URGING: "go just please now let's",
    Symbol.TARGET: "your you're yourself yourselves ur he she him her he's she's someone somebody",
    Symbol.PEOPLE_OR_THINGS: "they them they're",
    Symbol.ADDRESS: "you u",
    Symbol.DEFINITE: "the my our",
    Symbol.INDEFINITE: "a an some another",
    Symbol.THING: "it this that which",
    Symbol.NEGATION: "not no never nobody neither nor hardly isn't aren't wasn't weren't don't doesn't won't wouldn't",
    Symbol.OPINION: "think thinks thought find finds found consider considers believe believes",
    Symbol.WRITER: "i we i've we've i'm we're",
    Symbol.REPORT: "said says wrote writes told called calling shouted yelled claimed quoted according threatened",
    Symbol.PAUSE: ", :",
    Symbol.CONTRAST: "but yet however",
}
# German, French and Spanish cues, excluding any that are also common English words.
FOREIGN_CUES = {
    Symbol.VIOLENCE: "töte erschieße ersteche erwürge verprügle",
    Symbol.VIOLENCE_AFTER_OBJECT: "töten umbringen erschießen erstechen erwürgen verprügeln "
    "tuer tuerai étrangler étranglerai égorger poignarder tabasser "
    "matar mataré estrangular estrangularé degollar apuñalar apuñalaré",
    Symbol.INTENT: "werde werden vais allons voy vamos",
    Symbol.TARGET: "dir dein deine tu toi tú eres usted ustedes",
    Symbol.ADDRESS: "du",
    Symbol.OBJECT: "dich euch te vous",
    Symbol.NEGATION: "nicht kein keine keinen nie niemals ne pas jamais aucun nunca jamás ningún ninguna",
    Symbol.OPINION: "pense crois trouve creo pienso",
    Symbol.WRITER: "ich wir je j'ai nous yo",
    Symbol.REPORT: "sagte schrieb nannte rief dit écrit traité dijo escribió llamó",
    Symbol.CONTRAST: "aber sondern mais pero sino",
}
# Each phrase is treated as a single token.
PROFANE_PHRASES = ["fuck you", "fuck off", "fuck yourself", "screw you", "piece of shit", "go to hell", "go die"]
PLAIN_INSULTS = [
    *"idiot idiots moron morons imbecile cretin scum scumbag bastard asshole dumbass jackass bitch".split(),
    *"cunt dickhead motherfucker shithead slut twat wanker whore".split(),
    *PROFANE_PHRASES,
]
# These also have harmless uses, so they only count with a target or alongside other insults.
MILD_INSULTS = "stupid dumb loser losers fool jerk clown trash garbage pathetic worthless disgusting ugly freak".split()
# Insults that are also ordinary nouns for an object or occupation.
AMBIGUOUS_NOUNS = ("trash", "garbage", "scum", "clown")

# The shared lexicon entry used to score all threats.
THREAT = "<threat>"
STEM_WILDCARD = "*"
STEM_LENGTHS = (6, 5, 4)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(rf"(?:{'|'.join(PROFANE_PHRASES)})\b|{WORD.pattern}|[,:]")
_QUOTE = '"'
# A quotation must close on the same line. An unpaired quote mark, as in 5", does not open one.
_QUOTATION = re.compile(r'(?<!\w)"(?!\s)[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»')
_CLAUSE = re.compile(r"[^.!?;\n。！？]+")
_WORD_TO_SYMBOL = {word: symbol for cues in (CUES, FOREIGN_CUES) for symbol, words in cues.items() for word in words.split()}
_WORD_TO_SYMBOL[_QUOTE] = Symbol.QUOTE
# Every threat contains a word with one of these symbols.
_THREAT_SYMBOLS = (Symbol.VIOLENCE, Symbol.VIOLENCE_OR_CHORE, Symbol.VIOLENCE_AFTER_OBJECT, Symbol.WISH)
# A French or Spanish verb may have its object pronoun attached as a clitic: "t'étrangler", "matarte".
_CLITIC_VERB_FORMS = {
    spelling: ("te", verb)
    for verb in FOREIGN_CUES[Symbol.VIOLENCE_AFTER_OBJECT].split()
    for spelling in (f"t'{verb}", f"{verb}te")
}
# Digits and symbols substituted for letters within a word, as in "m0r0n".
_LEETSPEAK_TABLE = str.maketrans("01345@$", "oieasas")
_LEETSPEAK = re.compile(r"[01345@$](?<=[a-z].)[01345@$]?(?=[a-z])")


class Clause(NamedTuple):
    """A clause's offsets in code points, and the lexicon entry and context factors of each match in it."""

    start: int
    end: int
    matches: list[tuple[str, Weight]]


def folded(text: str) -> str:
    """Lowercase the text and normalize apostrophes and leetspeak, preserving character offsets."""
    normalized = text.replace("İ", "i").lower().replace("’", "'")
    return _LEETSPEAK.sub(lambda match: match[0].translate(_LEETSPEAK_TABLE), normalized)


def get_candidate_entries(word: str) -> list[str]:
    """Return the entries that would match a word, most specific first: the word itself, then its stems."""
    word = word.removesuffix("'s")
    return [word, *(word[:length] + STEM_WILDCARD for length in STEM_LENGTHS if len(word) >= length)]


def _tokenize_clause(clause: re.Match[str], quote_offsets: list[int]) -> list[str]:
    """Split a clause into words, punctuation and paired quote marks. Prepend a quote if it starts inside a quotation."""
    text, (start, end) = clause.string, clause.span()
    first_quote = bisect_left(quote_offsets, start)
    tokens = [_QUOTE] * (first_quote % 2)
    for offset in quote_offsets[first_quote : bisect_left(quote_offsets, end)]:
        tokens += *_TOKEN.findall(text, start, offset), _QUOTE
        start = offset
    return tokens + _TOKEN.findall(text, start, end)


def _get_symbol(word: str, entry: str | None) -> Symbol:
    if entry is None:
        return _WORD_TO_SYMBOL.get(word, Symbol.OTHER)
    return Symbol.INSULT_OR_THING if word in AMBIGUOUS_NOUNS else Symbol.INSULT


class Lexicon:
    """Matches text against the built-in cues and the given insults, each a word or a stem ending in ``*``."""

    def __init__(self, insults: Iterable[str]) -> None:
        self._insults = frozenset(insults)

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses that match the grammar. Clauses with no insult or threat word are not parsed."""
        text = folded(text)
        trigger_offsets = sorted(
            end for end, length in self._triggers.iter(text) if end < length or not text[end - length].isalpha()
        )
        quote_offsets = [offset for match in _QUOTATION.finditer(text if trigger_offsets else "") for offset in (match.start(), match.end() - 1)]
        clauses, clause = _CLAUSE.finditer(text), None
        for trigger_offset in trigger_offsets:
            if clause and trigger_offset < clause.end():
                continue
            clause = next(match for match in clauses if match.end() > trigger_offset)
            if matches := self._matches(_tokenize_clause(clause, quote_offsets)):
                yield Clause(*clause.span(), matches)

    def _matches(self, words: list[str]) -> list[tuple[str, Weight]]:
        words = [part for word in words for part in _CLITIC_VERB_FORMS.get(word, (word,))]
        entries = [next(filter(self._insults.__contains__, get_candidate_entries(word)), None) for word in words]
        symbols = map(_get_symbol, words, entries)
        return [(THREAT if kind == Symbol.THREAT else entries[index], weight) for index, kind, weight in read_clause(symbols)]

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry in [*self._insults, *(word for word, symbol in _WORD_TO_SYMBOL.items() if symbol in _THREAT_SYMBOLS)]:
            automaton.add_word(keyword := entry.removesuffix(STEM_WILDCARD), len(keyword))
        automaton.make_automaton()
        return automaton
