"""A weighted finite-state grammar for detecting abusive clauses in English, German, French and Spanish.

Words are mapped to symbols and rewritten by a cascade of five transducers: insult, threat, target, negation and
reported speech. These are composed into one, so each clause takes a single pass. A ``MATCH`` output marks abuse, and
the arc weights from there to the next match encode how the context raises or lowers its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.ragged import Ragged
from tabwright.llm.transducers import Transducer
from tabwright.llm.words import Words


class Symbol(IntEnum):
    """The grammatical role of a word or punctuation mark. The last three are output-only symbols."""

    WORD = 0
    STOP = auto()
    PAUSE = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    URGING = auto()
    VIOLENCE = auto()
    TARGET = auto()
    EARLY_OBJECT = auto()
    REFLEXIVE = auto()
    ADDRESS = auto()
    COPULA = auto()
    NEGATION = auto()
    SPEAKER = auto()
    REPORT = auto()
    QUOTE = auto()
    UNQUOTE = auto()
    THREAT = auto()
    COMMAND = auto()
    MATCH = auto()


class Rule(IntFlag):
    """Context flags that adjust the weight of a match."""

    INTENSIFIED = auto()
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()


# Weight multiplier for each rule before training, in ``Rule`` order.
DEFAULT_RULE_FACTORS = (1.5, 3.0, 0.1, 0.25)

# Window sizes in words: the scope of an intent, target or negation, and the maximum distance to a following victim.
CONTEXT_WINDOW = 4
VICTIM_WINDOW = 2

# Symbols that refer to a person: a pronoun, a preverbal object as in "je vais te ...", a reflexive, and a
# second-person form of "to be", such as "eres".
PERSON_SYMBOLS = (Symbol.TARGET, Symbol.EARLY_OBJECT, Symbol.REFLEXIVE, Symbol.ADDRESS)

# The grammar's closed word classes, grouped by language, and the normalized punctuation tokens.
WORD_CLASSES = {
    Symbol.STOP: ".",
    Symbol.PAUSE: ", but aber sondern mais pero sino",
    Symbol.QUOTE: "<",
    Symbol.UNQUOTE: ">",
    Symbol.INTENSIFIER: """
        absolute bloody complete damn fucking really such total utter very
        absoluter totaler verdammte verdammter  espèce sale vraiment  maldita maldito muy""",
    Symbol.INTENT: """
        going gonna ll shall should want will wo
        sollte werde werden  allons vais veux  quiero vamos voy""",
    Symbol.URGING: "go just please",
    Symbol.VIOLENCE: """
        beat burn hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln  égorger frapper tuer  golpear matar""",
    Symbol.TARGET: """
        he her him she them they you your
        dir ihr  toi tu  ti tú usted""",
    Symbol.EARLY_OBJECT: "dich euch  te vous",
    Symbol.REFLEXIVE: "yourself yourselves",
    Symbol.ADDRESS: "bist seid  êtes  eres sois",
    Symbol.COPULA: "are  es",
    Symbol.NEGATION: """
        never no nobody nor not
        kein keine nicht nie niemals  jamais pas  jamás nunca""",
    Symbol.SPEAKER: "i we  ich wir",
    Symbol.REPORT: """
        called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb  déclaré dit écrit traité  dijo escribió llamó""",
}

# Normalizes punctuation to four standalone tokens: stop ".", pause ",", opening quote "<" and closing quote ">".
PUNCTUATION_REWRITES = (
    (r"n['’]t\b", " not"),
    (r"[^\pL\pM\pN.!?;…,:\"“”„«»]+", " "),
    (r"^ ?[\"“„«]+", "< "),
    (r"[\"“”„«»]+", " > "),
    (r"[.!?;…]+", " . "),
    (r"[,:]+", " , "),
)


@dataclass(frozen=True)
class Matches:
    """Abuse matches in a batch of texts: the candidate clauses, plus arrays with one entry per match."""

    clauses: Ragged
    clause_texts: np.ndarray
    clause: np.ndarray
    word: np.ndarray
    is_threat: np.ndarray
    rules: np.ndarray


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and punctuation tokens. A newline is treated as a full stop."""
    return Words.split(pc.replace_substring(texts, "\n", " . ")).lowered_and_split(
        PUNCTUATION_REWRITES
    )


def classify_words(vocabulary: pa.Array) -> np.ndarray:
    """Map each vocabulary word to the symbol of its closed class, defaulting to ``WORD``."""
    word_to_symbol = {
        word: symbol
        for symbol, class_words in WORD_CLASSES.items()
        for word in class_words.split()
    }
    indices = (
        pc.index_in(vocabulary, pa.array(list(word_to_symbol)))
        .fill_null(len(word_to_symbol))
        .to_numpy()
    )
    return np.array([*word_to_symbol.values(), Symbol.WORD], np.int8)[indices]


def find_matches(words: Words, is_insult: np.ndarray) -> Matches:
    """Run the grammar on tokenized texts, given a mask of the vocabulary words that are insults.

    Only clauses containing an insult or a violent verb can match, so only those are scanned and returned.
    """
    symbols = classify_words(words.vocabulary)
    symbols[is_insult & (symbols == Symbol.WORD)] = Symbol.INSULT
    inputs = symbols[words.codes.values]
    clauses = Ragged(
        words.codes.values,
        np.union1d(words.codes.offsets, np.flatnonzero(inputs == Symbol.STOP) + 1),
    )
    triggers = np.flatnonzero((inputs == Symbol.INSULT) | (inputs == Symbol.VIOLENCE))
    candidates = np.unique(np.searchsorted(clauses.offsets, triggers, "right") - 1)
    text_indices = (
        np.searchsorted(words.codes.offsets, clauses.starts[candidates], "right") - 1
    )
    is_quoted = _is_within_quotes(
        words.codes.with_values(inputs), clauses.starts[candidates], text_indices
    )
    clauses = clauses.take(candidates)
    initial_states = np.where(is_quoted, grammar().targets[0, Symbol.QUOTE], 0)
    outputs, rules = grammar().run(
        clauses.with_values(symbols[clauses.values]), initial_states
    )
    match_positions = np.flatnonzero(outputs == Symbol.MATCH)
    word_codes = clauses.values[match_positions]
    rules = np.bitwise_or.reduceat(rules, match_positions)
    return Matches(
        clauses,
        text_indices,
        clauses.row_numbers()[match_positions],
        word_codes,
        symbols[word_codes] != Symbol.INSULT,
        rules,
    )


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    tabulate = partial(Transducer.tabulate, n_symbols=len(Symbol))
    return [
        tabulate(False, _insult_step),
        tabulate((0, True), _threat_step),
        tabulate((0, False), _late_target_step).compose(
            tabulate((0, 0, 0, False), _target_step)
        ),
        tabulate(0, _negation_step),
        tabulate((False, False), _reported_speech_step),
    ]


@cache
def grammar() -> Transducer:
    """Return the cascade composed into a single transducer."""
    return reduce(Transducer.compose, build_cascade())


def _is_within_quotes(
    symbols: Ragged, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag positions between an opening and a closing quote in the same text. Unmatched quotes enclose nothing."""
    quote_positions = np.flatnonzero(
        (symbols.values == Symbol.QUOTE) | (symbols.values == Symbol.UNQUOTE)
    )
    is_opening = np.pad(symbols.values[quote_positions] == Symbol.QUOTE, 1)
    quote_positions = np.pad(
        quote_positions, 1, constant_values=(-1, len(symbols.values))
    )
    next_quote = np.searchsorted(quote_positions, positions)
    in_same_text = (
        quote_positions[next_quote - 1] >= symbols.offsets[text_indices]
    ) & (quote_positions[next_quote] < symbols.offsets[text_indices + 1])
    return in_same_text & is_opening[next_quote - 1] & ~is_opening[next_quote]


def _insult_step(intensified: bool, symbol: int) -> tuple[bool, int, int]:
    """Emit ``MATCH`` for an insult, flagged ``INTENSIFIED`` if it directly follows an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.MATCH, Rule.INTENSIFIED * intensified
    return symbol == Symbol.INTENSIFIER, symbol, 0


def _threat_step(
    state: tuple[int, bool], symbol: int
) -> tuple[tuple[int, bool], int, int]:
    """Rewrite a violent verb as ``THREAT`` shortly after an intent word, or as ``COMMAND`` at the start of a clause."""
    intent_window, at_start = state
    if symbol == Symbol.VIOLENCE and (intent_window or at_start):
        return (0, False), Symbol.THREAT if intent_window else Symbol.COMMAND, 0
    next_at_start = (
        symbol in (Symbol.PAUSE, Symbol.QUOTE)
        or at_start
        and symbol in (Symbol.URGING, Symbol.UNQUOTE)
    )
    return (
        (_update_window(intent_window, symbol, Symbol.INTENT), next_at_start),
        symbol,
        0,
    )


def _late_target_step(
    state: tuple[int, bool], symbol: int
) -> tuple[tuple[int, bool], int, int]:
    """Flag an insult as ``TARGETED`` if it is attributed to a person right afterwards, as in "what a ... you are"."""
    insult_window, after_person = state
    if (
        insult_window
        and symbol == Symbol.ADDRESS
        or after_person
        and symbol in (Symbol.COPULA, Symbol.ADDRESS)
    ):
        return (0, False), symbol, Rule.TARGETED
    return (
        (
            _update_window(insult_window, symbol, Symbol.MATCH, VICTIM_WINDOW),
            insult_window > 0 and symbol in PERSON_SYMBOLS,
        ),
        symbol,
        0,
    )


def _target_step(
    state: tuple[int, ...], symbol: int
) -> tuple[tuple[int, ...], int, int]:
    """Flag insults that follow a person as ``TARGETED``. Match threats with a victim and commands with a reflexive.

    The victim either follows the verb or is a preverbal object. Any other person before the verb is its subject.
    """
    person_window, object_window, threat_window, after_command = state
    is_person = symbol in PERSON_SYMBOLS
    next_windows = (
        _update_window(
            person_window, Symbol.TARGET if is_person else symbol, Symbol.TARGET
        ),
        _update_window(object_window, symbol, Symbol.EARLY_OBJECT),
    )
    is_threat = symbol == Symbol.THREAT and object_window or is_person and threat_window
    if is_threat or symbol == Symbol.REFLEXIVE and after_command:
        return (*next_windows, 0, False), Symbol.MATCH, 0
    next_state = (
        *next_windows,
        _update_window(threat_window, symbol, Symbol.THREAT, VICTIM_WINDOW),
        symbol == Symbol.COMMAND,
    )
    return (
        next_state,
        symbol,
        Rule.TARGETED * (symbol == Symbol.MATCH and person_window > 0),
    )


def _negation_step(negated: int, symbol: int) -> tuple[int, int, int]:
    """Flag matches within a negation's scope as ``NEGATED``. A threat in scope extends the scope to its victim."""
    if symbol == Symbol.THREAT and negated:
        return VICTIM_WINDOW, symbol, 0
    return (
        _update_window(negated, symbol, Symbol.NEGATION),
        symbol,
        Rule.NEGATED * (symbol == Symbol.MATCH and negated > 0),
    )


def _reported_speech_step(
    state: tuple[bool, bool], symbol: int
) -> tuple[tuple[bool, bool], int, int]:
    """Flag matches as ``REPORTED`` from a reporting verb or opening quote to a closing quote or the end of the clause.

    First-person reporting verbs, as in "I said ...", do not count as reported speech.
    """
    in_report, after_speaker = state
    starts_report = (
        symbol == Symbol.QUOTE or symbol == Symbol.REPORT and not after_speaker
    )
    next_state = (
        starts_report or in_report and symbol != Symbol.UNQUOTE,
        symbol == Symbol.SPEAKER,
    )
    return next_state, symbol, Rule.REPORTED * (symbol == Symbol.MATCH and in_report)


def _update_window(
    remaining: int, symbol: int, trigger: Symbol, window_size: int = CONTEXT_WINDOW
) -> int:
    """Return the number of words remaining in the latest trigger's window. A pause closes the window."""
    if symbol == trigger:
        return window_size
    return 0 if symbol == Symbol.PAUSE else max(0, remaining - 1)
