"""Tokenization of texts into templates, with typed slots for numbers, names and units."""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import positions_in_runs, splitmix64
from creditloom.llm.words import UNIT_SIGNS, WordSplitter, distances_to_previous

# Spelled-out English numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, money, etc. Multi-letter units also match with a plural "s".
UNIT_WORDS = (
    """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre
    kilometre inch inches foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l milliliter liter millilitre litre cup pint quart gallon second sec minute min hour hr day
    week month year cent dollar euro yen rupee percent degree mph kph watt volt joule
    calorie""".split()
)

# Pronouns are slots too, because they change along with the names.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that are capitalised at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does
    each every find for from given how i if in is it let of on she so some suppose that the their
    then there these they this to we what when where which while who why with you""".split()


class Slot(IntEnum):
    """Placeholder types. Words that are not slots have type 0."""

    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


class TokenizedTexts(NamedTuple):
    """A batch of texts flattened into one token sequence.

    ``symbols`` holds each token's hash or placeholder, and ``text`` the index of its source text.
    For a tied slot, ``echo`` is the distance in tokens to the previous tied slot with the same
    value; it is 0 everywhere else.
    """

    text: np.ndarray
    symbols: np.ndarray
    is_slot: np.ndarray
    echo: np.ndarray


class TemplateReader:
    """Tokenizes texts both literally and as templates, normalising case and punctuation."""

    def __init__(self, tied: Sequence[Slot]):
        self.splitter = WordSplitter()
        self.is_tied = np.isin(np.arange(len(Slot) + 1), tied)
        lexicon = {word: (0, word) for word in SENTENCE_OPENERS}
        lexicon |= {
            f"{unit}s": (Slot.UNIT, unit) for unit in UNIT_WORDS if len(unit) > 1
        }
        for slot, words in (
            (Slot.UNIT, [*UNIT_WORDS, *UNIT_SIGNS]),
            (Slot.NUMBER, NUMBER_WORDS),
            (Slot.PRONOUN, PRONOUNS),
        ):
            lexicon |= {word: (slot, word) for word in words}
        slots, values = zip(*lexicon.values())
        hashes = self.splitter.split(list(lexicon)).hash
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.slots = np.array(slots, np.uint8)[order]
        self.values = self.splitter.split(values).hash[order]

    def read(
        self, texts: Sequence[str]
    ) -> tuple[TokenizedTexts, TokenizedTexts, TokenizedTexts]:
        """Return the literal tokens, a word-level template and a phrase-level template.

        A phrase is a run of attached words of the same slot type, so "Mary Ann" can match "Bob".
        """
        normalised = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
        ]
        words = self.splitter.split(normalised)
        slots = (
            words.is_capitalised * Slot.NAME.value + words.is_number * Slot.NUMBER.value
        )
        values = words.hash.copy()
        entries = np.searchsorted(self.known[:-1], words.hash)
        hits = np.flatnonzero(self.known[entries] == words.hash)
        slots[hits], values[hits] = (
            self.slots[entries[hits]],
            self.values[entries[hits]],
        )

        continues_phrase = (
            words.is_attached & (slots > 0) & (slots == np.roll(slots, 1))
        )
        phrase_starts = np.flatnonzero(~continues_phrase)
        positions = positions_in_runs(np.diff(phrase_starts, append=len(slots))).astype(
            np.uint64
        )
        phrase_hashes = np.add.reduceat(values * (2 * positions + 1), phrase_starts)
        return (
            self._reading(words.text, np.zeros_like(slots), words.hash),
            self._reading(words.text, slots, values),
            self._reading(
                words.text[phrase_starts], slots[phrase_starts], phrase_hashes
            ),
        )

    def _reading(
        self, text_idx: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> TokenizedTexts:
        tied = np.flatnonzero(self.is_tied[slots])
        previous = np.arange(len(tied)) - distances_to_previous(
            values[tied], text_idx[tied]
        )
        distances = np.zeros(len(slots), np.int32)
        distances[tied] = tied - tied[previous]
        placeholders = splitmix64(np.arange(len(Slot) + 1, dtype=np.uint64))
        return TokenizedTexts(
            text_idx,
            np.where(slots > 0, placeholders[slots], values),
            slots > 0,
            distances,
        )
