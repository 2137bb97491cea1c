"""Vectorised word tokenization of text batches into arrays of hashes."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import (
    SLICE_SIZE,
    positions_in_runs,
    splitmix64,
    slices_by_length,
    start_offsets,
)

GAP, LETTER, DIGIT, SINGLE = range(4)

# Unit signs, kana and ideographs are treated as single-character words.
UNIT_SIGNS = "$€£¥₹%°"
UNSPACED_SCRIPTS = slice(0x3040, 0xA000)

# Separators allowed within a phrase, as in "New York", "twenty-five" and "3/4".
JOINERS = " -/"


class Words(NamedTuple):
    """Parallel arrays with one entry per word, in order. ``text`` is the source text's index.

    ``is_attached`` is true if only a single ``JOINERS`` character separates the word from the
    previous one.
    """

    text: np.ndarray
    hash: np.ndarray
    length: np.ndarray
    is_number: np.ndarray
    is_capitalised: np.ndarray
    is_attached: np.ndarray


class WordSplitter:
    """Splits texts into runs of letters and numbers such as 1,250.5, hashed case-insensitively."""

    def __init__(self) -> None:
        codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = codepoints.view("U1")
        self.kinds = np.strings.isalpha(characters) * np.uint8(LETTER)
        self.kinds[UNSPACED_SCRIPTS] *= SINGLE
        self.kinds[np.strings.isdecimal(characters)] = DIGIT
        self.kinds[list(map(ord, UNIT_SIGNS))] = SINGLE
        self.is_upper = np.strings.isupper(characters)
        cased = np.flatnonzero(self.is_upper | np.strings.islower(characters))
        self.folded = codepoints.copy()
        self.folded[cased] = [ord(chr(codepoint).casefold()[0]) for codepoint in cased]

    def split(self, texts: Sequence[str]) -> Words:
        """Split one or more texts into words."""
        indexed_chunks = [
            (i, chunk) for i, text in enumerate(texts) for chunk in _chunk_text(text)
        ]
        text_idx, chunks = zip(*indexed_chunks)
        lengths = np.array([len(chunk) + 1 for chunk in chunks])
        parts = [
            self._split(chunks[batch], text_idx[batch], lengths[batch])
            for batch in slices_by_length(lengths)
        ]
        return Words(*map(np.concatenate, zip(*parts)))

    def _split(
        self, chunks: Sequence[str], text_idx: Sequence[int], lengths: np.ndarray
    ) -> Words:
        codepoints = np.frombuffer(
            f" {' '.join(chunks)} ".encode("utf-32-le"), np.uint32
        )
        kinds = self.kinds.take(codepoints)
        punct = np.flatnonzero((codepoints == ord(".")) | (codepoints == ord(",")))
        kinds[punct[(kinds[punct - 1] == DIGIT) & (kinds[punct + 1] == DIGIT)]] = DIGIT
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SINGLE)) + 1
        )
        is_word_start = kinds[boundaries[:-1]] != GAP
        starts = boundaries[:-1][is_word_start]
        sizes = np.diff(boundaries)[is_word_start]
        char_keys = (positions_in_runs(sizes) << 21) | self.folded.take(
            codepoints[kinds != GAP]
        )
        first_word_idx = np.searchsorted(starts, start_offsets(lengths))
        word_text_idx = np.repeat(text_idx, np.diff(first_word_idx, append=len(starts)))
        is_adjacent = (starts - np.roll(starts + sizes, 1) == 1) & (
            word_text_idx == np.roll(word_text_idx, 1)
        )
        return Words(
            text=word_text_idx,
            hash=np.add.reduceat(
                splitmix64(char_keys.view(np.uint64)), start_offsets(sizes)
            ),
            length=sizes,
            is_number=kinds[starts] == DIGIT,
            is_capitalised=self.is_upper[codepoints[starts]]
            & ~self.is_upper[codepoints[starts + 1]],
            is_attached=is_adjacent
            & np.isin(codepoints[starts - 1], list(map(ord, JOINERS))),
        )


def _chunk_text(text: str) -> Iterator[str]:
    """Yield chunks of at most ``SLICE_SIZE`` characters, splitting at spaces where possible."""
    start = 0
    while len(text) - start > SLICE_SIZE:
        end = text.rfind(" ", start, start + SLICE_SIZE) + 1 or start + SLICE_SIZE
        yield text[start:end]
        start = end
    yield text[start:]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + n_windows]
    return combined


def distances_to_previous(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in its group, or 0 if it has none."""
    keys = hashes + groups.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    repeats = np.flatnonzero(np.diff(keys[order]) == 0)
    distances = np.zeros(len(keys), np.int64)
    distances[order[repeats + 1]] = order[repeats + 1] - order[repeats]
    return distances
