"""Byte-level BPE encoding and decoding, with exact concatenation of encoded segments.

Text is first pre-tokenized into its *spelled* form: normalised, split into words and mapped to one
symbol per byte, with a space after every word. A *code* is twice a token id, plus 1 if the token
ends a word. Any sequence of codes can therefore be converted back to pre-tokenized text, and that
text can be split anywhere, even within a word.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditloom.llm.batches import list_array

WORD_END = " "

_SEGMENT_END = "\n"
_LONG_WORD_LENGTH = 64

# Each special token is represented by one character from Unicode's private use area.
_FIRST_SPECIAL_SYMBOL = 0xE000

# Printable bytes map to themselves; the rest map to consecutive characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_BYTE_TO_SYMBOL = {byte: symbol for symbol, byte in SYMBOL_TO_BYTE.items()}

_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f" [{_LOWERCASE_LETTERS}]+")


def _to_byte_symbols(letters: str) -> str:
    if letters.isascii():
        return letters
    return letters.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def _special_symbols(config: dict) -> dict[str, dict]:
    added_tokens = config["added_tokens"]
    return {
        chr(_FIRST_SPECIAL_SYMBOL + i): token for i, token in enumerate(added_tokens)
    }


class PreTokenizer:
    """Pre-tokenizes text, using the tokenizer's own normaliser and splitter for Unicode rules."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = _special_symbols(json.loads(tokenizer_json))
        self.symbols = {
            token["content"]: symbol for symbol, token in special_tokens.items()
        }
        longest_first = sorted(self.symbols, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Most chunks are a space followed by lowercase letters. If the tokenizer treats that as one
        # word, they can take a fast path that skips the normaliser and splitter.
        probe = self._spell(f" {_LOWERCASE_LETTERS}")
        letters = _to_byte_symbols(_LOWERCASE_LETTERS) + WORD_END
        self.word_start = (
            probe.removesuffix(letters) if probe.endswith(letters) else None
        )

    def spell(self, text: str) -> str:
        """Pre-tokenize ``text`` into words and special tokens, each followed by ``WORD_END``."""
        if self.word_start is not None and _PLAIN_WORD.fullmatch(text):
            return self.word_start + _to_byte_symbols(text[1:]) + WORD_END
        return self._spell(text)

    def _spell(self, text: str) -> str:
        spelled = ""
        for part in self.special.split(text):
            if part in self.symbols:
                spelled += self.symbols[part] + WORD_END
            else:
                for word, _ in self.split(self.normalise(part)):
                    spelled += word + WORD_END
        return spelled


class BpeMerger:
    """Applies BPE merges within each word, lowest rank first and leftmost first on ties."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        self.by_rank = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self.ranks = {merge[:2]: rank for rank, merge in enumerate(self.by_rank)}
        # The last rank is a sentinel for pairs with no merge rule.
        left, right, self.merged = np.array([*self.by_rank, (2**31 - 1, 0, 0)]).T
        self.order = np.argsort(left << 32 | right)
        self.pairs = (left << 32 | right)[self.order]

    def one_by_one(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges from a priority queue, which scales to words of any length.

        Negative ids separate words.
        """
        ids = [*symbols.tolist(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(ids)))
        ranks = enumerate(map(self.ranks.get, pairwise(ids)))
        queue = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = self.by_rank[rank]
            if ids[pos] != left or ids[right_pos := next_pos[pos]] != right:
                continue
            ids[pos], ids[right_pos] = merged, None
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            for first, second in ((prev_pos[pos], pos), (pos, successor)):
                if (rank := self.ranks.get((ids[first], ids[second]))) is not None:
                    heappush(queue, (rank, first))
        return np.array([token_id for token_id in ids if token_id is not None])

    def side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Apply one merge per word in each vectorized step, which suits many short words.

        The result is the same as that of ``one_by_one``.
        """
        ids = symbols.copy()
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        word_starts = np.flatnonzero(np.roll(ids, 1) < 0)
        while True:
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), word_starts)
            can_merge = best >> 32 < len(self.by_rank)
            if not can_merge.any():
                return ids
            positions = best[can_merge] & (2**32 - 1)
            ids[positions] = self.merged[ranks[positions]]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            positions -= np.arange(len(positions))
            word_starts -= np.cumsum(can_merge) - can_merge
            affected = np.concatenate([positions - 1, positions])
            ranks[affected] = self._ranks(ids[affected], ids[affected + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
        indices = np.searchsorted(self.pairs, unique_pairs)
        return self.order[np.where(self.pairs[indices] == unique_pairs, indices, -1)][
            inverse
        ]


class Encoder:
    """Encodes segments of pre-tokenized text and concatenates the encodings of adjacent ones."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        ids = config["model"]["vocab"]
        self.suffix = config["model"]["end_of_word_suffix"] or ""
        special_ids = {
            symbol: token["id"] for symbol, token in _special_symbols(config).items()
        }
        self.merges = BpeMerger(ids, config["model"]["merges"])
        self.tokens = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        # Map each symbol to its word-internal id and its end-of-word id.
        atomic_ids = special_ids | {
            marker: -ord(marker) for marker in (WORD_END, _SEGMENT_END)
        }
        id_pairs = {
            symbol: (token_id, token_id) for symbol, token_id in atomic_ids.items()
        }
        id_pairs |= {
            symbol: (ids[symbol], ids[symbol + self.suffix])
            for symbol in SYMBOL_TO_BYTE
        }
        self.symbol_ids = np.zeros((ord(max(id_pairs)) + 1, 2), np.int64)
        self.symbol_ids[list(map(ord, id_pairs))] = list(id_pairs.values())

    def encode(self, segments: Sequence[str]) -> list[bytes]:
        """Return the packed codes for each segment. Segments may start or end mid-word."""
        is_slow = list(map(_has_long_word, segments))
        slow_results = iter(
            self._encode(compress(segments, is_slow), self.merges.one_by_one)
        )
        fast_segments = compress(segments, map(not_, is_slow))
        fast_results = iter(self._encode(fast_segments, self.merges.side_by_side))
        return [next(slow_results if flag else fast_results) for flag in is_slow]

    def _encode(self, segments: Iterable[str], merge: Callable) -> list[bytes]:
        joined = _SEGMENT_END.join(segments) + _SEGMENT_END
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ids = merge(
            self.symbol_ids[
                code_points, (np.roll(code_points, -1) == ord(WORD_END)).view(np.uint8)
            ]
        )
        codes = (2 * ids + (np.roll(ids, -1) == -ord(WORD_END)))[ids >= 0].astype(
            np.int32
        )
        end_offsets = np.cumsum(ids >= 0)[ids == -ord(_SEGMENT_END)] * codes.itemsize
        packed = codes.tobytes()
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def concatenate(self, parts: Sequence[bytes]) -> array:
        """Return the codes for a whole text by joining those of its consecutive parts pairwise."""
        if len(parts) == 1:
            return array("i", parts[0])
        middle = len(parts) // 2
        return self._join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def _join(self, left: array, right: array) -> array:
        """Re-encode a growing window around the boundary until its outer tokens are unchanged.

        A token sequence is the correct encoding of its text if every adjacent pair is (Berglund and
        van der Merwe, arXiv:2309.08715). Once both outer tokens of the window are unchanged, each
        adjacent pair comes from one of three valid encodings, so the result is exact.
        """
        radius = 1
        while True:
            head, tail = left[:-radius], right[radius:]
            old = left[-radius:] + right[:radius]
            window = "".join(map(self._spelling, old))
            new = array("i", *self._encode([window], self.merges.one_by_one))
            if (not head or new[0] == old[0]) and (not tail or new[-1] == old[-1]):
                return head + new + tail
            radius *= 2

    def _spelling(self, code: int) -> str:
        token = self.tokens[code >> 1]
        return token.removesuffix(self.suffix) + WORD_END if code & 1 else token


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }

        def decode_token(token: str) -> bytes:
            is_byte_level = config["decoder"] and set(token) <= SYMBOL_TO_BYTE.keys()
            return (
                bytes(map(SYMBOL_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )

        tokens = map(id_to_token.get, range(max(id_to_token) + 1))
        self.tokens = pa.array(
            (token and decode_token(token) for token in tokens), pa.binary()
        )
        self.separator = b"" if config["decoder"] else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to bytes, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        row_indices = (
            pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
        )
        token_lists = list_array(
            np.bincount(row_indices, minlength=len(id_lists)), tokens.drop_null()
        )
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(token_lists, self.separator), None
        )


def _has_long_word(spelled: str) -> bool:
    return (
        len(spelled) >= _LONG_WORD_LENGTH
        and max(map(len, spelled.split(WORD_END))) >= _LONG_WORD_LENGTH
    )


def split_to_max_length(spelled: str, max_length: int) -> list[str]:
    """Recursively halve ``spelled`` until every segment fits in ``max_length`` (at least 2)."""
    if len(spelled) <= max(max_length, 2):
        return [spelled]
    middle = len(spelled) // 2
    middle += spelled[middle] == WORD_END
    return split_to_max_length(spelled[:middle], max_length) + split_to_max_length(
        spelled[middle:], max_length
    )
