"""Token counting for a unigram vocabulary, without materialising the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. A Viterbi pass tracks only
the best score and that path's token count, so its memory use is independent of text length.

The rules follow the unigram tokenizers (Kudo, arXiv:1804.10959). Score ties go to the path with the
longer last piece. An out-of-vocabulary character scores 10 below the lowest-scoring piece. With
byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknown characters fuse
into one token. Scores are summed in double precision to match the ``tokenizers`` library.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from creditloom.llm.batches import map_texts
from creditloom.llm.chunks import CHUNKED_SLICE_SIZE, Chunker
from creditloom.llm.frames import sanitize_text

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Surrogates never occur in valid text, so they can represent out-of-alphabet characters of 1 to 4
# UTF-8 bytes.
_PLACEHOLDER_CHARS = {size: chr(0xD800 + size) for size in range(1, 5)}
_WORD_BREAKS = f"{SPACE_MARK}.,\n"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and an optional SentencePiece model for text normalisation.

    Without a model, spaces are replaced with ``SPACE_MARK`` and non-empty text is prefixed with it.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalising_model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load a SentencePiece model file, excluding control, unknown, unused and byte pieces."""
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        return cls(
            scores, any(map(model.is_byte, piece_ids)), model.serialized_model_proto()
        )

    def normaliser(self) -> Callable[[str], str]:
        """Return the function that normalises text before piece matching."""
        if self.normalising_model:
            return SentencePieceProcessor(model_proto=self.normalising_model).normalize
        return lambda text: text and SPACE_MARK + text.replace(" ", SPACE_MARK)


class PieceLattice:
    """An automaton of vocabulary pieces, with fallbacks so that a match ends at every character."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = vocabulary.scores
        byte_fallback = vocabulary.byte_fallback
        self.alphabet = frozenset("".join(scores))
        self.reach = max(map(len, scores), default=1) + 1
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1, False))
        unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        unknown_chars = [
            (len(char.encode()), char) for char in self.alphabet - scores.keys()
        ]
        for n_bytes, char in (*unknown_chars, *_PLACEHOLDER_CHARS.items()):
            n_tokens = n_bytes if byte_fallback else 1
            self.automaton.add_word(
                char, (1, unknown_score, n_tokens, not byte_fallback)
            )
        self.automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens on the Viterbi path through the normalised ``text``."""
        if not self.alphabet.issuperset(text):
            unknown_chars = set(text) - self.alphabet
            text = text.translate(
                {ord(c): _PLACEHOLDER_CHARS[len(c.encode())] for c in unknown_chars}
            )
        buffer_size = self.reach
        paths = [(0.0, 0, False)] * buffer_size
        last_end, best_score, count = -1, 0.0, 0
        # Matches are ordered by end position, longest first.
        for end, (length, score, n_tokens, can_fuse) in self.automaton.iter(text):
            prev_score, prev_count, prev_can_fuse = paths[(end - length) % buffer_size]
            score += prev_score
            if end > last_end or score > best_score:
                last_end, best_score = end, score
                count = (
                    prev_count if can_fuse and prev_can_fuse else prev_count + n_tokens
                )
                paths[end % buffer_size] = (score, count, can_fuse)
        return count


def make_token_counter(
    vocabulary: UnigramVocabulary,
) -> Callable[[list[str]], pa.Array]:
    """Return a function that counts the tokens of each text in a batch.

    Two characters that are never adjacent within a piece always have a token boundary between them.
    Texts are split at such word breaks so that counts can be reused for repeated words. An unknown
    character that could fuse with the preceding one is not used as a break.
    """
    delimiters = [
        c for c in _WORD_BREAKS if vocabulary.byte_fallback or c in vocabulary.scores
    ]
    bigrams = {pair for piece in vocabulary.scores for pair in pairwise(piece)}
    bigram_keys = [
        ord(left) << 32 | ord(right) for left, right in bigrams if right in delimiters
    ]
    chunker = Chunker(
        "".join(delimiters),
        lambda prev, char: ~np.isin(prev.astype(np.int64) << 32 | char, bigram_keys),
    )
    normalise = vocabulary.normaliser()
    lattice = PieceLattice(vocabulary)

    def count_word_tokens(words: list[str]) -> pa.Array:
        return pa.array(map(lattice.count, words), pa.int64())

    def count_text_tokens(texts: list[str]) -> pa.Array:
        batches = chunker.map(map(normalise, texts), count_word_tokens)
        sums = [
            np.diff(np.append(0, np.cumsum(batch.values))[batch.offsets])
            for batch in batches
        ]
        return pa.array(np.concatenate(sums))

    return count_text_tokens


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column, without a shuffle.

    Texts are not truncated; null and empty texts have 0 tokens. Rows are counted independently, so
    duplicate rows are preserved and empty input returns no rows.
    """
    text = sanitize_text(text_col)
    counts = map_texts(
        text, lambda: make_token_counter(vocabulary), "long", CHUNKED_SLICE_SIZE
    )
    return docs.withColumn("n_tokens", counts)
