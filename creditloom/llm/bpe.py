"""Distributed BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Encoding uses tree concatenation. A long text is recursively split in half, ignoring word
boundaries. The parts are encoded in separate tasks and merged pairwise, with the tokens around
each boundary corrected. A short text is a single part and is encoded without a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from creditloom.errors import InputError
from creditloom.llm.batches import list_array, map_texts, slices_by_length
from creditloom.llm.byte_pairs import (
    Decoder,
    Encoder,
    PreTokenizer,
    split_to_max_length,
)
from creditloom.llm.chunks import CHUNKED_SLICE_SIZE, Chunker
from creditloom.llm.frames import row_key, sanitize_text

MAX_PART_LENGTH = 2**15


def _is_word_boundary(previous: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Check whether each delimiter ends a word.

    Byte-level split patterns end a word at the first space, or at punctuation after a letter.
    """
    is_letter = (previous >= ord("a")) & (previous <= ord("z"))
    return is_letter | (mark == ord(" ")) & ~np.strings.isspace(previous.view("U1"))


CHUNKER = Chunker(" .,", _is_word_boundary)


@dataclass(frozen=True)
class BpeVocabulary:
    """A tokenizer definition in the JSON format of the ``tokenizers`` library."""

    definition: str


def load_bpe(path: str) -> BpeVocabulary:
    """Load a byte-level BPE tokenizer, with or without an end-of-word suffix.

    Truncation, padding and post-processing settings are ignored. Other options raise
    ``InputError``.
    """
    definition = Tokenizer.from_file(path).to_str()
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], last_step.get("type")) != ("BPE", "ByteLevel")
        or last_step["add_prefix_space"]
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            set(CHUNKER.marks) & set(token["content"])
            for token in config["added_tokens"]
        )
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
    ):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
    return BpeVocabulary(definition)


def encode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    max_part_length: int = MAX_PART_LENGTH,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full text.

    ``round_trip`` adds the same column as ``decode`` without serialising the ids to Python again.

    No special tokens are added, but those already in the text are recognised. Only texts longer
    than ``max_part_length`` bytes are shuffled; this threshold does not affect the token ids. Null
    and empty texts produce no tokens. Duplicate rows and null ids are preserved, other columns are
    dropped, and empty input gives empty output.
    """
    tokenizer = _TaskTokenizer(vocabulary, max_part_length, round_trip)
    text = sanitize_text(text_col)
    result_schema = "token_ids array<int>" + ", decoded binary" * round_trip

    @arrow_udf(result_schema)
    def merge_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            tokenizer.concatenate(parts.as_py()) for batch in batches for parts in batch
        )

    is_long = coalesce(octet_length(text_col), lit(0)) > max_part_length
    encoded_text = map_texts(
        text, lambda: tokenizer.encode_whole, result_schema, CHUNKED_SLICE_SIZE
    )
    text_parts = map_texts(
        text, lambda: tokenizer.halve, "array<string>", CHUNKED_SLICE_SIZE
    )
    encoded_part = map_texts(col("part"), lambda: tokenizer.encode_parts, "binary")
    long_df = (
        docs.filter(is_long)
        .select(row_key(id_col, text_col).alias("row"), text_parts.alias("parts"))
        .select("row", posexplode_outer("parts").alias("position", "part"))
        .hint("rebalance", "row", "position")
        .select("row", "position", encoded_part.alias("codes"))
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("position", "codes"))).alias("parts"),
            count_if(col("position") == 0).cast("int").alias("copies"),
        )
        .select("row", "copies", merge_parts("parts.codes").alias("result"))
        .select(explode(array_repeat("row.id", "copies")), "result")
    )
    union_df = (
        docs.filter(~is_long)
        .select(id_col, encoded_text)
        .union(long_df)
        .toDF("id", "result")
    )
    encoded_df = union_df.select(col("id").alias(id_col), "result.*")
    return (
        encoded_df.withColumn("decoded", sanitize_text("decoded"))
        if round_trip
        else encoded_df
    )


def decode(
    df: DataFrame, vocabulary: BpeVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are kept. If the tokenizer has no decoder, tokens are joined with spaces. Null
    and unknown ids are skipped, a null list returns null, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = _TaskTokenizer(vocabulary)

    @arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_length(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            ):
                yield tokenizer.decoder.decode(batch[row_slice])

    return df.withColumn(
        "decoded", make_valid_utf8(decode_to_bytes(ids_col).cast("string"))
    )


@dataclass(frozen=True)
class _TaskTokenizer:
    """Executor-side tokenizer. Each task lazily builds only the lookup tables it needs."""

    vocabulary: BpeVocabulary
    max_part_length: int = MAX_PART_LENGTH
    round_trip: bool = False

    @cached_property
    def speller(self) -> PreTokenizer:
        return PreTokenizer(self.vocabulary.definition)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.vocabulary.definition)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.vocabulary.definition)

    def encode_whole(self, texts: list[str]) -> Iterator[pa.Array]:
        def encode_chunks(chunks: list[str]) -> pa.Array:
            return self.encode_parts(list(map(self.speller.spell, chunks)))

        for chunk_lists in CHUNKER.map(texts, encode_chunks):
            yield self._results(pc.binary_join(chunk_lists, b"").to_pylist())

    def halve(self, texts: list[str]) -> Iterator[pa.Array]:
        def pretokenize_chunks(chunks: list[str]) -> pa.Array:
            return pa.array(map(self.speller.spell, chunks), pa.string())

        for chunk_lists in CHUNKER.map(texts, pretokenize_chunks):
            pretokenized = pc.binary_join(chunk_lists, "").to_pylist()
            yield pa.array(
                [
                    split_to_max_length(text, self.max_part_length)
                    for text in pretokenized
                ]
            )

    def encode_parts(self, parts: list[str]) -> pa.Array:
        return pa.array(self.encoder.encode(parts), pa.binary())

    def concatenate(self, parts: list[bytes]) -> pa.Array:
        return self._results([self.encoder.concatenate(parts).tobytes()])

    def _results(self, packed: list[bytes]) -> pa.Array:
        codes = np.frombuffer(b"".join(packed), np.int32)
        ids = list_array(
            np.array([len(row) for row in packed]) // codes.itemsize, codes >> 1
        )
        decoded = {"decoded": self.decoder.decode(ids)} if self.round_trip else {}
        return pa.record_batch({"token_ids": ids, **decoded}).to_struct_array()
