"""Tests for unigram token counts, checked against ``tokenizers`` and ``sentencepiece``."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from creditloom.llm.jobs import UNIGRAM_FILE, document_token_counts, tokenizer_path
from creditloom.llm.token_counts import (
    PieceLattice,
    UnigramVocabulary,
    count_tokens,
    make_token_counter,
)
from tests.building import read_source_records
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Appending these bytes to a SentencePiece model sets its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_path(UNIGRAM_FILE))


def make_reference_token_counter(vocabulary):
    """Return a function that counts tokens in the full, unsplit text using the ``tokenizers`` library."""
    unknown_piece = ("\U0010ffff", max(vocabulary.scores.values()))
    model = Unigram([unknown_piece, *vocabulary.scores.items()], 0)
    normalise = vocabulary.normaliser()

    def count_with_byte_fallback(token):
        return (
            len(token.value.encode())
            if token.id == 0 and vocabulary.byte_fallback
            else 1
        )

    return lambda text: sum(
        map(count_with_byte_fallback, model.tokenize(normalise(text or "")))
    )


def test_tied_paths_prefer_longer_last_piece():
    char_scores = dict.fromkeys("abcd", -1.0)
    assert (
        PieceLattice(UnigramVocabulary(char_scores | {"abc": -3.0, "cd": -2.0})).count(
            "abcd"
        )
        == 3
    )
    assert (
        PieceLattice(UnigramVocabulary(char_scores | {"abc": -2.9, "cd": -2.0})).count(
            "abcd"
        )
        == 2
    )


@settings(max_examples=300, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁.é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    byte_fallback=st.booleans(),
    text=st.text("ab .,é😀\n", max_size=30),
)
def test_counts_match_tokenizers_with_tied_scores_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert make_token_counter(vocabulary)([text]).to_pylist() == [
        make_reference_token_counter(vocabulary)(text)
    ]


def test_sentence_token_counts_match_sentencepiece_unigram_mode(vocabulary):
    processor = SentencePieceProcessor(
        model_proto=vocabulary.normalising_model + UNIGRAM_TRAINER_SPEC
    )
    texts = [f"The {generate_text(seed, 12)}, a🧬.\n" for seed in range(200)]
    assert make_token_counter(vocabulary)(texts).to_pylist() == list(
        map(len, processor.encode(texts))
    )


def test_document_token_counts_match_sentencepiece(vocabulary, small_dir, tmp_path):
    """Patch the model's -1e9 score for runs of spaces, since float32 cannot rank paths at that magnitude."""
    placeholder, replacement = (struct.pack("<f", score) for score in (-1e9, -32_000))
    path = tmp_path / "unigram.model"
    path.write_bytes(
        vocabulary.normalising_model.replace(placeholder, replacement)
        + UNIGRAM_TRAINER_SPEC
    )
    texts = [
        doc["text"] for doc in read_source_records(small_dir, "documents")
    ] + EDGE_CASE_TEXTS[1:]
    counts = make_token_counter(UnigramVocabulary.from_sentencepiece(str(path)))(texts)
    assert counts.to_pylist() == list(
        map(len, SentencePieceProcessor(str(path)).encode(texts))
    )


def test_counts_tokens_for_all_edge_case_rows(spark, vocabulary):
    rows = make_edge_case_rows() + [(99, "ab" * 100_000)]
    reference_counter = make_reference_token_counter(vocabulary)
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
    )
    expected = [(doc_id, reference_counter(text), "extra") for doc_id, text in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "score"), expected)
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_job_counts_tokens_for_every_document(spark, small_dir, vocabulary):
    reference_counter = make_reference_token_counter(vocabulary)
    expected = [
        (doc["doc_id"], reference_counter(doc["text"]))
        for doc in read_source_records(small_dir, "documents")
    ]
    assert_rows_equal(document_token_counts(spark, small_dir), expected)


def test_count_tokens_does_not_shuffle(spark, vocabulary):
    texts_df = spark.range(9).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(count_tokens(texts_df, vocabulary))
