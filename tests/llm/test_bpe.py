"""Tests for tree-concatenation BPE, using round trips and ``tokenizers`` as the reference."""

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.errors import InputError
from creditloom.llm import bpe
from creditloom.llm.byte_pairs import Encoder, PreTokenizer, split_to_max_length
from creditloom.llm.jobs import BPE_FILE, bpe_digests, tokenizer_path
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

LOSSLESS_FILE = "byte_bpe_50k.json"

FRAGMENTS = st.sampled_from(
    [*"aaaeht .,'s!1\n\té\u0301", "  ", "the", "ing", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=[BPE_FILE, LOSSLESS_FILE])
def path(request):
    return tokenizer_path(request.param)


def test_concatenated_encoding_matches_reference_for_any_split_length(path):
    reference = Tokenizer.from_file(path)
    definition = bpe.load_bpe(path).definition
    pre_tokenizer = PreTokenizer(definition)
    encoder = Encoder(definition)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=60).map("".join),
        st.integers(1, 30),
    )
    def check(text, max_length):
        pre_tokenized = "".join(
            map(pre_tokenizer.spell, bpe.CHUNKER.cut([text])[0].as_py())
        )
        codes = encoder.concatenate(
            encoder.encode(split_to_max_length(pre_tokenized, max_length))
        )
        assert [code >> 1 for code in codes] == reference.encode(
            text, add_special_tokens=False
        ).ids

    check()


@pytest.mark.parametrize(
    ("max_part_length", "round_trip"), [(2**15, True), (37, False)]
)
def test_encode_and_decode_match_reference_on_edge_cases(
    spark, path, max_part_length, round_trip
):
    reference = Tokenizer.from_file(path)
    vocabulary = bpe.load_bpe(path)
    rows = make_edge_case_rows(6000) + [
        (97, "b" + "a" * 40_001),
        (98, " " * 200),
        (99, "=-" * 999),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    reference_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, token_ids, reference.decode(token_ids, skip_special_tokens=False))
        for (doc_id, _), token_ids in zip(rows, reference_ids)
    ]
    encoded = bpe.encode(docs, vocabulary, max_part_length, round_trip)
    assert_rows_equal(
        encoded if round_trip else bpe.decode(encoded, vocabulary), expected
    )
    if path.endswith(LOSSLESS_FILE):
        assert [decoded for *_, decoded in expected] == [text or "" for _, text in rows]


def test_encodes_partition_with_only_null_or_empty_texts(spark, path):
    docs = create_documents_df(spark, [(1, None), (2, "")])
    encoded = bpe.encode(docs, bpe.load_bpe(path), round_trip=True)
    assert_rows_equal(encoded, [(1, [], ""), (2, [], "")])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = bpe.load_bpe(tokenizer_path(LOSSLESS_FILE))
    rows = [(None,), ([],), ([64, None, -5, 10**6, 65],), ([64, 127],)]
    decoded = bpe.decode(create_df(spark, "token_ids array<int>", rows), vocabulary)
    assert [row.decoded for row in decoded.collect()] == [None, "", "ab", "a\ufffd"]
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_tokenizer_with_unsupported_options(tmp_path):
    config = json.loads(bpe.load_bpe(tokenizer_path(BPE_FILE)).definition)
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="plain byte-level BPE"):
        bpe.load_bpe(str(tmp_path / "dropout.json"))


def test_job_digests_match_reference(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    expected = []
    for doc in read_source_records(small_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_rows_equal(bpe_digests(spark, small_dir), expected)
