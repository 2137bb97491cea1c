"""Tests for mixed-language identification, using three synthetic languages and held-out data."""

import zlib

import numpy as np
import pytest

from creditloom.errors import InputError
from creditloom.llm.jobs import document_languages
from creditloom.llm.language import (
    Mixtures,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po du ve",
    "bb": "sch ung ter ne ach ta ein keit ber",
    "cc": "да ко ми ну ра ст ов",
}


def generate_language_text(lang, n_words, seed=77):
    return generate_text(seed, n_words, SYLLABLES[lang]) + " "


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(8)
    ]
    invalid_rows = [
        (None, generate_language_text("aa", 50)),
        ("dd", None),
        ("dd", "123"),
    ]
    return with_conflicting_columns(
        create_df(spark, "lang string, text string", rows + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled)


def test_trains_only_on_labelled_texts_containing_letters(labelled, model):
    assert model.languages == ("aa", "bb", "cc")
    refitted_model = fit_languages(labelled.repartition(4))
    assert np.array_equal(model.log_likelihoods, refitted_model.log_likelihoods)
    with pytest.raises(InputError, match="max_languages"):
        fit_languages(labelled, max_languages=2)


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 200)) ** np.array([[6], [9]])
    shares, log_likelihoods = Mixtures(likelihoods, np.ones(200), np.array([200])).fit(
        np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_identifies_languages_and_shares_in_mixed_documents(spark, model):
    mixtures = [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"cc": 200, "bb": 100, "aa": 60},
        {"bb": 2},
    ]
    doc_segments = [
        {
            lang: generate_language_text(lang, n_words)
            for lang, n_words in mixture.items()
        }
        for mixture in mixtures
    ]
    docs = create_documents_df(
        spark, enumerate("".join(segments.values()) for segments in doc_segments)
    )
    for row, segments in zip(
        identify_languages(docs, model).orderBy("doc_id").collect(), doc_segments
    ):
        true_shares = [
            len(text.encode()) / len(row.text.encode()) for text in segments.values()
        ]
        assert [entry.lang for entry in row.languages] == list(segments)
        assert [entry.share for entry in row.languages] == pytest.approx(
            true_shares, abs=0.03
        )
        assert row.lang_pred == row.languages[0].lang
        assert row.score == pytest.approx(true_shares[0], abs=0.03)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    text = (
        generate_language_text("aa", 200)
        + "schung "
        + generate_language_text("aa", 200, seed=5)
    )
    assert identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).first().languages == [("aa", 1)]


def test_classifies_edge_case_rows_independently_using_full_text(spark, model):
    rows = make_edge_case_rows() + [
        (
            99,
            generate_language_text("aa", 20_000) + generate_language_text("bb", 40_000),
        )
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    predictions = identify_languages(docs, model).select(
        "doc_id", "text", "lang_pred", "score"
    )
    actual = predictions.collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    for row in actual:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert next(row.lang_pred for row in actual if row.doc_id == 99) == "bb"
    assert_rows_equal(
        identify_languages(docs.repartition(7), model).select(predictions.columns),
        actual,
    )


def test_drops_texts_without_letters_or_a_dominant_language(spark, labelled, model):
    bilingual_text = generate_language_text("aa", 140) + generate_language_text(
        "bb", 100
    )
    docs = create_documents_df(
        spark,
        [
            (1, bilingual_text),
            (2, bilingual_text + generate_language_text("cc", 75)),
            (3, "?"),
            (4, None),
        ],
    )
    assert_rows_equal(drop_unidentified(docs, model), [(1, bilingual_text)])
    empty_model = fit_languages(labelled.limit(0))
    assert_rows_equal(
        drop_unidentified(docs, empty_model).select("doc_id"), [(1,), (2,)]
    )
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_job_meets_accuracy_target_on_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_source_records(medium_dir, "documents")
    }
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
