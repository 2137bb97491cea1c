"""Tests for the attention model and quality classifier, using gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pytest

from creditloom.llm import quality
from creditloom.llm.attention import Bags, GatedAttention
from creditloom.llm.jobs import quality_scores
from creditloom.llm.quality import fit_quality, passages, score_quality
from tests.building import create_df, read_source_records
from tests.comparing import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic spam used to deliberately corrupt test documents.
SPAM_TEXT = " $$$ WIN!!! ###" * 40


def generate_text_with_spam(seed, words_before, words_after):
    return f"{generate_text(seed, words_before)}{SPAM_TEXT} {generate_text(-seed - 1, words_after)}"


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (
            generate_text(n, 400)
            if n % 2
            else generate_text_with_spam(n, 5 * n, 300 - 5 * n)
        )
        for n in range(60)
    ]
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(60)]
    )
    return create_documents_df(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = GatedAttention.untrained(5, rng)
    model = GatedAttention(
        *(rng.normal(0, 0.5, weights.shape) for weights in initial_model)
    )
    bags = Bags(rng.normal(size=(8, 5)), np.array([1, 4, 3]))
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(name, delta):
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        probability = perturbed_model.apply(bags).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in model.gradients(bags, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_passages_reconstruct_text_and_respect_max_length():
    text = generate_text(1, 1000)
    assert "".join(passages(text)) == text
    assert max(map(len, passages(text))) <= quality.PASSAGE_LENGTH


def test_attention_detects_spam_passage_at_end_of_long_text(spark, model):
    docs_df = create_documents_df(
        spark,
        [(0, generate_text_with_spam(100, 1200, 0)), (1, generate_text(101, 1200))],
    )
    spam_row, clean_row = score_quality(docs_df, model).orderBy("doc_id").collect()
    assert spam_row.score < 0.3 and clean_row.score > 0.7
    assert sum(spam_row.attention[-2:]) > 0.5


def test_fit_is_invariant_to_invalid_labels_duplicates_and_partitioning(
    spark, training, model
):
    docs_df, labels_df = training
    invalid_labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(None, 1), (1, None), (1, 7), (0, 1), (99, 0)],
    )
    refit_model = fit_quality(
        with_conflicting_columns(docs_df.union(docs_df)).repartition(5),
        labels_df.union(invalid_labels_df),
    )
    assert all(map(np.array_equal, model, refit_model))


def test_training_sample_respects_size_limits(training, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda bags, labels, seed: bags.sizes)
    assert len(fit_quality(*training, max_documents=7)) == 7
    bag_sizes = fit_quality(*training, max_passages=20)
    assert bag_sizes[:-1].sum() < 20 <= bag_sizes.sum()


def test_scores_all_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    actual = collect_rows(scored_df.select("text", "score", "record"))
    scores = {text: score for text, score, _ in actual}
    assert len(actual) == len(rows) and scores[None] == scores[""]
    assert all(
        0 <= score == scores[text] <= 1 and passthrough == "extra"
        for text, score, passthrough in actual
    )


def test_scores_default_to_one_half_without_labelled_documents(spark, training):
    untrained_model = fit_quality(create_documents_df(spark, []), training[1])
    assert {
        row.score for row in score_quality(training[0], untrained_model).collect()
    } == {0.5}
    assert (
        score_quality(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_job_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_source_records(medium_dir, "labels")
    }
    rows = quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_source_records(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.85
