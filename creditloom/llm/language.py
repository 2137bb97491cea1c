"""Language identification with support for multilingual documents.

A text is modelled as a sequence of short monolingual spans, each scored by the likelihood of its
byte n-grams. Expectation-maximisation (EM) estimates the language proportions. Languages are then
selected greedily, largest proportion first, while the gain in refitted log-likelihood exceeds a
penalty (after Lui, Lau and Baldwin, TACL 2014).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, struct

from creditloom.errors import InputError
from creditloom.llm.batches import (
    SLICE_SIZE,
    list_array,
    map_texts,
    start_offsets,
    text_slices,
)
from creditloom.llm.frames import sanitize_text, with_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.4

SPAN_BYTES = 32
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 16
SMOOTHING = 0.05
EM_STEPS = 12
PENALTY = 2.0

# Padding maps to an extra bucket after the n-gram buckets, equally likely in every language.
_PADDING = 2**BUCKET_BITS
_LETTER = regex.compile(r"\p{L}")
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the per-language log-likelihood of each n-gram bucket."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled document that contains a letter.

    Counts are pre-aggregated per task, and the model size depends only on the number of languages.
    More than ``max_languages`` raises ``InputError``. Rows are not deduplicated. If no document
    qualifies, the model has no languages.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter(isnotnull("lang"))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            texts_by_lang: dict[str, list[str]] = {}
            for lang, text in zip(*rows.to_pydict().values()):
                if _LETTER.search(text):
                    texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                for buckets in _ngram_buckets(_split_into_spans(texts)[0]):
                    bucket_counts = np.bincount(buckets.ravel(), minlength=_PADDING + 1)
                    totals[lang] = totals.get(lang, 0) + bucket_counts
            if len(totals) > max_languages:
                break  # InputError is raised below, so stop early to limit task memory.
        for lang, total in totals.items():
            seen = np.flatnonzero(total[:_PADDING])
            yield pa.record_batch(
                {"lang": [lang] * len(seen), "bucket": seen, "n": total[seen]}
            )

    lang_counts = (
        labelled.mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "n")).alias("counts"))
        .select("lang", "counts.bucket", "counts.n")
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(lang_counts) > max_languages:
        raise InputError(
            f"{lang_col} has over {max_languages} values; raise max_languages."
        )
    freqs = np.zeros((_PADDING, len(lang_counts)))
    for lang_idx, (buckets, counts) in enumerate(
        zip(lang_counts["bucket"], lang_counts["n"])
    ):
        freqs[buckets.values, lang_idx] = counts.values
    freqs /= freqs.sum(axis=0)
    background = (freqs.sum(axis=1, keepdims=True) + 1 / _PADDING) / (
        len(lang_counts) + 1
    )
    # The n-gram orders overlap, so average them; summing would count the same evidence repeatedly.
    log_probs = np.log((1 - SMOOTHING) * freqs + SMOOTHING * background) / len(
        NGRAM_ORDERS
    )
    padded = np.pad(log_probs, ((0, 1), (0, 0))).astype(np.float32)
    return LanguageModel(tuple(lang_counts["lang"].to_pylist()), padded)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, overwriting any that exist.

    ``languages`` lists the selected languages and their proportions, by descending proportion and
    then by name; ``lang_pred`` is the first. ``score`` is the expected proportion of the text in
    that language, so mixed and ambiguous texts score low.

    Each text is classified independently and in full, without a shuffle, and all rows are
    preserved. Texts that are null or have no letters get ``und``, 0 and an empty list, as do all
    texts if the model has no languages.
    """
    return with_fields(docs, _predict_languages(text_col, model))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows where ``identify_languages`` finds a language scoring at least ``min_score``.

    Rows are returned unchanged. The default threshold keeps a text split evenly between two
    languages. If the model has no languages, only texts that are null or have no letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(_LETTER.pattern))
    pred = _predict_languages(text_col, model)
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _predict_languages(text_col: str, model: LanguageModel) -> Column:
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_texts(
        sanitize_text(text_col), lambda: partial(_identify_batch, model=model), schema
    )


def _split_into_spans(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased words as fixed-width byte spans, and the span count per text.

    Each text is zero-padded to a span boundary, which also stops n-grams from crossing texts.
    """
    padded = []
    for text in texts:
        words = b" %b " % b" ".join(
            text.lower().encode().translate(_BLANK_NON_LETTERS).split()
        )
        num_spans = (len(words) + max(NGRAM_ORDERS)) // SPAN_BYTES + 1
        padded.append(words.ljust(num_spans * SPAN_BYTES, b"\0"))
    spans = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, SPAN_BYTES)
    return spans, np.array([len(text) // SPAN_BYTES for text in padded])


def _ngram_buckets(spans: np.ndarray) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets for each block of spans, shaped (order, position in span, span)."""
    data = np.concatenate([np.zeros(3, np.uint8), spans.ravel()])
    last_four_bytes = np.ndarray(spans.shape, ">u4", data, strides=(SPAN_BYTES, 1))
    step = SLICE_SIZE // SPAN_BYTES
    for start in range(0, len(spans), step):
        windows = last_four_bytes[start : start + step].T.astype(np.uint32, order="C")
        buckets = np.stack(
            [windows & np.uint32(256**order - 1) for order in NGRAM_ORDERS]
        )
        buckets *= np.uint32(0x9E3779B1)
        buckets >>= 32 - BUCKET_BITS
        buckets[:, spans[start : start + step].T == 0] = _PADDING
        yield buckets


def _span_likelihoods(spans: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return likelihoods shaped (language, span), relative to each span's most likely language."""
    blocks = [
        sum(
            model.log_likelihoods.take(row, axis=0)
            for order in buckets
            for row in order
        )
        for buckets in _ngram_buckets(spans)
    ]
    log_likelihoods = np.concatenate(blocks).T.astype(np.float64, order="C")
    return np.exp(log_likelihoods - log_likelihoods.max(axis=0))


@dataclass(frozen=True)
class Mixtures:
    """Language mixture models for a batch of texts.

    ``sizes`` is the span count per text. Each span has a weight and a likelihood per language.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def per_text(self, values: np.ndarray | float) -> np.ndarray:
        """Return the weighted sum of ``values`` over each text's spans."""
        return np.add.reduceat(
            values * self.weights, start_offsets(self.sizes), axis=-1
        )

    def step(self, proportions: np.ndarray) -> np.ndarray:
        """Run one EM step on proportions shaped (language, text)."""
        joint = self._joint(proportions)
        expected = self.per_text(joint / joint.sum(axis=0))
        return expected / expected.sum(axis=0)

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the proportions of each text's selected languages, with the log-likelihood."""
        proportions = language_mask / language_mask.sum(axis=0)
        for _ in range(EM_STEPS if language_mask.sum(axis=0).max() > 1 else 0):
            proportions = self.step(proportions)
        return proportions, self.per_text(np.log(self._joint(proportions).sum(axis=0)))

    def select(self) -> np.ndarray:
        """Select each text's languages by penalised likelihood and return their proportions."""
        full_proportions, _ = self.fit(
            np.ones((len(self.likelihoods), len(self.sizes)))
        )
        rank = np.argsort(-full_proportions, axis=0, kind="stable").argsort(axis=0)
        penalty = PENALTY * np.log(SPAN_BYTES * self.per_text(1.0))
        proportions, log_lik = self.fit(rank == 0)
        improving = np.ones(len(self.sizes), bool)
        for max_rank in range(1, len(rank)):
            new_proportions, new_log_lik = self.fit(rank <= max_rank)
            improving &= new_log_lik - log_lik > penalty
            if not improving.any():
                break
            proportions = np.where(improving, new_proportions, proportions)
            log_lik = new_log_lik
        return proportions

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(proportions, self.sizes, axis=1)


def _identify_batch(texts: list[str], model: LanguageModel) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    proportions, expected = np.zeros((2, len(texts), len(labels)))
    valid_indices = [i for i, text in enumerate(texts) if _LETTER.search(text)]
    if valid_indices and model.languages:
        spans, sizes = _split_into_spans([texts[i] for i in valid_indices])
        mixtures = Mixtures(
            _span_likelihoods(spans, model), (spans > 0).mean(axis=1), sizes
        )
        selected = mixtures.select()
        proportions[valid_indices, :-1] = selected.T
        # Smooth with one pseudo-span split across all languages, so short texts stay uncertain.
        expected[valid_indices, :-1] = mixtures.step(
            selected * sizes + 1 / len(selected)
        ).T
    order = np.argsort(-proportions, axis=1, kind="stable")
    proportions = np.take_along_axis(proportions, order, axis=1)
    is_selected = proportions > 0
    top_idx = np.where(is_selected[:, 0], order[:, 0], len(labels) - 1)
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_selected]), proportions[is_selected]], ["lang", "share"]
    )
    scores = expected[np.arange(len(texts)), top_idx]
    return pa.StructArray.from_arrays(
        [labels.take(top_idx), scores, list_array(is_selected.sum(axis=1), entries)],
        ["lang_pred", "score", "languages"],
    )
