"""Document quality classification with attention-based multiple-instance learning.

Passage features cover characters, words, word lengths and repetition. Each document is a bag of
all its passages, which a gated-attention model encodes, weights and scores.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, struct, xxhash64

from creditloom.llm.attention import Bags, GatedAttention, train
from creditloom.llm.batches import batch_by_length, list_array, map_texts
from creditloom.llm.frames import sanitize_text, with_fields
from creditloom.llm.words import WordSplitter, distances_to_previous, window_hashes
from creditloom.runtime import checkpointed

PASSAGE_LENGTH = 512
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 50_000
_SAMPLED_DOCUMENTS_PER_FILE = 2_000

WORD_BUCKETS = 64
LONG_WORD_LENGTH = 15
PHRASE_WORDS = 3

# Feature layout: one bin per ASCII character and one for all other bytes, followed by word hash
# buckets, word length bins and four scalar features.
_BYTE_BINS = 129
N_FEATURES = _BYTE_BINS + WORD_BUCKETS + LONG_WORD_LENGTH + 4


def passages(text: str) -> list[str]:
    """Split text evenly into the fewest passages that fit ``PASSAGE_LENGTH`` (at least one)."""
    num_passages = max(1, math.ceil(len(text) / PASSAGE_LENGTH))
    boundaries = (len(text) * i // num_passages for i in range(num_passages + 1))
    return [text[start:end] for start, end in pairwise(boundaries)]


def extract_passage_features(texts: Sequence[str], splitter: WordSplitter) -> Bags:
    """Extract a feature vector per passage, grouped into one bag per text."""
    passages_by_text = [passages(text) for text in texts]
    sizes = np.array([len(parts) for parts in passages_by_text])
    parts = [part for parts in passages_by_text for part in parts]
    words = splitter.split(parts)
    doc_indices = np.repeat(np.arange(len(texts)), sizes)[words.text]
    phrase_hashes = window_hashes(words.hash, PHRASE_WORDS)
    within_doc = np.flatnonzero(
        doc_indices[: len(phrase_hashes)] == doc_indices[PHRASE_WORDS - 1 :]
    )
    is_repeated_phrase = np.zeros(len(doc_indices), bool)
    is_repeated_phrase[within_doc] = (
        distances_to_previous(phrase_hashes[within_doc], doc_indices[within_doc]) > 0
    )

    def word_histograms(bins: np.ndarray, num_bins: int) -> np.ndarray:
        return _sqrt_normalised_histograms(
            words.text, bins.astype(np.int64), (len(parts), num_bins)
        )

    features = [
        np.concatenate(
            [
                _byte_histograms(batch)
                for batch in batch_by_length(parts, PASSAGE_LENGTH**2)
            ]
        ),
        word_histograms(words.hash % WORD_BUCKETS, WORD_BUCKETS),
        word_histograms(
            np.minimum(words.length, LONG_WORD_LENGTH) - 1, LONG_WORD_LENGTH
        ),
        word_histograms(distances_to_previous(words.hash, words.text) > 0, 2)[:, 1],
        word_histograms(is_repeated_phrase, 2)[:, 1],
        word_histograms(words.is_capitalised, 2)[:, 1],
        np.log([(len(part) + 1) / PASSAGE_LENGTH for part in parts], dtype=np.float32),
    ]
    return Bags(np.column_stack(features), sizes)


def _byte_histograms(parts: Sequence[str]) -> np.ndarray:
    encoded = [part.encode() for part in parts]
    rows = np.repeat(np.arange(len(parts)), [len(part) for part in encoded])
    bins = np.minimum(np.frombuffer(b"".join(encoded), np.uint8), _BYTE_BINS - 1)
    return _sqrt_normalised_histograms(rows, bins, (len(parts), _BYTE_BINS))


def _sqrt_normalised_histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return the square root of each row's normalised histogram, which upweights rare bins."""
    counts = np.bincount(rows * shape[1] + bins, minlength=math.prod(shape)).reshape(
        shape
    )
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> GatedAttention:
    """Train a binary quality classifier on a bounded sample of full, labelled documents.

    Documents are sampled in id-hash order until ``max_documents`` or ``max_passages`` is reached.
    Only their features are collected to the driver, and the model is independent of input
    partitioning. Null ids and labels other than 0 and 1 are ignored, an id with both labels counts
    as 0, and rows are deduplicated. With no labelled documents, the model scores every text 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    id_hash = xxhash64("id", lit(seed))
    sampled_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(F.min(label_col).cast("int").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(id_hash, "id")
        .limit(max_documents)
    )

    def make_extractor() -> Callable[[list[str]], pa.Array]:
        splitter = WordSplitter()

        def extract_packed_features(batch: list[str]) -> pa.Array:
            instances, sizes = extract_passage_features(batch, splitter)
            bags = np.split(instances.astype(np.float16), sizes.cumsum()[:-1])
            return pa.array([bag.tobytes() for bag in bags])

        return extract_packed_features

    features = checkpointed(
        texts.join(broadcast(sampled_labels), "id")
        .select(
            "id", "label", map_texts(col("text"), make_extractor, "binary").alias("bag")
        )
        .distinct()
        .coalesce(max_documents // _SAMPLED_DOCUMENTS_PER_FILE + 1)
        .select(struct(id_hash, xxhash64("bag")).alias("place"), "label", "bag")
    )
    cumulative_window = Window.orderBy("place")
    within_limits = (
        features.select("place", (length("bag") / (2 * N_FEATURES)).alias("passages"))
        .orderBy("place")
        .limit(max_documents)
        .withColumn(
            "before", F.sum("passages").over(cumulative_window) - col("passages")
        )
        .filter(col("before") < max_passages)
    )
    sample = sorted(
        features.join(broadcast(within_limits), "place", "left_semi").collect()
    )
    instances = np.frombuffer(b"".join(row.bag for row in sample), np.float16)
    sizes = np.array([len(row.bag) // (2 * N_FEATURES) for row in sample])
    bags = Bags(instances.reshape(-1, N_FEATURES), sizes)
    return train(bags, np.array([row.label for row in sample]), seed)


def score_quality(
    docs: DataFrame, model: GatedAttention, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

    Existing columns with those names are overwritten. Each text is scored independently and in
    full, without a shuffle, so all rows are preserved and identical texts get the same score. A
    null or empty text is scored as one empty passage.
    """

    def make_scorer() -> Callable[[list[str]], pa.Array]:
        splitter = WordSplitter()

        def score_batch(texts: list[str]) -> pa.Array:
            bags = extract_passage_features(texts, splitter)
            predictions = model.apply(bags)
            attention = list_array(bags.sizes, predictions.attention.astype(np.float32))
            # Round, as the last digits of a matrix product depend on which rows share a batch.
            scores = predictions.probability.round(10)
            return pa.StructArray.from_arrays(
                [scores, attention], ["score", "attention"]
            )

        return score_batch

    scored = map_texts(
        sanitize_text(text_col), make_scorer, "score double, attention array<float>"
    )
    return with_fields(docs, scored)
