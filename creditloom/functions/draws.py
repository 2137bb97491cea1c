"""Deterministic random sampling based on a hash of each row's key.

``rand`` and ``randomSplit`` depend on how rows are partitioned, so a rerun or a retried task could
change a lending decision. These functions hash the key instead. The hash is salted with
``purpose``, so draws for different purposes are independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

from creditloom.domain import SEED
from creditloom.functions.predicates import in_any_segment, is_labelled

TRAIN = "train"
TEST = "test"

DOUBLE_BITS = 53


def uniform(key: Column, purpose: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from the high bits of the key's hash."""
    key_hash = xxhash64(lit(f"{purpose}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def random_flag(
    key: Column, probability: Column | float, purpose: str, seed: int = SEED
) -> Column:
    """Return true with the given probability, which may vary by row."""
    return uniform(key, purpose, seed) < probability


def weighted_choice(
    key: Column, weights: Mapping[str | int, float], purpose: str, seed: int = SEED
) -> Column:
    """Sample one key of ``weights`` with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("Weights must not be negative, and one must be positive.")
    draw = uniform(key, purpose, seed)
    *choices, last = weights
    bounds = accumulate(weights.values())
    return coalesce(
        *(when(draw < bound / total, choice) for choice, bound in zip(choices, bounds)),
        lit(last),
    )


def holdout(test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Assign labelled borrowers in a known segment to 'train' or 'test'. Other rows get null."""
    is_test = random_flag(col("borrower_id"), test_fraction, "holdout", seed)
    return when(in_any_segment() & is_labelled(), when(is_test, TEST).otherwise(TRAIN))


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each borrower to a cross-validation fold from 1 to ``n_folds``."""
    return weighted_choice(
        col("borrower_id"), dict.fromkeys(range(1, n_folds + 1), 1), "fold", seed
    )
