"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**18

Item = TypeVar("Item")

# Returns one result per input text, as a single array or an iterator of consecutive arrays.
TextFunction = Callable[[list[str]], pa.Array | Iterator[pa.Array]]


def batch_by_length(items: Iterable[Item], target_size: int) -> Iterator[list[Item]]:
    """Batch consecutive items, ending each batch once its total length reaches ``target_size``."""
    batch, total_length = [], 0
    for item in items:
        batch.append(item)
        total_length += len(item)
        if total_length >= target_size:
            yield batch
            batch, total_length = [], 0
    if batch:
        yield batch


def slices_by_length(lengths: np.ndarray, target_size: int = SLICE_SIZE) -> list[slice]:
    """Return row slices with a total length of about ``target_size`` each. Rows are never split."""
    starts = np.flatnonzero(
        np.diff(start_offsets(lengths) // target_size, prepend=-1)
    ).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(lengths)])
    ]


def text_slices(texts: pa.Array, target_size: int = SLICE_SIZE) -> list[slice]:
    """Return slices of ``texts`` of about ``target_size`` bytes each.

    The default is small enough to allocate arrays with several elements per character.
    """
    return slices_by_length(pc.binary_length(texts).to_numpy(), target_size)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(np.sum(lengths)) - np.repeat(start_offsets(lengths), lengths)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a ``ListArray`` by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def map_texts(
    text: Column,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a function to slices of non-null ``text``. ``func_factory`` builds it once per task."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for row_slice in text_slices(batch, slice_size):
                results = func(batch[row_slice].to_pylist())
                yield from [results] if isinstance(results, pa.Array) else results
        # The worker outlives the task, and would otherwise keep its largest buffers while idle.
        pa.default_memory_pool().release_unused()

    return process_batches(text)
