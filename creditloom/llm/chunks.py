"""Split texts at boundaries that no token can span, so each distinct chunk is processed once."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditloom.llm.batches import SLICE_SIZE, batch_by_length, text_slices

# Larger slices have a higher share of duplicate chunks, so deduplication saves more work.
CHUNKED_SLICE_SIZE = 2**24


@dataclass(frozen=True)
class Chunker:
    """Splits text before each delimiter in ``marks`` for which ``is_break`` returns true.

    ``is_break`` receives the code points of the preceding characters and of the delimiters.
    """

    marks: str
    is_break: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def cut(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text into chunks that concatenate back to the original."""
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        utf8 = joined.encode() + b" "
        candidates = np.flatnonzero(
            np.isin(code_points, list(map(ord, self.marks)), kind="sort")
        )
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[candidates] = self.is_break(
            code_points[candidates - 1], code_points[candidates]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        buffers = map(pa.py_buffer, (byte_offsets.astype(np.int32), utf8))
        chunks = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets).astype(np.int32), chunks
        )

    def map(
        self, texts: Iterable[str], func: Callable[[list[str]], pa.Array]
    ) -> Iterator[pa.ListArray]:
        """Apply ``func`` to the distinct chunks and yield batches with one result list per text."""
        batches = [self.cut(batch) for batch in batch_by_length(texts, SLICE_SIZE)]
        encoded = pa.chunked_array(
            [batch.values for batch in batches]
        ).dictionary_encode()
        encoded, batch_offsets = encoded.combine_chunks(), [
            batch.offsets for batch in batches
        ]
        del batches
        spans = text_slices(encoded.dictionary) or [slice(0)]
        results = pa.concat_arrays(
            [func(encoded.dictionary[span].to_pylist()) for span in spans]
        )
        remaining = encoded.indices
        for offsets in batch_offsets:
            num_chunks = offsets[-1].as_py()
            yield pa.ListArray.from_arrays(
                offsets, results.take(remaining[:num_chunks])
            )
            remaining = remaining[num_chunks:]
