"""Utilities for processing texts in size-bounded chunks and caching results per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from carryover.llm.arrays import iter_batch_spans, lengths_to_offsets

CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def iter_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch at text boundaries to limit memory use per chunk."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for span in iter_batch_spans(lengths_to_offsets(sizes), limit):
        yield slice(*span)
        pa.default_memory_pool().release_unused()


def make_text_udf(
    fn_factory: Callable[[], ArrayFunction], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that computes one value per text, treating nulls as empty strings.

    ``fn_factory`` is called once per task and returns the function applied to that task's chunks.
    """

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = fn_factory()
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield process_chunk(texts[chunk].fill_null(""))

    return lambda text: process_batches(text.cast("string"))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying ``data``; inverse of :func:`get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, boundary_predicate: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Tokenize texts and return a flat array of words with each text's offset into it.

    ``boundary_predicate`` marks the bytes to split before and may look one byte ahead. Its result
    is ignored where the lookahead byte belongs to the next text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(boundary_predicate(data), True)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Memoize a function per distinct word, resetting the cache when it exceeds its size limit."""

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        self._words: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > REMEMBERED_BYTES
        ):
            self._words, self._results = unique_words, self._compute(unique_words)
            return self._results.take(encoded.indices)
        cache_indices = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])
