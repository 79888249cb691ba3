"""Store text batches as flat byte arrays and split them into words. Null text is treated as empty.

A word is a maximal run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    count_per_sequence,
    concat_ranges,
    mix_bits,
    slice_by_weight,
)
from cartcast.llm.memory import release_freed_memory

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of about this size so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_bytes(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split texts or hash lists at row boundaries into slices of about ``chunk_bytes``."""
    if pa.types.is_list(texts.type):
        sizes = 8 * texts.value_lengths().to_numpy().astype(np.int64)
    else:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(sizes + 1, chunk_bytes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield the batches in chunks that hold about ``chunk_bytes`` of ``column`` data."""
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch[column], chunk_bytes)
    )
    release_freed_memory()


def chunked_udf(
    func: Callable[..., dict], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a ``schema`` struct.

    ``func`` takes a chunk of each column and returns one array per field.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0], chunk_bytes)
        results = (func(*(column[chunk] for column in columns)) for chunk in chunks)
        combined = pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )
        release_freed_memory()
        return combined

    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it.
    udf = arrow_udf(process_batch, f"struct<{schema}>").asNondeterministic()
    return lambda text, *extra_cols: udf(text_bytes(text), *extra_cols)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a flat array as a zero-copy Arrow binary array with one value per sequence."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class WordOffsets(NamedTuple):
    """The start and end offsets of each word in ``data``, and the bounds of each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def heads(self, length: int = 8) -> np.ndarray:
        """Pack the first ``length`` bytes of each word, at most eight, into an integer."""
        masks = _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        return sliding_uint64(self.data)[self.starts] & masks

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix_bits(self.heads()) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = sliding_uint64(self.data)[self.starts[word_indices] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        tail_blocks = mix_bits(
            mix_bits(tail_blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            tail_blocks, lengths_to_bounds(n_tail_blocks)[:-1]
        )
        return mix_bits(hashes)

    def strings(self) -> pa.Array:
        return binary_array(
            self.data[~is_space(self.data)], lengths_to_bounds(self.ends - self.starts)
        )


class TextBatch(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        texts = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lower(self) -> Self:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        is_upper = in_range(self.data, "A", "Z").view(np.uint8)
        return self._replace(data=self.data + is_upper * np.uint8(32))

    def single_spaced(self) -> Self:
        """Normalize whitespace by joining each text's words with single spaces."""
        words = self.words()
        separators = np.delete(words.ends, words.bounds[words.bounds > 0] - 1)
        data = self.data.copy()
        is_dropped = is_space(self.data)
        data[separators], is_dropped[separators] = ord(" "), False
        cumulative_dropped = lengths_to_bounds(
            count_per_sequence(is_dropped, self.bounds)
        )
        return self._replace(
            data=data[~is_dropped], bounds=self.bounds - cumulative_dropped
        )

    def words(self) -> WordOffsets:
        in_word = np.concatenate(([False], ~is_space(self.data), [False]))
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        is_start[self.bounds], is_end[self.bounds] = (
            in_word[self.bounds + 1],
            in_word[self.bounds],
        )
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end)
        return WordOffsets(
            self.data, starts, ends, np.searchsorted(starts, self.bounds)
        )
