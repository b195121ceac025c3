"""Helpers for processing Arrow batches within a task.

Ragged arrays are stored as flat values plus offsets: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
ROW_BYTES = 512


class DictionaryEncodedWords(NamedTuple):
    """Words from a batch of texts, encoded as indices into a dictionary of distinct words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets using a prefix sum."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values of each item. Empty items sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged integer array to an ``array<int>`` column."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged numeric array into a binary column, which Spark stores and shuffles with no per-element cost."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def view_values_and_offsets(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``dtype`` view of a string or binary column's bytes, plus offsets. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Slice at text boundaries so memory usage scales with ``max_bytes`` or the longest text, not the batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches with :func:`slice_texts_by_bytes`, releasing unused memory after each slice."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
        # NumPy and the tokenizers allocate from the system heap, which a reused worker would otherwise retain.
        pa.system_memory_pool().release_unused()


def chunk_at_spaces(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts just before spaces into chunks of about ``chunk_bytes``. Return the chunks and their text indices."""
    data, offsets = view_values_and_offsets(texts)
    num_splits = np.maximum(np.diff(offsets) - 1, 0) // chunk_bytes
    text_indices = parent_indices(sizes_to_offsets(num_splits + 1))
    starts = offsets[text_indices] + chunk_bytes * concat_ranges(
        np.zeros_like(num_splits), num_splits + 1
    )
    is_boundary = starts == offsets[text_indices]
    for i in np.flatnonzero(~is_boundary):
        is_space = data[starts[i] : offsets[text_indices[i] + 1]][:chunk_bytes] == ord(
            " "
        )
        starts[i], is_boundary[i] = starts[i] + is_space.argmax(), is_space.any()
    return (
        to_binary_array(data, np.append(starts[is_boundary], len(data))).view(
            pa.string()
        ),
        text_indices[is_boundary],
    )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
