"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchlens.llm.batches import (
    to_binary_array,
    to_list_array,
    hash_strings,
    sizes_to_offsets,
    concat_ranges,
    view_values_and_offsets,
)

# The dtype of token ids in binary output columns.
ID_TYPE = np.dtype("<u4")
ENCODE_SLICE_BYTES = 1 << 20
MEMORY_BYTES = 30 << 20
MEMORY_SLOTS = 1 << 22
WORDS_PER_CALL = 1000
# Synthetic text covering the word boundaries that tokenizers handle differently.
_PROBE_TEXT = (
    "It's  of the end.\nNext line,\n\n 12 345 \t x; a.b 'll  (é) größer\r\n-- y   z \n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space or newline that follows a visible character, or a period or comma that follows a-z."""
    data, offsets = view_values_and_offsets(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class _RaggedBuffer:
    """An append-only ragged integer array that grows in place to avoid full copies. Index 0 is an empty list."""

    def __init__(self, kind: np.dtype):
        self._kind = np.dtype(kind)
        self._values = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int32).tobytes())

    @property
    def nbytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append lists and return their indices."""
        first_idx = len(np.frombuffer(self._offsets, np.int32)) - 1
        self._offsets += (
            (len(self._values) // self._kind.itemsize + offsets[1:])
            .astype(np.int32)
            .tobytes()
        )
        self._values += values.astype(self._kind).tobytes()
        return first_idx + np.arange(len(offsets) - 1)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a copy of the lists at ``indices`` as (values, offsets)."""
        offsets = np.frombuffer(self._offsets, np.int32)
        starts = offsets[indices]
        sizes = offsets[indices + 1] - starts
        return np.frombuffer(self._values, self._kind)[
            concat_ranges(starts, sizes)
        ], sizes_to_offsets(sizes)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, using a per-word cache.

    Caching is only valid if the tokenizer already splits on word boundaries. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._forget()
        self._by_word = self._splits_between_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if not self._by_word:
            id_lists = self._encode_each(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        words, word_offsets = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        id_lists = self._recall(dict_array.dictionary).take(dict_array.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._known, self._known_ids = _RaggedBuffer(np.uint8), _RaggedBuffer(
            self._id_type
        )
        self._place_by_hash = np.zeros(MEMORY_SLOTS, np.int32)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses. Hash collisions count as misses."""
        if self._known.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            self._forget()
        slots = hash_strings(words) % len(self._place_by_hash)
        indices = self._place_by_hash[slots]
        cached_words = to_binary_array(*self._known.take(indices)).view(pa.string())
        is_miss = pc.not_equal(cached_words, words).to_numpy(zero_copy_only=False)
        new_words = words.filter(is_miss)
        ids = self._encode_each(new_words)
        self._known_ids.extend(ids.values.to_numpy(), ids.offsets.to_numpy())
        self._place_by_hash[slots[is_miss]] = indices[is_miss] = self._known.extend(
            *view_values_and_offsets(new_words)
        )
        return to_list_array(*self._known_ids.take(indices))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = (
                texts[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    sizes_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)

    def _splits_between_words(self) -> bool:
        if self._tokenizer.pre_tokenizer is None:
            return False
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probe = pa.array([_PROBE_TEXT])
        words, _ = _pretokenize(probe)
        same_split_count = len(split(_PROBE_TEXT)) == sum(
            len(split(word)) for word in words.to_pylist()
        )
        return (
            same_split_count
            and self._encode_each(probe).values == self._encode_each(words).values
        )


class BroadcastTokenizer:
    """A tokenizer that is read once on the driver and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast((tokenizer_json, {}))

    def encoder(self, specials_as_text: bool = False) -> Encoder:
        """Return this worker's encoder. It shares the broadcast's lifetime, so its cache is reused across tasks."""
        tokenizer_json, encoders = self._shared.value
        if specials_as_text not in encoders:
            encoders[specials_as_text] = Encoder(tokenizer_json, specials_as_text)
        return encoders[specials_as_text]

    def id_type(self, *extra_ids: int) -> np.dtype:
        """Return little-endian uint16 if all vocabulary ids and ``extra_ids`` fit, otherwise uint32."""
        return np.dtype("<u2") if max(self.size - 1, *extra_ids) < 1 << 16 else ID_TYPE
