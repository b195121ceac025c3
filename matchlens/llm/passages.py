"""Split texts into passages and extract features that need no language-specific word lists."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlens.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    view_values_and_offsets,
    mix_bits,
    split_words,
)

WORDS_PER_PASSAGE = 64
WORD_BUCKETS = 32
LONG_WORD_LENGTH = 16

_BYTE_CLASSES = [
    b" ",
    b"\t\n\v\f\r",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
    bytes(range(0x100)),
]
_BYTE_TO_CLASS = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
NUM_FEATURES = len(_BYTE_CLASSES) + WORD_BUCKETS + LONG_WORD_LENGTH + 5


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True for each key that occurs earlier in the array."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _normalized_histograms(
    values: np.ndarray, bins: int, passage_idx: np.ndarray, num_passages: int
) -> np.ndarray:
    counts = np.bincount(
        passage_idx * bins + values, minlength=num_passages * bins
    ).reshape(num_passages, bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with :data:`NUM_FEATURES` features per passage, and the passage count of each text.

    Each text is split evenly into passages of up to 64 words; a text without words is one passage. The features
    are normalized histograms of byte classes, hashed words and word lengths; the fractions of words that repeat the
    previous word, an earlier word in the passage, or an earlier trigram in the text; and the passage and text lengths.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    text_idx = parent_indices(words.offsets)
    counts = np.maximum(-(-lengths // WORDS_PER_PASSAGE), 1)
    first_passages = sizes_to_offsets(counts)[:-1]
    num_passages = int(counts.sum())
    passage_idx = (
        first_passages[text_idx]
        + (np.arange(len(text_idx)) - words.offsets[text_idx])
        * counts[text_idx]
        // lengths[text_idx]
    )
    passage_lengths = np.bincount(passage_idx, minlength=num_passages)

    data, byte_offsets = view_values_and_offsets(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    after_boundary = np.concatenate([[True], byte_classes <= 1])
    after_boundary[byte_offsets] = True
    word_starts = np.append(
        np.flatnonzero(after_boundary[:-1] & (byte_classes > 1)), len(data)
    )
    passage_offsets = word_starts[sizes_to_offsets(passage_lengths)]
    passage_offsets[first_passages] = byte_offsets[:-1]

    hashes = words.hashes()
    lagged = [
        np.where(
            np.arange(len(hashes)) - words.offsets[text_idx] >= n, np.roll(hashes, n), 0
        )
        for n in (1, 2)
    ]
    trigrams = mix_bits(mix_bits(lagged[1]) + lagged[0]) + hashes
    repetition_masks = [
        hashes == lagged[0],
        _is_duplicate(hashes + passage_idx.astype(np.uint64)),
        _is_duplicate(trigrams + text_idx.astype(np.uint64)),
    ]
    word_lengths = np.minimum(
        pc.utf8_length(words.distinct).to_numpy(), LONG_WORD_LENGTH
    )[words.codes]
    frequencies = [
        _normalized_histograms(
            byte_classes,
            len(_BYTE_CLASSES),
            parent_indices(passage_offsets),
            num_passages,
        ),
        _normalized_histograms(
            (hashes % WORD_BUCKETS).astype(np.int64),
            WORD_BUCKETS,
            passage_idx,
            num_passages,
        ),
        _normalized_histograms(
            np.maximum(word_lengths - 1, 0), LONG_WORD_LENGTH, passage_idx, num_passages
        ),
        *(
            _normalized_histograms(mask, 2, passage_idx, num_passages)[:, 1]
            for mask in repetition_masks
        ),
    ]
    log_lengths = np.log1p([passage_lengths, np.repeat(lengths, counts)]).T
    return (
        np.column_stack([np.sqrt(np.column_stack(frequencies)), log_lengths]).astype(
            np.float32
        ),
        counts,
    )
