"""Language identification by averaged subword embeddings and a linear softmax (Joulin et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    chunk_at_spaces,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    view_values_and_offsets,
    slice_texts_by_bytes,
)
from matchlens.llm.samples import SampleConfig
from matchlens.llm.tables import broadcast_model, limit_arrow_batch_size, text_or_empty

UNDETERMINED = "und"
# Below this calibrated probability, a prediction is more likely to be wrong than right.
MIN_SCORE = 0.5
SAMPLE = SampleConfig(max_documents=2000, max_bytes=16 << 20)

BYTES_AT_ONCE = 1 << 18
BUCKET_BITS = 18
DIMENSIONS = 16
WORDS_PER_PASSAGE = 32
MIN_STEPS = 20_000
EMBEDDING_LEARNING_RATE = 2.0
OUTPUT_LEARNING_RATE = 0.02
CALIBRATION_HOLDOUT_INTERVAL = 8
CALIBRATION_WORDS = (1, 3, 10, 100, 1000)
CALIBRATION_EXAMPLES = 1000

_SPACE_BYTE = 0x20
_LETTERS_ONLY = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)
# Odd hash multipliers, keyed by subword length.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subword hash buckets and their counts for each text.

    A subword is a 2- to 4-byte n-gram of a lower-cased word, including its leading and trailing boundary markers.
    """
    for batch in slice_texts_by_bytes(texts, BYTES_AT_ONCE):
        data, offsets = view_values_and_offsets(
            pc.binary_join_element_wise(" ", pc.utf8_lower(texts[batch]), " ", "")
        )
        data = _LETTERS_ONLY[data]
        is_word_byte = data != _SPACE_BYTE
        within_word = {
            2: is_word_byte[:-1] | is_word_byte[1:],
            3: is_word_byte[1:-1],
            4: is_word_byte[1:-2] & is_word_byte[2:-1],
        }
        key_prefix = parent_indices(offsets).astype(np.uint32) << BUCKET_BITS
        subword = data.astype(np.uint32)
        keys = []
        for length, multiplier in _HASH_MULTIPLIERS.items():
            subword = subword[:-1] << 8 | data[length - 1 :]
            bucket = subword * np.uint32(multiplier) >> (32 - BUCKET_BITS)
            keys.append((key_prefix[: len(bucket)] | bucket)[within_word[length]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        buckets = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.intp)
        counts = counts.astype(np.float32)
        for start, stop in pairwise(
            np.searchsorted(keys >> BUCKET_BITS, np.arange(len(offsets))).tolist()
        ):
            yield buckets[start:stop], counts[start:stop]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over averaged subword embeddings.

    Averaging discards the text length, so logits are scaled by ``sharpness * subwords ** growth``.
    ``min_familiar`` is the minimum fraction of a text's subwords that must have been seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    is_seen: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiar: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count (at least 1), and fraction of subwords seen in training."""
        logits, (subword_counts, seen_counts) = np.zeros(
            (len(texts), len(self.languages))
        ), np.zeros((2, len(texts)))
        chunks, rows = chunk_at_spaces(texts, BYTES_AT_ONCE)
        for row, (buckets, counts) in zip(rows, subword_bags(chunks)):
            logits[row] += counts @ self.embeddings.take(buckets, axis=0) @ self.output
            subword_counts[row] += counts.sum()
            seen_counts[row] += counts @ self.is_seen[buckets]
        subword_counts = np.maximum(subword_counts, 1)
        return (
            logits / subword_counts[:, None],
            subword_counts,
            seen_counts / subword_counts,
        )

    def predict(self, texts: pa.Array, min_score: float = MIN_SCORE) -> pa.StructArray:
        """Return each text's most likely language, its calibrated probability, and a rejection flag."""
        predicted_languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        accepted = False
        has_letter = _has_letter(texts)
        if self.languages:
            logits, subword_counts, seen_fraction = self.evidence(texts)
            probs = _softmax(
                logits * self.sharpness * subword_counts[:, None] ** self.growth
            )
            predicted_languages[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ][has_letter]
            scores[has_letter] = probs.max(axis=1)[has_letter]
            accepted = (scores >= min_score) & (seen_fraction >= self.min_familiar)
        columns = [
            pa.array(predicted_languages, pa.string()),
            pa.array(scores),
            pa.array(~(has_letter & accepted)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def _extract_passages(
    texts: pa.Array, labels: np.ndarray, length: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into passages of up to ``length`` words and return those containing a letter, with their labels."""
    words = pc.ascii_split_whitespace(texts)
    offsets = words.offsets.to_numpy()
    counts = -(-np.diff(offsets) // length)
    text_idx = parent_indices(sizes_to_offsets(counts))
    starts = offsets[text_idx] + length * concat_ranges(np.zeros_like(counts), counts)
    word_lists = pa.ListArray.from_arrays(
        np.append(starts, offsets[-1]).astype(np.int32), words.values
    )
    passages = pc.binary_join(word_lists, " ")
    has_letter = _has_letter(passages)
    return passages.filter(has_letter), labels[text_idx][has_letter]


def _fit_sgd(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Fit the model in place by per-passage SGD on the log loss, decaying the learning rate linearly to zero."""
    passages, labels = _extract_passages(texts, labels, WORDS_PER_PASSAGE)
    order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(-(-MIN_STEPS // len(labels)))]
    )
    embeddings = model.embeddings
    output = model.output
    step = 0
    for epoch in order.reshape(-1, len(labels)):
        for label, (buckets, counts) in zip(
            labels[epoch], subword_bags(passages.take(epoch))
        ):
            weights = counts / counts.sum()
            vectors = embeddings.take(buckets, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ output)
            error[label] -= 1
            error *= 1 - step / len(order)
            embeddings[buckets] = vectors - np.outer(
                weights, EMBEDDING_LEARNING_RATE * (output @ error)
            )
            output -= np.outer(mean, OUTPUT_LEARNING_RATE * error)
            model.is_seen[buckets] = True
            step += 1


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on passages ranging from one word to whole pages."""
    batches = []
    for length in CALIBRATION_WORDS:
        passages, true_labels = _extract_passages(texts, labels, length)
        sample_idx = rng.permutation(len(true_labels))[:CALIBRATION_EXAMPLES]
        batches.append(
            (*model.evidence(passages.take(sample_idx)), true_labels[sample_idx])
        )
    logits, subword_counts, _, true_labels = map(np.concatenate, zip(*batches))

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(logits * scaling[0] * subword_counts[:, None] ** scaling[1])
        # The epsilon caps the loss so that a few mislabelled pages cannot flatten all scores.
        return -np.log(probs[np.arange(len(true_labels)), true_labels] + 1e-3).mean()

    sharpness, growth = min(
        product(np.geomspace(0.02, 4, 24), np.linspace(0, 1, 6)), key=log_loss
    )
    seen_fraction_p5 = np.quantile(model.evidence(texts)[2], 0.05)
    return replace(
        model,
        sharpness=float(sharpness),
        growth=float(growth),
        min_familiar=float(seen_fraction_p5) / 2,
    )


def train_language_model(
    docs: DataFrame, sample: SampleConfig = SAMPLE
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded ``sample`` that is balanced across languages.

    Every eighth document of each language is held out for calibration; if no language has eight documents, the
    training set is used instead. Rows with a null language or no letters are ignored.
    """
    labelled = docs.select(
        text_or_empty(), F.col("lang").cast("string").alias("label")
    ).dropna()
    texts, label_names = sample.fetch(sample.draw(labelled, "text", balanced=True))
    has_letter = _has_letter(texts)
    texts, (languages, labels) = texts.filter(has_letter), np.unique(
        np.array(label_names)[has_letter], return_inverse=True
    )
    rng = np.random.default_rng(sample.seed)
    model = LanguageModel(
        tuple(languages.tolist()),
        np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32),
        np.zeros(1 << BUCKET_BITS, bool),
        rng.standard_normal((DIMENSIONS, len(languages)), np.float32),
    )
    if not model.languages:
        return model
    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        held_out[
            np.flatnonzero(labels == label)[
                CALIBRATION_HOLDOUT_INTERVAL - 1 :: CALIBRATION_HOLDOUT_INTERVAL
            ]
        ] = True
    _fit_sgd(model, texts.filter(~held_out), labels[~held_out], rng)
    calibration_mask = held_out if held_out.any() else ~held_out
    return _calibrate(
        model, texts.filter(calibration_mask), labels[calibration_mask], rng
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, min_score: float
) -> Column:
    limit_arrow_batch_size(spark)
    get_model = broadcast_model(spark, model)

    def predict(texts: pa.Array) -> pa.Array:
        return get_model().predict(texts, min_score)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row, without a shuffle.

    The full text is the only model input. A text is rejected if its score is below ``min_score`` or too few of its
    subwords were seen in training, as with an unknown script. Null texts, texts without letters, and all texts
    scored by a model with no languages are labelled ``und``, scored 0 and rejected. Ties go to the first language
    in code point order. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    predictions = docs.select(
        "doc_id",
        _prediction_column(docs.sparkSession, model, min_score).alias("verdict"),
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    return docs.filter(
        ~_prediction_column(docs.sparkSession, model, min_score)["rejected"]
    )
