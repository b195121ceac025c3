"""A quality classifier that learns to weight passages from document-level labels.

This is multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_texts_by_bytes,
)
from matchlens.llm.passages import NUM_FEATURES, extract_passage_features
from matchlens.llm.samples import SampleConfig
from matchlens.llm.tables import broadcast_model, select_id_and_text

SAMPLE = SampleConfig(max_documents=5000, max_bytes=24 << 20)
HIDDEN_DIM = 32
ATTENTION_DIM = 16
TRAINING_STEPS = 1200
DOCUMENTS_PER_STEP = 32
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.003
# Floor the standard deviation to avoid amplifying low-variance features, and clip z-scores so no feature dominates.
MIN_STDDEV = 0.1
MAX_Z_SCORE = 6


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Activations(NamedTuple):
    """Outputs of a forward pass. ``pooled`` and ``scores`` have one row per document, the others one per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and the weights of the encoder, attention and output layers."""

    centre: np.ndarray
    deviation: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> "QualityModel":
        """Initialize a model with standardization fitted to ``features``. It scores every document 0.5."""
        shapes = {
            "encoder": (NUM_FEATURES, HIDDEN_DIM),
            "content": (HIDDEN_DIM, ATTENTION_DIM),
            "gate": (HIDDEN_DIM, ATTENTION_DIM),
        }
        shapes["attention"] = (ATTENTION_DIM,)
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(HIDDEN_DIM),
            "output": np.zeros(HIDDEN_DIM),
            "output_bias": np.zeros(1),
        }
        features = features if len(features) else np.zeros((1, NUM_FEATURES))
        return cls(
            features.mean(axis=0, dtype=float),
            np.maximum(features.std(axis=0), MIN_STDDEV),
            weights,
        )

    def forward(self, features: np.ndarray, counts: np.ndarray) -> Activations:
        """Encode every passage, attention-pool the ``counts`` passages of each document, and score the result."""
        weights = self.weights
        offsets = sizes_to_offsets(counts)
        starts = offsets[:-1]
        doc_idx = parent_indices(offsets)
        inputs = np.clip(
            (features - self.centre) / self.deviation, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[doc_idx])
        attention /= np.add.reduceat(attention, starts)[doc_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the documents' mean log loss with respect to each weight."""
        weights = self.weights
        doc_idx = parent_indices(sizes_to_offsets(counts))
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            features, counts
        )
        grad_logit = (scores - labels) / len(labels)
        weighted_grad = grad_logit[doc_idx] * attention
        grad_energy = weighted_grad * ((encoded - pooled[doc_idx]) @ weights["output"])
        grad_product = np.outer(grad_energy, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = (
            np.outer(weighted_grad, weights["output"]) + grad_via_attention
        ) * (1 - encoded**2)
        return {
            "encoder": inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_energy @ (content * gate),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        return np.concatenate(
            [
                [],
                *(
                    self.forward(*extract_passage_features(texts[chunk])).scores
                    for chunk in slice_texts_by_bytes(texts)
                ),
            ]
        )


def fit(texts: pa.Array, labels: np.ndarray, seed: int) -> QualityModel:
    """Train with Adam (Kingma and Ba, 2015) on random mini-batches of documents."""
    rng = np.random.default_rng(seed)
    if not len(texts):
        return QualityModel.untrained(np.zeros((0, NUM_FEATURES)), rng)
    features, counts = map(
        np.concatenate,
        zip(
            *(
                extract_passage_features(texts[chunk])
                for chunk in slice_texts_by_bytes(texts)
            )
        ),
    )
    model = QualityModel.untrained(features, rng)
    starts = sizes_to_offsets(counts)
    first_moments = dict.fromkeys(model.weights, 0.0)
    second_moments = dict.fromkeys(model.weights, 0.0)
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=DOCUMENTS_PER_STEP)
        batch_features = features[concat_ranges(starts[batch_idx], counts[batch_idx])]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(
            batch_features, counts[batch_idx], labels[batch_idx]
        ).items():
            gradient += WEIGHT_DECAY * model.weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            model.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample: SampleConfig = SAMPLE,
) -> QualityModel:
    """Train on a bounded ``sample`` of the documents labelled 0 or 1 in ``label_col``, joined on ``doc_id``.

    Other labels, including null, and labels of unknown documents are ignored. With no valid labels, all scores are 0.5.
    Rows that share an id form one example, using the last of their texts in code point order.
    """
    docs = select_id_and_text(docs)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sampled = sample.first(
        sample.draw(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "doc_id"
        )
    )
    examples = (
        docs.join(F.broadcast(sampled), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    texts, targets = sample.fetch(examples)
    return fit(texts, np.array(targets, float), sample.seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, without a shuffle.

    The score depends only on the text and uses all its passages. A null text is scored as an empty one. Null ids and
    duplicate rows pass through, and other columns are ignored.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(get_model().score(texts))

    return select_id_and_text(docs).select(
        "doc_id", F.arrow_udf(score, "double")("text").alias("score")
    )
