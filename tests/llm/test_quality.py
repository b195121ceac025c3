import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchlens.llm import jobs
from matchlens.llm.passages import NUM_FEATURES, extract_passage_features
from matchlens.llm.quality import QualityModel, fit, score_quality, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)


def make_text_with_spam(seed, num_passages, spam_index):
    """Generate clean text with the passage at `spam_index` replaced by synthetic spam."""
    passages = [generate_text(64, 1000 * seed + index) for index in range(num_passages)]
    passages[spam_index] = "BUY!! $$$ " * 32
    return " ".join(passages)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, NUM_FEATURES))
    counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    model = QualityModel.untrained(features, rng)
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)

    def perturbed_loss(name, delta):
        model.weights[name] += delta
        scores = model.forward(features, counts).scores
        model.weights[name] -= delta
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, counts, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            perturbed_loss(name, delta) - perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(129, 1),
        "",
        generate_text(129, 1),
        " ",
    ]
    batch_features, counts = extract_passage_features(pa.array(texts))
    assert counts.tolist() == [1] * 9 + [3, 1, 3, 1]
    assert (
        batch_features
        == np.concatenate(
            [extract_passage_features(pa.array([text]))[0] for text in texts]
        )
    ).all()


def test_attention_locates_spam_passage_from_document_labels():
    rng = random.Random(1)
    texts = [generate_text(64 * 8, seed) for seed in range(60)] + [
        make_text_with_spam(seed, 8, rng.randrange(8)) for seed in range(60)
    ]
    model = fit(pa.array(texts), np.repeat([1.0, 0.0], 60), seed=1)
    output = model.forward(
        *extract_passage_features(
            pa.array([make_text_with_spam(99, 20, 19), generate_text(64 * 20, 99)])
        )
    )
    assert output.attention[:20].argmax() == 19 and output.attention[19] > 0.5
    assert output.scores[0] < 0.3 and output.scores[1] > 0.7


def test_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (
            100 + seed,
            make_text_with_spam(seed, 1, 0) if seed % 2 else generate_text(64, seed),
        )
        for seed in range(20)
    ]
    labels = [(100 + seed, 1 - seed % 2) for seed in range(18)]
    labels += [(100, 1), (0, 0), (3, None), (4, 7), (None, 1), (555, 0)]
    docs_df = documents(spark, rows)
    scored = score_quality(
        docs_df, train_quality_model(docs_df, make_labels_df(spark, labels))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert scores[0] == pytest.approx(scores[1]) and scores[11] == pytest.approx(
        scores[12]
    )
    assert scores[119] < 0.3 and scores[118] > 0.7


def test_training_examples_are_deduplicated_by_doc_id(spark):
    rows = [
        (seed, make_text_with_spam(seed, 1, 0) if seed % 2 else generate_text(64, seed))
        for seed in range(8)
    ]
    labels_df = make_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(8)])
    rows_with_duplicates = [*rows, *[rows[0]] * 3000, (0, None)]
    expected, actual = (
        train_quality_model(documents(spark, table), labels_df)
        for table in (rows, rows_with_duplicates)
    )
    assert all(
        (expected.weights[name] == actual.weights[name]).all()
        for name in expected.weights
    )


def test_empty_labels_or_documents(spark):
    docs_df = documents(spark, [(1, "some text")])
    model = train_quality_model(docs_df, make_labels_df(spark, []))
    assert dict(score_quality(docs_df, model).collect()) == {1: 0.5}
    assert score_quality(documents(spark, []), model).count() == 0


def test_job_has_high_per_class_recall_on_held_out_labels(spark, medium_dir):
    predictions = (
        jobs.quality_scores(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    )
    held_out = predictions[predictions["held_out"]]
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9
