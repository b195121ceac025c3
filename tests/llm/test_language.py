import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlens.llm import jobs, language
from matchlens.llm.language import (
    drop_unidentified,
    identify_languages,
    subword_bags,
    train_language_model,
)
from matchlens.llm.samples import SampleConfig
from matchlens.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    list_scratch_tables,
)
from tests.support import physical_plan

LABELLED_DOCS = [
    (100 + seed, generate_text(60, seed, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 16)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [*LABELLED_DOCS, (1, None, "zz"), (2, "12 34", "zz"), (3, "word", None)],
        )
    )


def test_subwords_are_independent_of_other_texts_in_batch():
    def get_bags(texts):
        return [
            (buckets.tolist(), counts.tolist())
            for buckets, counts in subword_bags(pa.array(texts))
        ]

    assert get_bags(EDGE_CASE_TEXTS[1:]) == [
        get_bags([text])[0] for text in EDGE_CASE_TEXTS[1:]
    ]
    assert get_bags(["Éa, 12 b!"]) == get_bags(["b éa"])
    assert sum(get_bags(["abc"])[0][1]) == 4 + 3 + 2


def test_evidence_is_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array([*EDGE_CASE_TEXTS[1:], generate_text(300, 1, "cc"), ""])
    expected = model.evidence(texts)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 7)
    assert all(
        np.allclose(*pair, atol=1e-4) for pair in zip(model.evidence(texts), expected)
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (50, "1234 ?! 🙂"), (51, "совсем другой язык " * 9)]
    rows.append((52, f"{generate_text(9, 1)} {generate_text(900, 2, 'cc')}"))
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).collect()
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert model.languages == tuple(SYLLABLES) and len(predictions) == len(rows)
    assert {
        doc_id for doc_id, prediction in by_id.items() if prediction == ("und", 0, True)
    } == {0, 1, 2, 50}
    assert by_id[10] == ("aa", pytest.approx(1), False) and by_id[11] == by_id[12]
    assert by_id[51][0] in SYLLABLES and by_id[51][2]
    assert by_id[52][0] == "cc"
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns
    assert sort_rows(identified.select("doc_id").collect()) == sort_rows(
        (row.doc_id,) for row in predictions if not row.rejected
    )


def test_model_is_independent_of_row_order_and_partitioning(spark):
    model_a, model_b = (
        train_language_model(documents(spark, LABELLED_DOCS[::step], 3 + step))
        for step in (1, -1)
    )
    assert (
        model_a.embeddings == model_b.embeddings
    ).all() and model_a.sharpness == model_b.sharpness


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert sort_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model).collect()
    ) == [(1, "und", 0, True)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(5000).select(
        F.lpad(F.greatest("id", F.lit(1500)).cast("string"), 10, "0").alias("text"),
        F.when(F.col("id") < 4990, "common").otherwise("rare").alias("label"),
    )
    row_limited = SampleConfig(100, 10**6)
    byte_limited = SampleConfig(100, 250)
    texts, labels = row_limited.fetch(row_limited.draw(df, "text", balanced=True))
    assert 50 < len(set(texts)) == len(labels) <= 100 and labels.count("rare") == 10
    assert len(byte_limited.fetch(byte_limited.draw(df, "text"))[1]) == 25


def test_sampling_long_texts_avoids_single_partition(spark):
    df = spark.range(200).selectExpr(
        "lpad(string(id), 50000, 'x') AS text", "1 AS label"
    )
    config = SampleConfig(100, 120_000)
    tables_before = list_scratch_tables(spark)
    sampled = config.draw(df, "text")
    assert not re.search("TakeOrdered|SinglePartition", physical_plan(sampled))
    assert config.fetch(sampled)[0].to_pylist() == [
        row.text for row in sampled.orderBy("draw").take(3)
    ]
    assert list_scratch_tables(spark) == tables_before


def test_single_word_scores_are_calibrated(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    trained_model = train_language_model(docs.where("doc_id % 2 = 0"))
    test_rows = docs.where("doc_id % 2 = 1").collect()
    words, labels = zip(
        *(
            (word, row.lang)
            for row in test_rows
            for word in row.text.split()[::60]
            if word.isalpha()
        )
    )
    predictions = trained_model.predict(pa.array(words))
    is_correct = np.array(predictions.field("lang_pred").to_pylist()) == labels
    is_rejected = np.array(predictions.field("rejected").to_pylist())
    assert abs(predictions.field("score").to_numpy().mean() - is_correct.mean()) < 0.05
    assert is_correct[is_rejected].mean() < is_correct[~is_rejected].mean()


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = pd.read_parquet(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    results = (
        jobs.document_languages(spark, medium_dir)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert (results["lang_pred"] == results["lang"]).mean() >= 0.98 and results[
        "rejected"
    ].mean() <= 0.01
