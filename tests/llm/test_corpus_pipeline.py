from collections import Counter

import corpus_pipeline
from matchlens.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    list_scratch_tables,
)


def ids_after_each_stage(spark, docs):
    input_columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, "unused"), name)
        ids[name] = Counter(
            row.doc_id for row in docs.collect() if name != "packing" or row.start == 0
        )
    return ids


def test_each_stage_drops_expected_documents(spark):
    rows = [
        (n, generate_text(200, n, lang), lang, f"source{n % 2}")
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    injected = {
        100: None,
        101: "123 456",
        102: rows[0][1].replace(" ", "  "),
        103: rows[1][1] + " and more",
    }
    ids = ids_after_each_stage(
        spark, documents(spark, [*rows, rows[2], *injected.items()])
    )
    assert ids["language_id"] == Counter([*range(36), 2, 102, 103])
    assert ids["exact_dedup"] == Counter([*range(1, 36), 102, 103])
    assert ids["near_dedup"] == Counter([*range(1, 36), 102])
    assert ids["mixing"][102] == 3
    assert Counter(
        doc_id % 2 for doc_id in ids["mixing"].elements() if doc_id < 36
    ) == {0: 11, 1: 22}
    assert ids["packing"] == ids["mixing"]


def test_all_stages_handle_edge_case_rows(spark):
    ids = ids_after_each_stage(
        spark, documents(spark, [(*row, "aa") for row in make_edge_case_rows()])
    )
    assert ids["packing"] == ids["near_dedup"] and set(ids["packing"].values()) == {1}
    assert {10, 11, None} <= set(ids["packing"]) and not {0, 1, 2, 12} & set(
        ids["packing"]
    )


def test_all_stages_handle_empty_input(spark):
    assert not any(ids_after_each_stage(spark, documents(spark, [])).values())


def test_pipeline_fills_all_but_last_sequence_and_deletes_intermediate_tables(
    spark, small_dir
):
    tables_before = list_scratch_tables(spark)
    lengths = (
        corpus_pipeline.run_pipeline(spark, small_dir)
        .groupBy("sequence_id")
        .sum("length")
        .orderBy("sequence_id")
        .collect()
    )
    assert len(lengths) > 100 and [tuple(row) for row in lengths[:-1]] == [
        (n, 1024) for n in range(len(lengths) - 1)
    ]
    assert [
        table.name.partition("-")[0]
        for table in list_scratch_tables(spark) - tables_before
    ] == ["packing"]
