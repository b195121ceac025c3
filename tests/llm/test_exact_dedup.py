import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matchlens.llm import jobs, jobs_sql
from matchlens.llm.exact_dedup import (
    STATE_STORE_CONF,
    StreamingDeduplicator,
    drop_exact_duplicates,
    find_exact_copies,
)
from matchlens.sources.commits import AppendTable
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    run_sql,
    list_scratch_tables,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return sort_rows(
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def append_documents(spark, path, rows):
    documents(spark, rows, 1).select("doc_id", "text").write.mode("append").parquet(
        str(path)
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.exact_copies(spark, medium_dir), run_sql(jobs_sql.EXACT_COPIES, medium_dir)
    )


def test_handles_edge_case_rows_and_hot_key(spark):
    rows = make_edge_case_rows() + [
        (100 + i, "the same" + " " * (i % 3) + "text") for i in range(300)
    ]
    assert sort_rows(
        find_exact_copies(documents(spark, rows)).drop("first_id").collect()
    ) == brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(documents(spark, [])).count() == 0


def test_dedup_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (3, "c"),
            (3, "c"),
            (3, "e"),
            (4, None),
            (5, " "),
            (None, "d"),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        [(2,), (3,), (3,), (5,), (None,)]
    )


def test_plain_scan_streams_in_place_and_filtered_scan_uses_landing_dir(
    spark, tmp_path
):
    def list_landing_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob(
                "*/exact-copies-*/landing"
            )
        )

    append_documents(spark, tmp_path / "a table", [(1, "a"), (2, "a")])
    docs = spark.read.parquet(str(tmp_path / "a table"))
    dirs_before = list_landing_dirs()
    assert [row.doc_id for row in drop_exact_duplicates(docs).collect()] == [1]
    assert [
        row.doc_id for row in drop_exact_duplicates(docs.filter("doc_id > 1")).collect()
    ] == [2]
    assert find_exact_copies(docs).count() == 2 and list_landing_dirs() == dirs_before
    assert (
        find_exact_copies(docs.filter("doc_id > 1")).count() == 1
        and list_landing_dirs() > dirs_before
    )


def test_batch_cleans_up_scratch_tables(spark, tmp_path):
    append_documents(spark, tmp_path / "source", [(1, "a"), (2, "a")])
    tables_before = list_scratch_tables(spark)
    job = StreamingDeduplicator(
        spark, str(tmp_path / "source"), str(tmp_path / "job")
    ).catch_up()
    assert job.decisions().count() == 2 and list_scratch_tables(spark) == tables_before


def test_state_survives_restarts_and_hash_collisions_are_resolved_by_content(
    spark, tmp_path
):
    def colliding_digest(text):
        return F.length(text).cast("string").cast("binary")

    source_dir, seen_rows = tmp_path / "new files", []
    for rows in (
        [(5, "abc"), (6, "xyz"), (7, "long one")],
        [(1, "a b c"), (2, "x yz"), (3, "uvw")],
    ):
        append_documents(spark, source_dir, rows)
        seen_rows += rows
        job = StreamingDeduplicator(
            spark, str(source_dir), str(tmp_path / "job"), digest=colliding_digest
        )
        decisions = job.catch_up().decisions()
        assert sort_rows(row[:4] for row in decisions.collect()) == [
            row[:4] for row in brute_force(seen_rows)
        ]
    assert decisions.filter("doc_id = 1").select("keep_id", "first_id").first() == (
        1,
        5,
    )

    state = spark.read.format("statestore").load(str(tmp_path / "job" / "state"))
    assert sorted(row.value[0].doc_id for row in state.collect()) == [5, 7]
    assert list((tmp_path / "job" / "state").rglob("*.changelog"))
    assert all(spark.conf.get(conf_key, None) is None for conf_key in STATE_STORE_CONF)


@pytest.mark.parametrize("after_commit", [False, True])
def test_retrying_failed_batch_is_idempotent(
    spark, tmp_path, monkeypatch, after_commit
):
    rows = [(1, "a"), (2, "a "), (3, "b")]
    original_append = AppendTable.append
    append_documents(spark, tmp_path / "source", rows)
    job = StreamingDeduplicator(spark, str(tmp_path / "source"), str(tmp_path / "job"))

    def failing_append(*args):
        if after_commit:
            original_append(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", failing_append)
        job.catch_up()
    assert sort_rows(
        job.catch_up().decisions().drop("first_id").collect()
    ) == brute_force(rows)
