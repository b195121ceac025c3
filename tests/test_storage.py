"""Tests for commit-based tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchlens.plans import ingest
from matchlens.sources.commits import AppendTable, UpsertTable
from matchlens.sources.seen import SeenKeyIndex
from matchlens.workspace import get_checkpoint_dir, materialize
from tests.builders import make_player, make_player_response
from tests.support import collect_sorted


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    failing_df = spark.range(10, 50, numPartitions=4).filter(
        F.assert_true(F.col("id") < 49, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df)
    table.append(spark.range(2, 3))
    assert collect_sorted(table.read()) == [(0, 0), (1, 0), (2, 1)]


def test_ignores_commits_without_success_marker(spark, tmp_path):
    writer = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "commit-00000000-rows-unfinished"))
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty() and table.next_number() == 0


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, step int", ["id"], commits_per_snapshot=2
    )
    expected = {}
    for step in range(4):
        table.upsert(spark.range(step, step + 2).withColumn("step", F.lit(step)))
        expected |= {step: step, step + 1: step}
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2
    assert collect_sorted(table.read(only=spark.range(1, 2))) == [(1, 1)]


def test_seen_key_index_reads_bounded_number_of_files_as_commits_grow(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint, body string")
    file_counts = []
    for i in range(41):
        seen_keys_df = SeenKeyIndex(table, lambda df: df.select("id")).read()
        file_counts.append(len(seen_keys_df.inputFiles()))
        table.append(
            spark.range(i, i + 1, numPartitions=1).withColumn("body", F.lit("wide"))
        )
    assert max(file_counts) <= 9 and file_counts[40] == 2
    assert collect_sorted(seen_keys_df) == [(i,) for i in range(40)]


def test_stale_response_does_not_overwrite_stored_player(spark, make_tables, tmp_path):
    newer_dir = make_tables(
        player_responses=[
            make_player_response(1, [make_player("a", ["m"], name="New")], minute=9)
        ]
    )
    older_dir = make_tables(
        player_responses=[
            make_player_response(
                2, [make_player("a", name="Old"), make_player("b", name="Late")]
            )
        ]
    )
    ingest.current_players(spark, newer_dir, str(tmp_path))
    players_df = ingest.current_players(spark, older_dir, str(tmp_path))
    assert collect_sorted(players_df.select("playerId", "name", "listed_matches")) == [
        ("a", "New", 1),
        ("b", "Late", 0),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "ids").inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
