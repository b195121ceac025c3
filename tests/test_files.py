"""Job outputs round-trip, and file-based inputs yield the same rows as the equivalent tables."""

import csv
import json
from pathlib import Path

from pyspark.sql import functions as F

from matchlens.functions.values import is_active, is_squad
from matchlens.operators import features
from matchlens.operators.history import get_player_history
from matchlens.plans import datasets, ingest, players
from matchlens.schema import PLAYER_KEY, STATISTICS
from matchlens.sources.players import open_player_table
from matchlens.sources.population_files import read_population_folder
from matchlens.sources.reports import read_reports
from matchlens.sources.tables import Tables
from matchlens.sources.training_files import read_training_documents
from tests.support import assert_same_rows, collect_sorted

VALUE_COLUMNS = ["playerId", *STATISTICS]


def write_files(files_df, folder: Path, suffix: str) -> str:
    for row in files_df.collect():
        (folder / f"{row.file_id}.{suffix}").write_bytes(row.content.encode())
    return str(folder)


def test_each_response_is_written_unchanged_to_exactly_one_partition(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "responses")
    rejected_df = ingest.quarantine_bad_responses(spark, odd_dir, output_dir)
    for source in ("leaderboard", "player", "match"):
        responses_df = Tables(spark, odd_dir)[f"{source}_responses"]
        written_df = spark.read.parquet(output_dir).filter(F.col("source") == source)
        assert_same_rows(written_df.select(responses_df.columns), responses_df)
    assert (
        spark.read.parquet(f"{output_dir}/verdict=usable")
        .join(rejected_df, ["source", "response_id"])
        .isEmpty()
    )


def test_match_documents_preserve_raw_body(spark, odd_dir):
    documents_df = ingest.read_match_documents(spark, odd_dir, with_body=True).select(
        "response_id", "body"
    )
    assert documents_df.exceptAll(
        Tables(spark, odd_dir)["match_responses"].select(documents_df.columns)
    ).isEmpty()


def test_player_history_can_be_built_from_written_tables(spark, odd_dir, tmp_path):
    participants_df = ingest.match_participants(spark, odd_dir)
    ingest.current_players(spark, odd_dir, str(tmp_path))
    active_df = participants_df.filter(
        is_squad(F.col("gameMode"))
        & is_active(F.col("damageDealt"), F.col("timeSurvived"))
    )
    history_df = get_player_history(
        open_player_table(spark, str(tmp_path)).read().select(*PLAYER_KEY, "match_ids"),
        active_df.drop("platform"),
    )
    assert_same_rows(history_df, players.player_history(spark, odd_dir))


def test_reads_training_files_from_folder(spark, odd_dir, tmp_path, caplog):
    folder = write_files(Tables(spark, odd_dir)["training_files"], tmp_path, "json")
    participants_df = features.flatten_participants(
        read_training_documents(spark, folder), 0
    )
    assert "training files that do not parse" in caplog.text
    assert_same_rows(
        participants_df.select("pos", *VALUE_COLUMNS),
        ingest.read_training_files(spark, odd_dir).select("pos", *VALUE_COLUMNS),
    )
    assert participants_df.select("doc_id", "pos").distinct().count() == 12


def test_training_documents_round_trip_as_trainer_input(spark, odd_dir, tmp_path):
    training_df = datasets.build_training_documents(spark, odd_dir, str(tmp_path))
    input_dfs = (
        read_training_documents(spark, f"{tmp_path}/{cohort}")
        for cohort in ("normal", "banned")
    )
    assert_same_rows(
        features.label_participants(*input_dfs).select(
            "banned", F.col("doc_id").alias("match_id"), *VALUE_COLUMNS
        ),
        training_df.select("banned", "match_id", *VALUE_COLUMNS),
    )
    lines = [
        line
        for path in tmp_path.glob("*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert [sorted(json.loads(line)) for line in lines] == [
        ["match_id", "participants"]
    ] * 2
    assert not any("banned" in line for line in lines)


def test_json_lines_without_match_id_get_generated_doc_ids(spark, tmp_path):
    line = json.dumps({"participants": [{"playerId": "p"}]}) + "\n"
    (tmp_path / "a.json").write_text(line * 3)
    (tmp_path / "b.json").write_text(
        line + json.dumps({"match_id": "m", "participants": []})
    )
    doc_ids = sorted(
        row.doc_id.rpartition("/")[2]
        for row in read_training_documents(spark, str(tmp_path)).collect()
    )
    assert doc_ids == ["a.json#0", "a.json#1", "a.json#2", "b.json#0", "m"]


def test_large_training_file_is_staged_in_chunks(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        json.dumps({"participants": [{"kills": n} for n in range(2500)]}, indent=1)
    )
    documents_df = read_training_documents(spark, str(tmp_path))
    assert collect_sorted(
        documents_df.select(F.size("participants").alias("size"))
    ) == [(500,), (1000,), (1000,)]
    assert collect_sorted(
        features.flatten_participants(documents_df, 0).select("pos", "kills")
    ) == [(n, n) for n in range(2500)]


def test_large_population_file_header_applies_to_all_splits(spark, tmp_path):
    lines = (f"account-{i:040d},{i}\n" for i in range(3000))
    (tmp_path / "large.csv").write_text("playerId,kills\n" + "".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        population_df = read_population_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted(population_df.select("kills")) == [(i,) for i in range(3000)]


def test_reads_population_files_from_folder(spark, odd_dir, tmp_path, caplog):
    population_df = read_population_folder(
        spark, write_files(Tables(spark, odd_dir)["population_files"], tmp_path, "csv")
    )
    assert "Skipped 2 lines with the wrong number of cells" in caplog.text
    assert "heals is absent from the header of 2 files" in caplog.text
    with_kills_df = population_df.dropna(subset="kills").select(
        "playerId", "banned", "kills"
    )
    assert collect_sorted(with_kills_df) == [('a "b", c', 1, 3), ("b", 0, -100)]
    assert_same_rows(
        population_df.drop("file_id"),
        ingest.read_population_files(spark, odd_dir).drop("file_id"),
    )


def test_exported_reports_round_trip(spark, small_dir, tmp_path):
    report_df = players.export_player_reports(spark, small_dir, str(tmp_path))
    assert_same_rows(read_reports(spark, str(tmp_path), report_df.schema), report_df)
    for model, suffix in (("boosted", ""), ("forest", "_rf")):
        header = next(
            csv.reader(next((tmp_path / model).glob("*.csv")).read_text().splitlines())
        )
        assert header[0] == "platform" and header[-5:-3] == [
            f"prediction_probability{suffix}",
            f"prediction{suffix}",
        ]
