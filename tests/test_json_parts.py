"""Whole-file and chunked parsing of a training file return the same rows."""

import json
import random

import pytest
from pyspark.sql import functions as F

from matchlens.operators.features import flatten_participants
from matchlens.sources import json_parts, training_files
from tests.support import assert_same_rows

# Synthetic IDs that resemble JSON syntax.
EDGE_CASE_IDS = (
    "plain",
    '",{',
    "},{",
    "\\",
    '\\"',
    "]}",
    "[[{",
    "é{🙂",
    '"participants":[{',
    None,
)


def random_document(rng: random.Random) -> dict | None:
    def make_items() -> list:
        extras = ({}, {}, {"nested": {"list": [{}, {"a": [{}, {}]}]}})
        records = (
            {"playerId": rng.choice(EDGE_CASE_IDS), "kills": rng.randrange(99)}
            | rng.choice(extras)
            for _ in range(12)
        )
        return rng.sample([*records, None, {}], rng.choice([0, 1, 2, 9, 14]))

    fields = [
        ("rosters", make_items()),
        ("assets", make_items()),
        ("settings", {"a": {"b": 1}, "participants": make_items()}),
    ]
    fields = [
        *rng.sample(fields, rng.randrange(4)),
        ("participants", rng.choice([make_items(), make_items(), None])),
    ]
    return rng.choice([None, {}, *[dict(rng.sample(fields, len(fields)))] * 6])


def random_file(rng: random.Random) -> str:
    value = rng.choice(
        [random_document(rng), [random_document(rng) for _ in range(rng.randrange(5))]]
    )
    text = json.dumps(value, indent=rng.choice([None, 1]), ensure_ascii=False).replace(
        "\n", "\r\n"
    )
    # Deliberately corrupted variants of the synthetic test data.
    corrupted = [
        text[: rng.randrange(len(text))],
        f"{text}{{",
        f"{text},{text}",
        f"\ufeff{text}",
        f"{text}]",
    ]
    return rng.choice([*corrupted, text.replace("}, {", "} {", 1), *[text] * 12])


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def participants(spark, folder):
    documents_df = training_files.read_training_documents(
        spark, str(folder), multi_line=True
    )
    return (
        flatten_participants(documents_df, 0)
        .select("doc_id", "pos", "playerId", "kills")
        .toArrow()
    )


@pytest.mark.parametrize("objects_per_block", [1, 3])
def test_chunked_parsing_matches_whole_file_parsing_on_edge_cases(
    spark, tmp_path, monkeypatch, caplog, objects_per_block
):
    rng = random.Random(objects_per_block)
    for i in range(150):
        (tmp_path / f"{i}.json").write_bytes(random_file(rng).encode())
    expected = participants(spark, tmp_path)
    monkeypatch.setattr(training_files, "MAX_WHOLE_BYTES", 0)
    monkeypatch.setattr(json_parts, "OBJECTS_PER_BLOCK", objects_per_block)
    assert_same_rows(participants(spark, tmp_path), expected)
    whole_file_log, chunked_log = (
        message for message in caplog.messages if message.startswith("Skipped")
    )
    assert len(expected) > 200 and whole_file_log == chunked_log


def test_large_array_is_read_in_small_chunks_across_tasks(
    spark, tmp_path, monkeypatch, small_splits
):
    (tmp_path / "all.json").write_text(
        json.dumps({"participants": [{"kills": n} for n in range(20_000)]})
    )
    chunks_df = json_parts.read_json_parts(spark, str(tmp_path), 0, "{}")
    assert (
        chunks_df.agg(F.max(F.length("content"))).first()[0]
        < 20 * json_parts.OBJECTS_PER_BLOCK
    )
    monkeypatch.setattr(training_files, "MAX_WHOLE_BYTES", 1000)
    actual = participants(spark, tmp_path).sort_by("pos")
    assert (
        actual["pos"].to_pylist() == actual["kills"].to_pylist() == list(range(20_000))
    )
