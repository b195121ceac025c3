"""Builders for test input rows. All accounts, names and matches are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.schema import STATISTIC_TYPES
from matchlens.sources.tables import SCHEMAS

NAN = float("nan")


def make_participant(player_id: str | None = "p", **overrides) -> dict:
    """Build an active participant with every statistic populated."""
    defaults = {
        name: 1.0 if dtype == "double" else 1 for name, dtype in STATISTIC_TYPES.items()
    }
    return {
        "playerId": player_id,
        **defaults,
        "damageDealt": 100.0,
        "timeSurvived": 600,
        **overrides,
    }


def make_match_body(
    participants: list[dict | None], mode: str | None = "squad", **extra_fields
) -> str:
    """Build a match JSON body with a roster item followed by the participants."""
    roster = {"type": "roster", "attributes": {"stats": {"rank": 1}}}
    items = [
        roster,
        *(
            {"type": "participant", "attributes": {"stats": stats}}
            for stats in participants
        ),
    ]
    return json.dumps(
        {"data": {"attributes": {"gameMode": mode}}, "included": items, **extra_fields},
        ensure_ascii=False,
    )


def make_player(
    player_id: str | None, match_ids: list[str | None] = (), **attributes
) -> dict:
    relationships = {"matches": {"data": [{"id": match_id} for match_id in match_ids]}}
    return {"id": player_id, "attributes": attributes, "relationships": relationships}


def make_response(
    response_id: int,
    body: str | None,
    minute: int = 0,
    status: int | None = 200,
    **request_fields,
) -> dict:
    fetched_at = datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minute)
    response_fields = {"fetched_at": fetched_at, "http_status": status, "body": body}
    return {
        "response_id": response_id,
        "platform": "kakao",
        **response_fields,
        **request_fields,
    }


def make_player_response(
    response_id: int, players: list[dict | None], **fields
) -> dict:
    return make_response(response_id, json.dumps({"data": players}), **fields)


def make_leaderboard_response(
    response_id: int, player_ids: list[str | None], **fields
) -> dict:
    items = [
        {"type": "season", "id": "s"},
        *({"type": "player", "id": player_id} for player_id in player_ids),
    ]
    fields = {"season": "season-38", "game_mode": "squad", **fields}
    return make_response(response_id, json.dumps({"included": items}), **fields)


def make_lookup_request(
    request_id: int,
    route: str,
    player_name: str | None,
    platform: str | None = "kakao",
    feature=None,
) -> dict:
    user_input = {"platform": platform, "player_name": player_name, "feature": feature}
    return {
        "request_id": request_id,
        "requested_at": datetime(2025, 3, 4, tzinfo=UTC),
        "route": route,
        **user_input,
    }


def model_nodes() -> list[dict]:
    """Build one tree per model: negative below 2 kills, exactly 0.5 for 2 to 4, and positive for 5 or more."""
    nodes = []
    for model, leaf_values in (
        ("boosted", (-2.0, 0.0, 2.0)),
        ("forest", (0.15625, 0.5, 0.75)),
    ):
        tree = [(0, "kills", 2.0, 0.0), (2, "kills", 5.0, 0.0)]
        tree += [
            (node_no, "leaf", 0.0, value)
            for node_no, value in zip((1, 5, 6), leaf_values)
        ]
        fields = ("node_no", "feature", "threshold", "leaf_value")
        nodes += [
            {"model": model, "tree_no": 0, **dict(zip(fields, node))} for node in tree
        ]
    return nodes


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def as_frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table_name, rows))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    tables = {"model_nodes": model_nodes(), **tables}
    for name in SCHEMAS:
        pq.write_table(
            as_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
