"""Incremental per-player risk aggregates that count each match exactly once.

Each match is represented by its earliest response, which may arrive after a later one has been counted. A ledger
therefore records each response's contribution (sign 1), a retraction when an earlier response arrives (sign -1),
and a marker for the response that represents the match (sign 0). Ledger commits are applied to the totals one at
a time, so a job that fails between the two writes catches up on restart. Replays are idempotent because a
replayed batch contains no earlier responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlens.functions.scores import is_positive
from matchlens.operators.joins import prefilter
from matchlens.operators.scoring import Scorer
from matchlens.schema import PLAYER_KEY
from matchlens.sources.commits import AppendTable, UpsertTable
from matchlens.sources.matches import (
    get_earliest_documents,
    fetch_order,
    filter_active_squad_participants,
    parse_matches,
    explode_participants,
)
from matchlens.sources.seen import SeenKeyIndex
from matchlens.workspace import checkpoint

_RESPONSE_COLUMNS = ("match_id", "fetched_at", "response_id", "platform")
_LEDGER_SCHEMA = (
    "match_id string, fetched_at timestamp, response_id bigint, platform string, playerId string, "
    "probability double, sign int"
)
# Decimal sums are exact, so retracting a probability leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(38, 24)"
_TOTAL_COLUMN_TYPES = {
    "match_count": "bigint",
    "scored_rows": "bigint",
    "positive_rows": "bigint",
    "probability_sum": _EXACT_DECIMAL_TYPE,
}


def _get_counted_responses(ledger: DataFrame) -> DataFrame:
    markers = ledger.filter(F.col("sign") == 0)
    return markers.select(
        "match_id", "fetched_at", "response_id", F.col("commit_no").alias("entered_in")
    )


class PlayerRiskStore:
    """Stores the ledger and the per-player totals in one directory."""

    def __init__(self, spark: SparkSession, folder: str, model: Scorer):
        self._model = model
        self._ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._counted = SeenKeyIndex(self._ledger, _get_counted_responses)
        totals_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _TOTAL_COLUMN_TYPES.items()
        )
        self._totals = UpsertTable(
            spark,
            f"{folder}/totals",
            f"platform string, playerId string, {totals_ddl}",
            PLAYER_KEY,
        )

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        """Update the ledger and totals for each micro-batch of match responses."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.record(batch_df)
            self.settle()

        return responses.writeStream.foreachBatch(process_batch)

    def record(self, responses: DataFrame) -> None:
        """Append responses that are the earliest so far for their match, and retract those they supersede."""
        parsed = filter_active_squad_participants(parse_matches(responses))
        incoming = checkpoint(
            get_earliest_documents(parsed, [*_RESPONSE_COLUMNS[1:], "participants"])
        )
        seen_by_match = prefilter(self._counted.read(), incoming, "match_id").groupBy(
            "match_id"
        )
        counted = seen_by_match.agg(
            F.min(fetch_order()).alias("counted"),
            F.max("entered_in").alias("entered_in"),
        )
        is_earliest = F.col("counted").isNull() | (fetch_order() < F.col("counted"))
        new_earliest = checkpoint(
            incoming.join(counted, "match_id", "left").filter(is_earliest)
        )
        # Read only the commits that contain a superseded response.
        commit_numbers = {
            row.entered_in
            for row in new_earliest.select("entered_in").distinct().collect()
        }
        entries = self._ledger.read(
            [
                commit
                for commit in self._ledger.commits()
                if commit.number in commit_numbers
            ]
        )
        superseded = new_earliest.select("match_id", "counted.response_id")
        retractions = entries.filter(F.col("sign") == 1).join(
            superseded, superseded.columns, "left_semi"
        )
        players = explode_participants(new_earliest, *_RESPONSE_COLUMNS).filter(
            F.col("playerId").isNotNull()
        )
        additions = self._model.score(players, "probability").select(
            *_RESPONSE_COLUMNS, "playerId", "probability"
        )
        self._ledger.append(
            additions.withColumn("sign", F.lit(1))
            .unionByName(
                retractions.select(*additions.columns, F.lit(-1).alias("sign"))
            )
            .unionByName(
                new_earliest.select(*_RESPONSE_COLUMNS, F.lit(0).alias("sign")),
                allowMissingColumns=True,
            )
        )

    def settle(self) -> None:
        """Apply pending ledger commits to the totals, upserting only the players affected by each commit."""
        sign = F.col("sign")
        probability = F.col("probability")
        for commit in self._ledger.commits()[self._totals.log.next_number() :]:
            deltas = (
                self._ledger.read([commit])
                .filter(sign != 0)
                .select(
                    *PLAYER_KEY,
                    sign.alias("match_count"),
                    F.when(probability.isNotNull(), sign)
                    .otherwise(0)
                    .alias("scored_rows"),
                    F.when(is_positive(probability), sign)
                    .otherwise(0)
                    .alias("positive_rows"),
                    (sign * probability)
                    .cast(_EXACT_DECIMAL_TYPE)
                    .alias("probability_sum"),
                )
            )
            current_totals = self._totals.read(
                only=deltas.select(*PLAYER_KEY).distinct()
            )
            sum_exprs = (F.sum(name).alias(name) for name in _TOTAL_COLUMN_TYPES)
            self._totals.upsert(
                current_totals.unionByName(deltas).groupBy(*PLAYER_KEY).agg(*sum_exprs)
            )

    def summary(self) -> DataFrame:
        """Return each player's counts and mean probability."""
        avg_probability = F.try_divide(
            F.col("probability_sum").cast("double"), "scored_rows"
        )
        totals = self._totals.read().filter(F.col("match_count") > 0)
        return totals.withColumn("avg_probability", avg_probability).drop(
            "probability_sum"
        )
