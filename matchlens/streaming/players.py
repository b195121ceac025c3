"""Streaming upserts into the player table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matchlens.sources.commits import UpsertTable
from matchlens.sources.players import get_latest_documents, parse_players


def track_players(responses: DataFrame, players_table: UpsertTable) -> DataStreamWriter:
    """Upsert the latest player documents from each micro-batch.

    The table orders documents by fetch time, so late or replayed batches cannot overwrite newer data.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        players_table.upsert(get_latest_documents(parse_players(batch_df)))

    return responses.writeStream.foreachBatch(upsert_batch)
