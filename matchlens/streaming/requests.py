"""Answer summary requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlens.operators.joins import prefilter
from matchlens.operators.requests import join_answers, distinct_requests, status
from matchlens.sources.commits import AppendTable
from matchlens.streaming.arrivals import get_seen_ids
from matchlens.workspace import checkpoint

ANSWER_SCHEMA = (
    "request_id bigint, playerId string, status string, match_count bigint, boosted_avg_prediction double, "
    "boosted_positive_ratio double, forest_avg_prediction double, forest_positive_ratio double"
)


def answer_summaries(
    requests: DataFrame, summaries: DataFrame, answers_table: AppendTable
) -> DataStreamWriter:
    """Append an answer for each new summary request. ``summaries`` has one row per platform and player name."""

    def answer_batch(batch_df: DataFrame, _: int) -> None:
        answered_ids = get_seen_ids(batch_df, answers_table, "request_id")
        new_requests = checkpoint(
            distinct_requests(batch_df, "summary").join(
                answered_ids, "request_id", "left_anti"
            )
        )
        answers = join_answers(
            new_requests, prefilter(summaries, new_requests, "player_name")
        )
        answers_table.append(
            answers.select("*", status(F.col("match_count").isNotNull()))
        )

    return requests.writeStream.foreachBatch(answer_batch)
