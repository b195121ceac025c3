"""Score matches as they are fetched."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matchlens.functions.scores import probability_of, risk_tier
from matchlens.operators.scoring import Scorer, score_rows
from matchlens.sources.commits import AppendTable
from matchlens.sources.matches import (
    filter_active_squad_participants,
    parse_matches,
    explode_participants,
)
from matchlens.sources.responses import is_usable
from matchlens.streaming.arrivals import with_arrival_id, deduplicate_batch

SCORE_SCHEMA = (
    "response_id bigint, item_pos int, match_id string, platform string, playerId string, "
    "boosted_probability double, forest_probability double, boosted_tier string, forest_tier string"
)


def score_matches(
    responses: DataFrame, models: Mapping[str, Scorer], scores_table: AppendTable
) -> DataStreamWriter:
    """Append probabilities and risk tiers for the active squad participants of each new usable response.

    ``responses`` must be a file source stream. Responses are deduplicated before their bodies are parsed.
    """
    response_columns = ("response_id", "match_id", "platform")

    def score_batch(batch_df: DataFrame, _: int) -> None:
        new_responses = filter_active_squad_participants(
            parse_matches(
                deduplicate_batch(batch_df, scores_table, "response_id")
            ).filter(is_usable())
        )
        scored = score_rows(
            explode_participants(new_responses, *response_columns), models
        )
        scores_table.append(
            scored.withColumns(
                {f"{model}_tier": risk_tier(probability_of(model)) for model in models}
            )
        )

    return with_arrival_id(responses).writeStream.foreachBatch(score_batch)
