"""Keep the match archive up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matchlens.sources.archive import MatchArchive
from matchlens.sources.matches import get_documents_and_rejects, parse_matches
from matchlens.sources.responses import is_usable, log_rejected_responses
from matchlens.streaming.arrivals import (
    POSITION_COLUMNS,
    filter_by_position,
    with_position,
)
from matchlens.workspace import checkpoint


def archive_matches(responses: DataFrame, archive: MatchArchive) -> DataStreamWriter:
    """Return a stream writer that adds new matches from ``responses`` to the archive.

    Matches are deduplicated against the archive itself, so replaying a batch is idempotent.

    ``responses`` must be a file source stream. Deduplication runs on rows that carry each body's file position
    instead of the body, and the selected bodies are then copied from the source files.
    """
    run_no = archive.next_run_no()
    columns = (
        "match_id",
        "response_id",
        "platform",
        "fetched_at",
        "usable",
        "reason",
        *POSITION_COLUMNS,
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        parsed = checkpoint(parse_matches(batch, statistics=()).select(*columns))
        fetches = checkpoint(
            get_documents_and_rejects(parsed, content=POSITION_COLUMNS)
        )
        log_rejected_responses(match=fetches)
        archive.add(
            fetches.filter(is_usable()),
            run_no,
            is_batch=True,
            load=lambda new_matches: filter_by_position(batch, new_matches, parsed),
        )

    return with_position(responses).writeStream.foreachBatch(process_batch)
