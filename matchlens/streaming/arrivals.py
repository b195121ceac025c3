"""Ingest Parquet files of responses or requests from landing folders."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlens.operators.joins import MAX_BROADCAST_KEYS, prefilter
from matchlens.sources.commits import AppendTable
from matchlens.sources.seen import SeenKeyIndex
from matchlens.sources.tables import SCHEMAS
from matchlens.workspace import checkpoint

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
MAX_BROADCAST_STRAYS = 500_000
POSITION_COLUMNS = ["file_key", "row_index"]


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream files from ``folder`` using the given table's schema. A backlog is read in bounded micro-batches."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def get_seen_ids(batch: DataFrame, sink: AppendTable, key: str) -> DataFrame:
    """Return IDs already in ``sink``, including at least those that also appear in the batch.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict IDs from a state store. The sink serves
    as the deduplication state instead, which also makes batch replays idempotent. IDs increase in arrival order, so
    filtering on the batch's ID range lets the scan skip most of the sorted index.
    """
    seen_ids = SeenKeyIndex(sink, lambda rows: rows.select(key)).read()
    if not sink.commits():
        return seen_ids
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    return prefilter(
        seen_ids.filter(F.col(key).between(min_id, max_id)), batch, key
    ).distinct()


def with_arrival_id(rows: DataFrame) -> DataFrame:
    """Add ``arrival``, a hash of the source file path and row index that distinguishes duplicate rows."""
    return rows.withColumn(
        "arrival", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def deduplicate_batch(batch: DataFrame, sink: AppendTable, key: str) -> DataFrame:
    """Keep one ``arrival`` for each ID that is not already in ``sink``.

    Duplicates are detected using only the IDs. Full rows are shuffled only if there are too many duplicates to
    broadcast.
    """
    ids = checkpoint(batch.select(key, "arrival"))
    unique_ids = ids.groupBy(key).agg(F.min("arrival").alias("arrival"))
    new_ids = unique_ids.join(get_seen_ids(ids, sink, key), key, "left_anti")
    duplicates = checkpoint(ids.join(new_ids, ids.columns, "left_anti"))
    join_hint = "broadcast" if duplicates.count() <= MAX_BROADCAST_KEYS else "merge"
    return batch.join(duplicates.hint(join_hint), ids.columns, "left_anti")


def with_position(rows: DataFrame) -> DataFrame:
    """Add :data:`POSITION_COLUMNS` to rows from a file source, so that each row can be located without an ID."""
    return rows.select(
        "*", F.xxhash64("_metadata.file_path").alias("file_key"), "_metadata.row_index"
    )


def filter_by_position(
    batch: DataFrame, targets: DataFrame, all_positions: DataFrame
) -> DataFrame:
    """Return the batch rows at the positions in ``targets``. ``all_positions`` must cover the entire batch.

    A bounded-size prefilter drops nearly all other rows during the scan. Its few false positives are identified from
    the positions alone, since every pass over a micro-batch reads all its columns. Full rows are shuffled only if
    there are too many false positives to broadcast.
    """
    targets = checkpoint(targets.select(POSITION_COLUMNS))
    false_positives = checkpoint(
        prefilter(
            all_positions.select(POSITION_COLUMNS), targets, *POSITION_COLUMNS
        ).join(targets, POSITION_COLUMNS, "left_anti")
    )
    join_hint = (
        "broadcast" if false_positives.count() <= MAX_BROADCAST_STRAYS else "merge"
    )
    return prefilter(batch, targets, *POSITION_COLUMNS).join(
        false_positives.hint(join_hint), POSITION_COLUMNS, "left_anti"
    )


def run_available_now(job: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all available data and stop. The next call resumes from ``checkpoint_location``."""
    query = (
        job.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    rows: DataFrame, folder: str, arrival_id: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[int]:
    """Write a saved table to ``folder`` unchanged, in batches ordered by arrival, yielding after each batch."""
    min_id, max_id = rows.agg(F.min(arrival_id), F.max(arrival_id)).fillna(0).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for batch_no, (start, end) in enumerate(pairwise(boundaries)):
        rows.filter(F.col(arrival_id).between(start, end - 1)).write.mode(
            "append"
        ).parquet(folder)
        yield batch_no
