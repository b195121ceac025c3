"""Exact deduplication of a document stream using only DataFrame operations.

Two texts are duplicates if they are identical after removing all ASCII whitespace.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tables import (
    WHITESPACE_CHAR_CLASS,
    select_id_and_text,
    filter_kept_documents,
    hint_shuffle_join,
    aggregate_for_skew_join,
    text_or_empty,
)
from matchlens.operators.joins import prefilter
from matchlens.sources.commits import AppendTable
from matchlens.streaming.arrivals import run_available_now
from matchlens.workspace import new_scratch_path, scratch_space, materialize

FILES_PER_BATCH = 1000
MAX_NAMED_FILES = 10_000
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Each run has one micro-batch, so state stores need not stay loaded while later jobs use the executors.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_COLUMNS = ("file", "row")
_FINGERPRINT_SCHEMA = "digest binary, doc_id bigint, code_points int, file string, row bigint, seen_at timestamp"
_MEMBER_SCHEMA = "digest binary, doc_id bigint, code_points int, place bigint, first_id bigint, variant string"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def _normalized_text() -> Column:
    return F.regexp_replace(text_or_empty(), f"[{WHITESPACE_CHAR_CLASS}]", "")


def _locator_columns() -> tuple[Column, Column]:
    return F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamingDeduplicator:
    """Incrementally deduplicate (doc_id, text) rows from the Parquet file or directory ``source``.

    RocksDB state, keyed by digest and never expired, stores the ID, file path and row index of the first document
    with each digest. When a later document has the same digest, both texts are fetched and compared byte by byte.
    If they differ, it is a hash collision, and the text itself distinguishes the duplicate groups. Source files
    must therefore be immutable. Progress is checkpointed in ``folder``, so a run resumes where the previous one
    ended, whether it was interrupted or new files have arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = folder
        self._files_per_batch = files_per_batch
        self._digest = digest
        self._members = AppendTable(spark, f"{folder}/members", _MEMBER_SCHEMA)

    def catch_up(self) -> "StreamingDeduplicator":
        """Process all source files that have arrived since the last run."""
        # A file stream needs a glob pattern to read a single file; the same pattern also works for a directory.
        parent, _, name = self._source.rpartition("/")
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        fingerprints_df = reader.parquet(f"{parent or '.'}/{{{name}}}").select(
            self._digest(_normalized_text()).alias("digest"),
            "doc_id",
            F.length(text_or_empty()).alias("code_points"),
            *_locator_columns(),
            F.current_timestamp().alias("seen_at"),
        )
        fingerprints_path = f"{self._folder}/fingerprints"
        run_available_now(
            fingerprints_df.writeStream.format("parquet").option(
                "path", fingerprints_path
            ),
            f"{self._folder}/progress",
        )

        # Fingerprints are small, so process all new ones in one micro-batch and fetch each source file at most once.
        incoming_df = self._spark.readStream.schema(_FINGERPRINT_SCHEMA).parquet(
            fingerprints_path
        )
        # Map-side partial aggregation reduces a hot key to one row per task before it reaches the state store.
        state_df = incoming_df.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", *_LOCATOR_COLUMNS)).alias("first")
        )
        combined_df = incoming_df.unionByName(state_df, allowMissingColumns=True)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self._spark):
                self._admit(batch_df, batch_id)

        with _temporary_conf(self._spark, STATE_STORE_CONF):
            run_available_now(
                combined_df.writeStream.outputMode("update").foreachBatch(
                    process_batch
                ),
                f"{self._folder}/state",
            )
        return self

    def decisions(self) -> DataFrame:
        """Return one row per processed document: (doc_id, keep_id, group_size, kept, text_sha256, first_id).

        Each duplicate group keeps the text with the most code points, breaking ties by smallest ID, nulls last.
        That choice can change as documents arrive, while ``first_id`` is a stable group identifier. Null text is
        treated as empty. Identical rows count as ordinary duplicates, and only one is marked ``kept``. Other source
        columns are never read.
        """
        members_df = self._members.read()
        sort_key = F.struct(
            -F.col("code_points"), F.col("doc_id").isNull(), "doc_id", "place"
        )
        group_keys = ["digest", "variant"]
        groups_df = aggregate_for_skew_join(
            members_df,
            group_keys,
            F.min(sort_key).alias("best"),
            F.count("*").alias("group_size"),
        )
        return members_df.join(groups_df, group_keys).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("place") == F.col("best.place")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "first_id",
        )

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign a micro-batch's documents to duplicate groups using the state entries it updated."""
        path = new_scratch_path(self._spark, "arrivals")
        # Even a replayed batch must be consumed, or its state is not committed.
        batch_df.write.parquet(path)
        if batch_id < self._members.next_number():
            return
        # Read back in the caller's session: a stateful query's session disables AQE, which is needed to handle skew.
        staged_df = self._spark.read.schema(batch_df.schema).parquet(path)
        state_df = staged_df.filter(F.col("first").isNotNull()).select(
            "digest", "first"
        )
        incoming_df = materialize(
            staged_df.filter(F.col("first").isNull())
            .drop("first")
            .join(state_df, "digest"),
            "looked-up",
        )
        is_first = (F.col("file") == F.col("first.file")) & (
            F.col("row") == F.col("first.row")
        )
        first_seen_df = incoming_df.filter(is_first).withColumn("variant", F.lit(""))
        members_df = first_seen_df.unionByName(
            self._compare_bytes(incoming_df.filter(~is_first))
        )
        first_id = F.col("first.doc_id")
        self._members.append(
            members_df.withColumns(
                {"place": F.xxhash64(*_LOCATOR_COLUMNS), "first_id": first_id}
            ),
            batch_id,
        )

    def _compare_bytes(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``variant``: empty if the text matches the digest's first document, otherwise derived from the text."""
        first_seen_df = candidates_df.select(
            "first.file", "first.row", F.lit(True).alias("is_first")
        ).distinct()
        fetched_df = self._fetch(
            materialize(
                first_seen_df.union(
                    candidates_df.select(*_LOCATOR_COLUMNS, F.lit(False))
                ),
                "locators",
            )
        )
        contents_df = hint_shuffle_join(
            fetched_df.filter(~F.col("is_first")).drop("is_first")
        )
        originals_df = hint_shuffle_join(
            fetched_df.filter("is_first")
            .drop("is_first")
            .toDF("in_file", "in_row", "original")
        )
        join_condition = (F.col("first.file") == F.col("in_file")) & (
            F.col("first.row") == F.col("in_row")
        )
        joined_df = candidates_df.join(
            contents_df, list(_LOCATOR_COLUMNS), "left"
        ).join(originals_df, join_condition, "left")
        variant = (
            F.when(F.col("content") == F.col("original"), "")
            .when(
                F.col("content") != F.col("original"), F.concat(F.lit("="), "content")
            )
            .otherwise(
                F.raise_error(
                    f"A file of {self._source} was removed or changed after it had been read."
                )
            )
        )
        return joined_df.select(*candidates_df.columns, variant.alias("variant"))

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Add each referenced document's normalized text as ``content``, pruning unreferenced files where possible."""
        documents_df = (
            self._spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(self._source)
            .select(*_locator_columns(), "text")
        )
        files = [
            row.file
            for row in locators_df.select("file").distinct().take(MAX_NAMED_FILES + 1)
        ]
        if len(files) <= MAX_NAMED_FILES:
            documents_df = documents_df.filter(F.col("file").isin(files))
        matched_df = prefilter(documents_df, locators_df, *_LOCATOR_COLUMNS).join(
            hint_shuffle_join(locators_df), list(_LOCATOR_COLUMNS)
        )
        return materialize(
            matched_df.select(
                *locators_df.columns, _normalized_text().alias("content")
            ),
            "contents",
        )


def _get_scan_path(docs: DataFrame) -> str | None:
    """Return the source file or directory if ``docs`` is a plain Parquet scan, otherwise None."""
    is_scan = re.fullmatch(
        r"Relation .* parquet\n", docs._jdf.queryExecution().analyzed().toString()
    )
    if (
        is_scan
        and {("doc_id", "bigint"), ("text", "string")} <= set(docs.dtypes)
        and (files := docs.inputFiles())
    ):
        path = unquote(files[0] if len(files) == 1 else files[0].rpartition("/")[0])
        if sorted(
            docs.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(path).inputFiles()
        ) == sorted(files):
            return path
    return None


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Return :meth:`StreamingDeduplicator.decisions` for ``docs``, staging it first unless it is a plain Parquet scan."""
    scratch_dir = new_scratch_path(docs.sparkSession, "exact-copies")
    if (source := _get_scan_path(docs)) is None:
        select_id_and_text(docs).write.parquet(source := f"{scratch_dir}/landing")
    return (
        StreamingDeduplicator(docs.sparkSession, source, scratch_dir)
        .catch_up()
        .decisions()
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, preserving all columns; see :func:`filter_kept_documents` for duplicate and null IDs."""
    return filter_kept_documents(docs, find_exact_copies)
