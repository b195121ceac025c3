"""Append-only archive that stores each collected match document once."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.json_text import parse_json_strict, set_key
from matchlens.functions.values import with_expensive_column
from matchlens.operators.joins import prefilter
from matchlens.schema import STATISTICS
from matchlens.sources.commits import AppendTable
from matchlens.sources.matches import (
    SETTINGS_KEY,
    SETTINGS_TYPE,
    match_type,
    with_match_fields,
)
from matchlens.sources.seen import SeenKeyIndex

ARCHIVE_SCHEMA = f"match_id string, platform string, body string, response_id bigint, run_no int, settings {SETTINGS_TYPE}"


class MatchArchive:
    """Matches stored under ``path``, unioned with an optional ``base_df`` of (match_id, platform, body).

    Base matches are read in place with ``run_no`` 0, so opening a large archive copies no data.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_df: DataFrame | None = None
    ):
        self._added = AppendTable(spark, path, ARCHIVE_SCHEMA)
        self._keys = SeenKeyIndex(
            self._added, lambda df: df.select("match_id", "run_no")
        )
        self._inherited = base_df

    def read(self) -> DataFrame:
        """Return all archived matches."""
        matches_df = self._added.read().drop("commit_no")
        if self._inherited is None:
            return matches_df
        return matches_df.unionByName(
            self._inherited.withColumn("run_no", F.lit(0)), allowMissingColumns=True
        )

    def lacking(self, matches_df: DataFrame, is_batch: bool = False) -> DataFrame:
        """Return the rows whose match is not archived yet. A match stored with a malformed body counts as archived.

        A batch is cheap to rescan, so with ``is_batch`` its IDs prefilter the archived IDs before the shuffle.
        """
        archived_ids = self._keys.read().select("match_id")
        if self._inherited is not None:
            archived_ids = archived_ids.union(self._inherited.select("match_id"))
        return matches_df.join(
            (
                prefilter(archived_ids, matches_df, "match_id")
                if is_batch
                else archived_ids
            ),
            "match_id",
            "left_anti",
        )

    def next_run_no(self) -> int:
        """Return the highest stored ``run_no`` plus one, or 1 if no run has stored a match."""
        max_run_no = (
            self._keys.read().agg(F.max("run_no")).first()[0]
            if self._added.commits()
            else None
        )
        return (max_run_no or 0) + 1

    def add(
        self,
        documents_df: DataFrame,
        run_no: int,
        is_batch: bool = False,
        load: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Atomically append the documents of new matches and return the committed rows.

        ``documents_df`` must have one row per match. Its ``settings`` column, if any, is embedded in each JSON body.
        With ``load``, the rows need no bodies: it is called with the new matches and returns their full documents.
        """
        documents_df = self.lacking(documents_df, is_batch)
        if load is not None:
            documents_df = load(documents_df)
        if "settings" in documents_df.columns:
            documents_df = documents_df.withColumn(
                "body", set_key(F.col("body"), SETTINGS_KEY, F.col("settings"))
            )
        else:
            documents_df = documents_df.withColumn(
                "settings", F.lit(None).cast(SETTINGS_TYPE)
            )
        return self._added.append(documents_df.withColumn("run_no", F.lit(run_no)))


def read_match_files(spark: SparkSession, directory: str, platform: str) -> DataFrame:
    """Read a directory of ``<match_id>.json`` files as an archive table.

    Spark lists zero-byte files but does not read them, so they are recovered from its file listing.
    """
    raw_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.json")
    files_df = raw_df.select("_metadata.file_name", "value")
    listed_names = pa.array(
        [path.rpartition("/")[2] for path in raw_df.inputFiles()], pa.string()
    )
    empty_files_df = spark.createDataFrame(pa.table({"file_name": listed_names})).join(
        files_df, "file_name", "left_anti"
    )
    file_name = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    return files_df.union(empty_files_df.withColumn("value", F.lit(""))).select(
        F.regexp_replace(file_name, r"\.json$", "").alias("match_id"),
        F.lit(platform).alias("platform"),
        F.col("value").alias("body"),
    )


def parse_archive(
    archive_df: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Add ``is_readable`` and, for readable bodies, ``gameMode``, ``participants`` and ``settings``."""
    parsed_df = with_expensive_column(
        archive_df, "document", parse_json_strict("body", match_type(statistics))
    )
    is_readable = F.col("document.included").isNotNull()
    parsed_df = parsed_df.withColumns(
        {"is_readable": is_readable, "document": F.when(is_readable, F.col("document"))}
    )
    return (
        with_match_fields(parsed_df)
        .withColumn("settings", F.col("document")[SETTINGS_KEY])
        .drop("document")
    )
