"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new numbered directory, which becomes visible only once Spark writes its ``_SUCCESS`` marker.
Nothing is renamed, overwritten or deleted, so this also holds on object stores. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlens.operators.grouping import last_per_key

COMMITS_PER_SNAPSHOT = 16


class Commit(NamedTuple):
    number: int
    is_snapshot: bool
    path: str


class AppendTable:
    """Append-only table of the rows from all completed commits, each tagged with its ``commit_no``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, commit_no bigint"
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first. The list is cached; later calls only look for newer commits."""
        while new_commits := self._find(
            f"{self._known[-1].number + 1:08d}" if self._known else "*"
        ):
            self._known = [*self._known, *new_commits]
        return self._known

    def next_number(self) -> int:
        """Return the next commit number."""
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all currently completed commits by default."""
        paths = [
            commit.path for commit in (self.commits() if commits is None else commits)
        ]
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def append(
        self, rows: DataFrame, commit_no: int | None = None, is_snapshot: bool = False
    ) -> DataFrame:
        """Write ``rows`` as a new commit and return the committed rows."""
        commit_no = self.next_number() if commit_no is None else commit_no
        path = f"{self.path}/commit-{commit_no:08d}-{'snapshot' if is_snapshot else 'rows'}-{uuid.uuid4().hex}"
        commit_df = rows.select(
            *self._columns, F.lit(commit_no).cast("bigint").alias("commit_no")
        )
        commit_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self.read([Commit(commit_no, is_snapshot, path)])

    def _find(self, commit_no_glob: str) -> list[Commit]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/commit-{commit_no_glob}-*/_SUCCESS"
        )
        success_markers = pattern.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        ).globStatus(pattern)
        commits = []
        for marker in success_markers or ():
            commit_dir = marker.getPath().getParent()
            _, commit_no, commit_type, _ = commit_dir.getName().split("-")
            commits.append(
                Commit(int(commit_no), commit_type == "snapshot", commit_dir.toString())
            )
        return sorted(commits)


class UpsertTable:
    """Merge-on-read table that keeps the row with the highest ``recency`` per key (last write wins by default).

    An upsert normally writes only the incoming rows. Periodically it writes a full snapshot instead, so that a reader
    never merges more than ``commits_per_snapshot`` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        recency: Column | None = None,
        commits_per_snapshot: int = COMMITS_PER_SNAPSHOT,
    ):
        self.log = AppendTable(spark, path, schema)
        self._keys = list(keys)
        self._recency = F.col("commit_no") if recency is None else recency
        self._commits_per_snapshot = commits_per_snapshot

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``only``."""
        commits = self._live_commits()
        df = self.log.read(commits)
        if only is not None:
            df = df.join(only, self._keys, "left_semi")
        return (self._merge(df) if len(commits) > 1 else df).drop("commit_no")

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows``, which must have unique keys, into the table."""
        commits = self._live_commits()
        commit_no = commits[-1].number + 1 if commits else 0
        is_snapshot = len(commits) >= self._commits_per_snapshot
        if is_snapshot:
            rows = self._merge(
                self.log.read(commits).unionByName(
                    rows.withColumn("commit_no", F.lit(commit_no))
                )
            )
        self.log.append(rows, commit_no, is_snapshot)

    def _live_commits(self) -> list[Commit]:
        commits = self.log.commits()
        start_index = max(
            (index for index, commit in enumerate(commits) if commit.is_snapshot),
            default=0,
        )
        return commits[start_index:]

    def _merge(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self._keys, self._recency)
