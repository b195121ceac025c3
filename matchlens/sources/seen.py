"""Look up the keys already in a table without scanning every commit."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchlens.sources.commits import AppendTable, Commit

MERGE_FROM_COMMITS = 8


class SeenKeyIndex:
    """Index of the distinct keys that ``select_keys`` extracts from an append table.

    Keys from older commits are compacted into runs of 8, 16, 32, ... commits, so a reader opens at most seven commits
    and one run of each size. Each run is sorted by its first column to enable data skipping on that column.
    """

    def __init__(
        self, table: AppendTable, select_keys: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self._narrow = select_keys

    def read(self) -> DataFrame:
        """Run any pending compaction and return the keys of all completed commits, possibly with duplicates."""
        return self._keys(self.table.commits())

    def _keys(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < MERGE_FROM_COMMITS:
            return self._narrow(self.table.read(commits))
        run_size = 1 << (len(commits).bit_length() - 1)
        return self._run(commits[:run_size]).union(self._keys(commits[run_size:]))

    def _run(self, commits: Sequence[Commit]) -> DataFrame:
        path = f"{self.table.path}/keys/{commits[0].number}-{commits[-1].number}"
        run_table = AppendTable(self.table.spark, path, self._keys([]).schema.toDDL())
        if not run_table.commits():
            keys = self._keys(commits[:-1]).union(self._keys(commits[-1:])).distinct()
            run_table.append(keys.orderBy(keys.columns[0]))
        return run_table.read().drop("commit_no")
