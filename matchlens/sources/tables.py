"""Read the input tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlens.operators.joins import prefilter
from matchlens.schema import STATISTIC_TYPES, participant_type
from matchlens.sources.matches import prune_hot_match_refetches

_FETCH_DDL = "fetched_at timestamp, http_status int, body string"
_DOCUMENTS_DDL = (
    f"doc_id bigint, match_id string, participants array<{participant_type()}>"
)
_STATISTICS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in STATISTIC_TYPES.items()
)

SCHEMAS = {
    "leaderboard_responses": f"response_id bigint, platform string, season string, game_mode string, {_FETCH_DDL}",
    "player_responses": f"response_id bigint, platform string, {_FETCH_DDL}",
    "match_responses": f"response_id bigint, platform string, match_id string, {_FETCH_DDL}",
    "match_archive": "match_id string, platform string, body string",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp, route string, platform string, player_name string, "
        "feature string"
    ),
    "normal_documents": _DOCUMENTS_DDL,
    "banned_documents": _DOCUMENTS_DDL,
    "training_files": "file_id bigint, cohort string, content string",
    "population": f"row_id bigint, playerId string, {_STATISTICS_DDL}, banned int",
    "population_files": "file_id bigint, content string",
    "model_nodes": "model string, tree_no int, node_no int, feature string, threshold double, leaf_value double",
}
# These tables compress so well that even one too small to use all cores is worth repartitioning before parsing.
_PARSE_HEAVY_TABLES = ("match_responses", "population_files")


def get_column_names(table: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[table]).names


@dataclass(frozen=True)
class Tables:
    """Reads the tables in :data:`SCHEMAS` from a folder, where each is stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        df = self._scan(name)
        return self._spread(df, df) if name in _PARSE_HEAVY_TABLES else df

    def path(self, name: str) -> str:
        """Return the path to a table's file or folder."""
        return f"{self.folder}/{name}.parquet"

    def first_fetches(self, match_ids: DataFrame | None = None) -> DataFrame:
        """Read match responses for jobs that need only each match's earliest usable one and do not report rejects.

        If ``match_ids`` is given, nearly all other matches are filtered out before any body is parsed or shuffled.
        """
        scan = self._scan("match_responses")
        responses = prune_hot_match_refetches(scan)
        return self._spread(
            (
                responses
                if match_ids is None
                else prefilter(responses, match_ids, "match_id")
            ),
            scan,
        )

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _spread(self, df: DataFrame, scan: DataFrame) -> DataFrame:
        """Repartition across all cores if the scan would leave at least half of them idle. The data is unchanged."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if 2 * scan.rdd.getNumPartitions() <= num_cores
            else df
        )
