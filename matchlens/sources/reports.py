"""Read and write player reports as CSV files."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlens.functions.csv_text import CSV_OPTIONS
from matchlens.schema import MODELS, PLAYER_KEY
from matchlens.sources.commits import UpsertTable
from matchlens.workspace import get_parallelism

# Report columns that get a model-specific suffix on export, and the suffix for each model.
MODEL_COLUMNS = ("prediction_probability", "prediction")
MODEL_SUFFIXES = {"boosted": "", "forest": "_rf"}


def _select_export_columns(report: DataFrame, model: str) -> DataFrame:
    model_report = report.filter(F.col("model") == model).drop("model")
    return model_report.withColumnsRenamed(
        {name: name + MODEL_SUFFIXES[model] for name in MODEL_COLUMNS}
    )


def write_reports(report: DataFrame, folder: str) -> None:
    """Write all players' report rows as CSV, in one subfolder per model."""
    for model in MODELS:
        _select_export_columns(report, model).write.csv(
            f"{folder}/{model}", **CSV_OPTIONS
        )


def read_reports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_reports`, given the schema of the original report."""
    reader = spark.read.schema(
        StructType([field for field in schema if field.name != "model"])
    )
    reports = (
        reader.csv(f"{folder}/{model}", multiLine=True, **CSV_OPTIONS).withColumn(
            "model", F.lit(model)
        )
        for model in MODELS
    )
    return reduce(DataFrame.unionByName, reports).select(*schema.names)


class ReportStore:
    """Stores one downloadable CSV per player and model, with an index of their locations.

    Republishing replaces a player's report by pointing the index at a new file, so downloads in progress are
    never interrupted. Files that the index no longer references can be cleaned up later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "platform string, playerId string, model string, location string"
        self._index = UpsertTable(
            spark, f"{folder}/index", schema, [*PLAYER_KEY, "model"]
        )

    def publish(self, report: DataFrame) -> None:
        """Write the report for each player in ``report`` and upsert its location into the index."""
        version_path = f"{self._folder}/files/{uuid.uuid4().hex}"
        keyed_report = report.withColumn("player", _player_key_digest())
        for model in MODELS:
            df = _select_export_columns(keyed_report, model).repartition(
                get_parallelism(report.sparkSession), "player"
            )
            df = df.sortWithinPartitions("player", "match_pos", "item_pos")
            df.write.partitionBy("player").csv(f"{version_path}/{model}", **CSV_OPTIONS)
        location = F.concat(
            F.lit(f"{version_path}/"), "model", F.lit("/player="), "player"
        )
        self._index.upsert(
            keyed_report.select(
                *PLAYER_KEY, "model", location.alias("location")
            ).distinct()
        )

    def locations(self) -> DataFrame:
        """Return the folder containing the current report for each player and model."""
        return self._index.read()


def _player_key_digest() -> Column:
    """Hash the player key for use in paths. Player names are unsuitable: they are not unique and may contain slashes."""
    return F.sha2(F.to_json(F.struct(*PLAYER_KEY)), 256)
