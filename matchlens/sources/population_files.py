"""Read and write baseline population CSV files, resolving columns from each file's own header."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.csv_text import CSV_OPTIONS, decimal_or_null, split_cells
from matchlens.operators.joins import salted_join
from matchlens.schema import STATISTICS
from matchlens.workspace import materialize

log = logging.getLogger(__name__)

COLUMNS = ("playerId", "banned", *STATISTICS)


def _parse_header(header: Column) -> Column:
    """Return the header's field count and the 1-based position of each known column, or 0 if it is missing."""

    def build_layout(names: Column) -> Column:
        positions = F.transform(
            F.lit(list(COLUMNS)), lambda name: F.array_position(names, name).cast("int")
        )
        return F.struct(F.size(names).alias("width"), positions.alias("places"))

    return F.transform(F.array(split_cells(header)), build_layout)[0]


def parse_population_files(files: DataFrame) -> DataFrame:
    """Parse (file_id, content) rows, each holding a complete CSV file, into typed rows."""
    files = files.select("file_id", F.split("content", r"\r?\n").alias("lines"))
    lines = files.withColumn("layout", _parse_header(F.get("lines", 0))).select(
        "file_id", "layout", F.posexplode_outer("lines").alias("line_no", "line")
    )
    return _parse_lines(lines.withColumn("is_header", F.col("line_no") == 0))


def read_population_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as typed rows, with the file path as ``file_id``. Large files are split."""
    position = F.struct(
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        position.alias("place"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "population-lines")
    headers = lines.groupBy("file_id").agg(
        F.min(F.struct("place", "line")).alias("first")
    )
    headers = headers.select(
        "file_id",
        F.col("first.place").alias("header_place"),
        _parse_header(F.col("first.line")).alias("layout"),
    )
    lines = salted_join(lines, headers, ["file_id"], spread_by=["place"])
    return _parse_lines(
        lines.withColumn("is_header", F.col("place") == F.col("header_place"))
    )


def write_population_folder(df: DataFrame, folder: str) -> None:
    """Write labelled rows as CSV files readable by :func:`read_population_folder`."""
    df.select(*COLUMNS).write.csv(folder, **CSV_OPTIONS)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Map each line's fields to typed columns by name, logging malformed lines and missing header columns."""
    tokenized = lines.filter(F.col("is_header") | (F.col("line") != "")).withColumn(
        "cells", split_cells(F.col("line"))
    )
    projected = tokenized.selectExpr(
        "*",
        *(
            f"get(cells, layout.places[{index}] - 1) AS {name}"
            for index, name in enumerate(COLUMNS)
        ),
    )
    missing_columns = F.filter(
        F.lit(list(COLUMNS)), lambda _, index: F.col("layout.places")[index] == 0
    )
    parsed = projected.select(
        "file_id",
        F.nullif(F.col("playerId"), F.lit("")).alias("playerId"),
        F.when(F.col("banned").isin("0", "1"), F.col("banned").cast("int")).alias(
            "banned"
        ),
        *(decimal_or_null(F.col(name)).alias(name) for name in STATISTICS),
        "is_header",
        (F.size("cells") != F.col("layout.width")).alias("is_misshapen"),
        F.when(F.col("is_header"), missing_columns).alias("absent"),
    )
    parsed = materialize(parsed, "population-rows")
    _log_parse_issues(parsed)
    return parsed.filter(~F.col("is_header") & ~F.col("is_misshapen")).select(
        "file_id", *COLUMNS
    )


def _log_parse_issues(parsed: DataFrame) -> None:
    issues = (
        parsed.filter(F.col("is_misshapen") | (F.size("absent") > 0))
        .select("file_id", F.explode_outer("absent").alias("column"))
        .groupBy("column")
        .agg(F.count("*"), F.min("file_id"))
    )
    for column, count, example_file in issues.collect():
        if column is None:
            log.warning(
                "Skipped %d lines with the wrong number of cells, as in file %s",
                count,
                example_file,
            )
        else:
            log.warning(
                "%s is absent from the header of %d files, such as %s",
                column,
                count,
                example_file,
            )
