"""Read and write JSON training documents (``{"participants": [...]}``). A document's location determines its label."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.json_text import (
    WHITE_SPACE,
    parse_json_as_array,
    parse_json_strict,
)
from matchlens.functions.values import with_expensive_column
from matchlens.operators.ordering import number_rows
from matchlens.schema import STATISTICS, participant_type
from matchlens.sources.json_parts import CONTINUATION_MARKER, read_json_parts
from matchlens.workspace import materialize

log = logging.getLogger(__name__)

COHORTS = ("normal", "banned")
ITEMS_PER_ROW = 1000
MAX_WHOLE_BYTES = 16 << 20
DOCUMENT_TYPE = f"struct<participants: array<{participant_type()}>>"


def parse_training_files(
    files: DataFrame, document_type: str = DOCUMENT_TYPE
) -> DataFrame:
    """Replace ``content`` (one document or an array of them) with ``documents``, which is null if parsing fails."""
    parsed_array = parse_json_strict("content", f"array<{document_type}>")
    is_array = F.btrim("content", F.lit(WHITE_SPACE)).startswith("[")
    documents = F.when(is_array, parsed_array).otherwise(
        parse_json_as_array("content", document_type)
    )
    return with_expensive_column(files, "documents", documents).drop("content")


def extract_training_documents(files: DataFrame) -> DataFrame:
    """Extract documents and their ``doc_pos`` from (file_id, content) rows. Malformed files are logged and skipped.

    Each document is chunked into rows of up to :data:`ITEMS_PER_ROW` ``participants`` starting at ``first_pos``, so
    only the task that parses a file holds all of it.
    """
    parsed = parse_training_files(files)
    file_columns = parsed.drop("documents").columns
    items = F.col("document.participants")
    is_malformed = F.col("documents").isNull().alias("is_broken")
    documents = parsed.select(
        *file_columns,
        is_malformed,
        F.posexplode_outer("documents").alias("doc_pos", "document"),
    )

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("first_pos"),
            F.slice(items, start + 1, ITEMS_PER_ROW).alias("participants"),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.array_size(items), F.lit(ITEMS_PER_ROW)), build_chunk
    )
    rows = materialize(
        documents.select(*file_columns, "is_broken", "doc_pos", F.inline_outer(chunks)),
        "training-files",
    )
    _log_malformed_files(rows.filter("is_broken"))
    return rows.filter(F.col("first_pos").isNotNull()).drop("is_broken")


def _log_malformed_files(files: DataFrame) -> None:
    num_malformed, example_file = files.agg(F.count("*"), F.min("file_id")).first()
    if num_malformed:
        log.warning(
            "Skipped %d training files that do not parse, such as %s",
            num_malformed,
            example_file,
        )


def _read_large_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`extract_training_documents`, but read files larger than :data:`MAX_WHOLE_BYTES` in parts."""
    parts = read_json_parts(
        spark, path, MAX_WHOLE_BYTES, filler=f'{{"playerId":"{CONTINUATION_MARKER}"}}'
    )
    fields_ddl = ", ".join(
        f"{name}: array<{participant_type()}>"
        for name in ("participants", CONTINUATION_MARKER)
    )
    parsed = materialize(
        parse_training_files(parts, f"struct<{fields_ddl}>"), "training-parts"
    )
    offsets = materialize(_compute_part_offsets(parsed), "training-places")
    _log_malformed_files(offsets.filter(F.col("is_broken") & (F.col("part_no") == 0)))

    valid_parts = parsed.hint("merge").join(
        offsets.filter(~F.col("is_broken")), ["file_id", "part_no"]
    )
    participants = F.col("document.participants")
    continuation = F.when(
        F.col("in_participants"), F.col("document")[CONTINUATION_MARKER]
    )
    return valid_parts.select(
        "*", F.posexplode("documents").alias("doc_no", "document")
    ).select(
        "file_id",
        (F.col("documents_before") + F.col("doc_no")).cast("int").alias("doc_pos"),
        F.when(participants.isNull(), F.col("items_before"))
        .otherwise(0)
        .cast("int")
        .alias("first_pos"),
        F.filter(
            F.coalesce(participants, continuation),
            lambda item: ~item["playerId"].eqNullSafe(CONTINUATION_MARKER),
        ).alias("participants"),
    )


def _compute_part_offsets(parsed: DataFrame) -> DataFrame:
    """Compute each part's document and participant offsets, and whether it starts inside a ``participants`` array."""

    def count_items_before_split(field: str) -> Column:
        items = F.try_element_at("documents", F.lit(-1))[field]
        return F.when(
            F.try_element_at(items, F.lit(-1))["playerId"] == CONTINUATION_MARKER,
            F.array_size(items) - 1,
        )

    trailing_counts = {
        "begun": count_items_before_split("participants"),
        "passed_on": count_items_before_split(CONTINUATION_MARKER),
    }
    parts = parsed.withColumns(
        {**trailing_counts, "finished": F.array_size("documents") - 1}
    ).drop("documents")
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn(
        "items",
        F.coalesce(
            F.sum(F.coalesce("begun", "passed_on")).over(preceding_window), F.lit(0)
        ),
    )
    # A part entirely inside an array only continues it. Look back past such parts to find where the array started.
    start_part = F.last(
        F.when(F.col("passed_on").isNull(), F.struct("begun", "items")),
        ignorenulls=True,
    ).over(preceding_window)
    return parts.select(
        "file_id",
        "part_no",
        F.bool_or(F.col("finished").isNull()).over(file_window).alias("is_broken"),
        F.coalesce(F.sum("finished").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        start_part["begun"].isNotNull().alias("in_participants"),
        (F.col("items") - start_part["items"]).alias("items_before"),
    )


def read_training_documents(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read training documents from a file or folder as rows with ``doc_id`` and ``participants``.

    With ``multi_line``, each file is a single JSON value, and large files are split for parallel parsing. Otherwise
    the files are JSON Lines, as written by :func:`write_training_documents`. By default, JSON Lines is inferred if
    every line is an object. Only this check and the JSON Lines reader require each line to fit in one task.
    """
    if multi_line is None:
        lines = spark.read.text(path, recursiveFileLookup=True)
        trimmed_line = F.btrim("value", F.lit(WHITE_SPACE))
        multi_line = not lines.filter(
            (trimmed_line != "") & ~trimmed_line.like("{%}")
        ).isEmpty()
    if not multi_line:
        return _read_json_lines(spark, path)
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_BYTES
    small_files = (
        files.filter(~is_large)
        .select("_metadata.file_path", "value")
        .toDF("file_id", "content")
    )
    documents = extract_training_documents(small_files)
    file_listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    if not file_listing.filter(is_large).isEmpty():
        documents = documents.unionByName(_read_large_file_documents(spark, path))
    doc_id = F.concat_ws("#", "file_id", "doc_pos").alias("doc_id")
    return documents.select(doc_id, "first_pos", "participants").repartition(
        "doc_id", "first_pos"
    )


def _read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with ``match_id`` as ``doc_id``. Documents without one use their path and a per-file sequence."""
    reader = spark.read.schema(
        f"match_id string, participants array<{participant_type()}>"
    )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("place")
    lines = reader.json(path, mode="FAILFAST", recursiveFileLookup=True).select(
        "*", "_metadata.file_path", position
    )
    lines = materialize(lines, "training-lines")
    without_id = number_rows(
        lines.filter(F.col("match_id").isNull()), ["file_path"], ["place"], "line_no"
    )
    with_id = lines.filter(F.col("match_id").isNotNull()).select(
        F.col("match_id").alias("doc_id"), "participants"
    )
    return with_id.union(
        without_id.select(F.concat_ws("#", "file_path", "line_no"), "participants")
    )


def write_training_documents(rows: DataFrame, folder: str) -> None:
    """Write labelled participants as JSON Lines to the ``normal`` and ``banned`` subfolders, one document per match."""
    item = F.struct("item_pos", F.struct("playerId", *STATISTICS).alias("stats"))
    participants = F.sort_array(F.collect_list(item))["stats"]
    for label, cohort in enumerate(COHORTS):
        documents = (
            rows.filter(F.col("banned") == label)
            .groupBy("match_id")
            .agg(participants.alias("participants"))
        )
        documents.write.json(f"{folder}/{cohort}")
