"""Split large JSON files into parts that can be parsed in parallel.

A file contains one document or an array of documents. It is read in input splits and grouped into blocks delimited by
opening braces. Cumulative quote and bracket counts identify which of these braces start a document or an item in one
of its arrays. The file is split at those points: any open structures are closed before the boundary and reopened
after it. The file is therefore valid JSON if and only if all its parts are.
"""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.json_text import WHITE_SPACE
from matchlens.workspace import materialize

OBJECTS_PER_BLOCK = 997
# Key for an array continued from the previous part. Randomized to avoid collisions with keys in the input.
CONTINUATION_MARKER = f"continued_{secrets.token_hex(8)}"


def read_json_parts(
    spark: SparkSession, path: str, above_bytes: int, filler: str
) -> DataFrame:
    """Read files larger than ``above_bytes`` as (file_id, part_no, content) rows.

    The last document of a part continues as the first document of the next. At a boundary between documents, it is
    an empty placeholder. A split array ends with the extra item ``filler`` and continues under the key
    :data:`CONTINUATION_MARKER`.
    """
    fragments = spark.read.text(path, lineSep="{", recursiveFileLookup=True)
    fragments = fragments.filter(F.col("_metadata.file_size") > above_bytes).select(
        F.col("_metadata.file_path").alias("file_id"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("piece_no"),
        "value",
    )
    block_key = F.struct(
        "file_block_start", F.expr(f"piece_no div {OBJECTS_PER_BLOCK} AS number")
    ).alias("block")
    blocks = fragments.groupBy("file_id", "file_size", block_key).agg(
        _concat_ordered("value", "piece_no", "{").alias("text")
    )
    blocks = materialize(blocks, "json-blocks")
    part_blocks = blocks.join(
        _compute_part_boundaries(blocks, filler), ["file_id", "block"], "left"
    )
    part_blocks = part_blocks.withColumn(
        "text", F.concat_ws("", "opening", "text", "closing")
    )
    return part_blocks.groupBy("file_id", "part_no").agg(
        _concat_ordered("text", "block", "").alias("content")
    )


def _concat_ordered(text: str, order_by: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text)))[text], separator
    )


def _bracket_depth_delta(unescaped: Column) -> Column:
    """Return the number of opening brackets minus closing brackets, ignoring string literals."""
    without_strings = F.regexp_replace(unescaped, '"[^"]*"?', "")
    return F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
        without_strings, F.lit(r"[\]}]")
    )


def _compute_part_boundaries(blocks: DataFrame, filler: str) -> DataFrame:
    """Compute each block's ``part_no``, ``opening`` and ``closing``. The text is dropped before windowing."""
    unescaped = F.regexp_replace("text", r"(?s)\\.", "")
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    block_stats = blocks.withColumns(
        {
            "bytes": F.octet_length("text") + 1,
            "quotes": F.regexp_count(unescaped, F.lit('"')),
            "rise": _bracket_depth_delta(F.concat(unescaped, F.lit("{"))),
            "rise_from_string": _bracket_depth_delta(
                F.concat(F.lit('"'), unescaped, F.lit("{"))
            ),
            "starts_array": trimmed.startswith("["),
            "ends_in_comma": trimmed.endswith(","),
        }
    ).drop("text")
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = F.sum("quotes").over(preceding_window) % 2 == 1
    block_stats = block_stats.withColumns(
        {"in_string": in_string, "is_array": F.first("starts_array").over(file_window)}
    )

    is_array = F.col("is_array")
    depth_delta = F.when(F.col("in_string"), F.col("rise_from_string")).otherwise(
        F.col("rise")
    )
    # A document's opening brace is at depth 1; the braces of its array items are at depth 3.
    depth = F.sum(depth_delta).over(preceding_window) - is_array.cast("int")
    is_element = ~F.col("in_string") & F.lag("ends_in_comma").over(file_window)
    candidates = block_stats.withColumn("level", F.when(is_element, depth))
    is_item_start = F.col("level") == 3
    is_boundary = F.coalesce(
        is_item_start | (is_array & (F.col("level") == 1)), F.lit(False)
    )

    prefix = F.concat_ws(
        "",
        F.when(is_array, "["),
        F.when(is_item_start, f'{{"{CONTINUATION_MARKER}":['),
        F.lit("{"),
    )
    suffix = F.concat_ws(
        "", F.when(is_item_start, f"{filler}]}}").otherwise("{}"), F.when(is_array, "]")
    )
    # The reader drops a byte order mark and a trailing opening brace. Either one makes the file invalid.
    has_missing_bytes = F.lead("block").over(file_window).isNull() & (
        F.sum("bytes").over(file_window) <= F.col("file_size")
    )
    return candidates.select(
        "file_id",
        "block",
        F.count_if(is_boundary).over(file_window).alias("part_no"),
        F.when(is_boundary, prefix)
        .when(F.row_number().over(file_window) > 1, "{")
        .alias("opening"),
        F.when(has_missing_bytes, "{")
        .otherwise(F.lead(F.when(is_boundary, suffix)).over(file_window))
        .alias("closing"),
    )
