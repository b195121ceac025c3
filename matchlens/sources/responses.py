"""Parse and validate responses from the game's API.

A response is usable if its HTTP status is 200 and its body is a single complete JSON object containing the
top-level array required for its response type.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.json_text import is_json_object, parse_json_strict
from matchlens.functions.values import with_expensive_column

log = logging.getLogger(__name__)


def parse_responses(responses: DataFrame, ddl: str, required_array: str) -> DataFrame:
    """Add the parsed body as ``document``, a ``usable`` flag, and a ``reason`` for rejected responses.

    The reason is ``http_error``, ``malformed`` or ``missing_field``. Only bodies that do not match ``ddl``
    are parsed a second time, to distinguish the last two.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    parsed = with_expensive_column(
        responses, "document", F.when(is_http_ok, parse_json_strict("body", ddl))
    )
    usable = is_http_ok & F.col("document")[required_array].isNotNull()
    reject_reason = (
        F.when(~is_http_ok, "http_error")
        .when(is_json_object("body"), "missing_field")
        .otherwise("malformed")
    )
    return parsed.withColumns(
        {"usable": usable, "reason": F.when(~usable, reject_reason)}
    )


def is_usable() -> Column:
    """Return true for rows that :func:`parse_responses` did not reject."""
    return F.col("usable")


def log_rejected_responses(**parsed_by_type: DataFrame) -> None:
    """Log the number of distinct rejected responses by response type and reason."""
    rejects = (
        df.filter(~is_usable()).select(
            F.lit(response_type).alias("kind"), "reason", "response_id"
        )
        for response_type, df in parsed_by_type.items()
    )
    counts = (
        reduce(DataFrame.union, rejects)
        .groupBy("kind", "reason")
        .agg(F.count_distinct("response_id"))
    )
    for response_type, reason, count in sorted(counts.collect()):
        log.warning("Skipped %d %s responses: %s", count, response_type, reason)
