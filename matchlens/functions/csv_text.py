"""Parse CSV lines whose schema varies between files, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use standard quoting and disable trimming so text round-trips exactly.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    inner_text = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Cells may be double-quoted, with embedded quotes escaped by doubling."""
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def decimal_or_null(cell: Column) -> Column:
    """Parse a decimal as a double, or return null. A plain cast would also accept ``NaN``, ``1d`` and padded text."""
    return F.when(cell.rlike(_DECIMAL_PATTERN), cell.cast("double"))
