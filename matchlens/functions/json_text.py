"""Strict JSON parsing, and key updates that preserve the rest of the document.

``from_json`` alone is too permissive for stored responses: it ignores content after the first value and returns
partial results for malformed input. This module wraps the text in an envelope, a map that parses to exactly its
two expected keys only if the text is a single JSON value. The envelope uses a random sentinel key so that input
cannot close the envelope and inject another.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
_SENTINEL_KEY = f"items_{secrets.token_hex(8)}"


def _parse_envelope_sql(column: str, *fields: str) -> str:
    """Build SQL that parses the column's text as the only element of the envelope's ``value`` array."""
    ddl = ", ".join([*fields, "damaged string"])
    options = (
        "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damaged')"
    )
    return f"""from_json('{{"{_SENTINEL_KEY}":{{"value":[' || `{column}` || '],"{_SENTINEL_KEY}":[]}}}}', '{ddl}', {options})"""


def parse_json_as_array(column: str, ddl: str) -> Column:
    """Parse the column into a one-element array, or null unless it is one complete JSON value matching ``ddl``.

    Fields with a type mismatch become null. Only text with such a field is parsed again to validate its syntax.
    """
    is_well_formed = f"parsed.damaged IS NULL OR {_parse_envelope_sql(column, 'unused int')}.damaged IS NULL"
    values = f"parsed.{_SENTINEL_KEY}['value']"
    is_valid = f"map_keys(parsed.{_SENTINEL_KEY}) = array('value', '{_SENTINEL_KEY}') AND size({values}) = 1 AND ({is_well_formed})"
    parsed = _parse_envelope_sql(column, f"{_SENTINEL_KEY} map<string, array<{ddl}>>")
    return F.expr(
        f"transform(array({parsed}), parsed -> if({is_valid}, {values}, NULL))[0]"
    )


def parse_json_strict(column: str, ddl: str) -> Column:
    """Parse the column as a single JSON value, or return null; see :func:`parse_json_as_array`."""
    return F.get(parse_json_as_array(column, ddl), 0)


def is_json_object(column: str) -> Column:
    """Return true if the column is a single well-formed JSON object, regardless of its fields."""
    return parse_json_strict(column, "struct<>").isNotNull()


def append_key(document: Column, key: str, json_value: Column) -> Column:
    """Append a top-level key to the text of a non-empty JSON object."""
    text = F.btrim(document, F.lit(WHITE_SPACE))
    return F.concat(
        F.left(text, F.length(text) - 1), F.lit(f',"{key}":'), json_value, F.lit("}")
    )


def set_key(document: Column, key: str, value: Column) -> Column:
    """Set the top-level ``key`` to the struct ``value`` in the text of a non-empty JSON object.

    The key is appended to the original text. The document is reserialized only if it already contains the key.
    """
    other_entries = F.map_filter(
        F.from_json(document, "map<string, variant>"), lambda name, _: name != key
    )
    has_key = document.contains(key) & F.array_contains(
        F.json_object_keys(document), key
    )
    return append_key(
        F.when(has_key, F.to_json(other_entries)).otherwise(document),
        key,
        F.to_json(value),
    )
