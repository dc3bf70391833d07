"""Decoding, parsing and serialising message payloads.

A payload is UTF-8 bytes holding one JSON object.  Bad bytes become U+FFFD,
keys match exactly, non-string values are kept as compact JSON text, and a
payload that is not a JSON object gives NULL fields.  Parsing is strict
JSON: single quotes and NaN are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.schemas import ALERT_TEXT, EVENT_FIELDS, event_struct_ddl

JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as text, invalid UTF-8 replaced by U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def parse_event(text: Column, fields=EVENT_FIELDS) -> Column:
    """Parse payload text into a struct of string fields with a fixed schema."""
    end = F.sha2(text, 256)
    both = _with_end(text, F.concat(F.lit(f'{{"{fields[0]}":"'), end, F.lit('"}')), f"array<struct<{event_struct_ddl(fields)}>>")
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))[fields[0]] == end), F.get(both, F.lit(0)))


def _with_end(text: Column, end: Column, kind: str) -> Column:
    """The payload read as the first of two elements of an array, whose second marks its end.

    The parser stops after the first value of a text, so what follows would go
    unseen.  The mark holds the payload's own digest, which no payload can contain.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), kind, JSON_READ_OPTIONS)


def json_kind(text: Column) -> Column:
    """'object', 'array', 'scalar' or 'null' for text that is one valid JSON value, NULL if it isn't."""
    end = F.sha2(text, 256)
    both = _with_end(text, F.concat(F.lit('"'), end, F.lit('"')), "array<string>")
    first = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1)) == end),
                  F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array"))
                  .when(first == "n", F.lit("null")).otherwise(F.lit("scalar")))


def json_value(*cols: str | Column) -> Column:
    """A JSON object of the given columns in order; NULL fields are left out."""
    return F.to_json(F.struct(*cols))


def alert_value(user_id: Column | str = "user_id") -> Column:
    """The fraud alert message: the user id and a fixed text."""
    user_id = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.to_json(F.struct(user_id.alias("user_id"), F.lit(ALERT_TEXT).alias("alert")))
