"""The JSON wire codec: one JSON object per message value.

Decoding follows a fixed schema and never infers one.  A value decodes only
when its bytes are valid UTF-8 and its text is one JSON object, white space
around it allowed.  Inside the object each field must have the right JSON
kind: integers for ``planeId`` and ``timestamp`` (quoted digits and fractions
give null), numbers for the doubles (integers included).  A field of the wrong
kind is null on its own; the other fields still decode.

Neighbour pairs travel as ``{"_1": distance, "_2": planeId}`` and are renamed
to ``distance`` / ``planeId`` on decode.  A neighbour list decodes only when it
is a list of objects; a list with any other element decodes as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space, which may pad a value on either side.
_JSON_SPACE = " \t\r\n"


def wire_text(value: str = "value") -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def object_text(value: str = "value") -> Column:
    """The value as text when it can hold one JSON object, else null.

    Values that are not valid UTF-8 are unparsable as a whole, so they give null
    here rather than a repaired text.
    """
    text = F.col(value).cast("string")
    body = F.trim(text, F.lit(_JSON_SPACE))
    return F.when(F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}"), body)


def decode_value(value: str, schema: T.StructType | T.MapType) -> Column:
    """Decode a JSON object value into a struct or map of ``schema``; null when it is no object.

    The text is read as the only element of a list, so anything after the object
    makes it unreadable.  Single quotes and non-finite numbers are not JSON.
    """
    listed = F.from_json(F.concat(F.lit("["), object_text(value), F.lit("]")), T.ArrayType(schema),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Bound once by the lambda, so that the text is parsed once.
    return F.get(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def neighbours_from_wire(pairs: Column) -> Column:
    """Rename wire pairs ``_1``/``_2`` to ``distance``/``planeId``; null if any element is not an object."""
    renamed = F.transform(pairs, lambda p: F.struct(
        p["_1"].alias("distance"), p["_2"].alias("planeId")))
    return F.when(F.exists(pairs, lambda p: p.isNull()), F.lit(None)).otherwise(renamed)


def neighbours_to_wire(pairs: Column) -> Column:
    """Pairs as the wire spells them: ``{"_1": distance, "_2": planeId}``."""
    return F.transform(pairs, lambda p: F.struct(
        p["distance"].alias("_1"), p["planeId"].alias("_2")))


def encode_value(columns: list[Column | str]) -> Column:
    """One JSON object text holding the given columns; null fields are left out."""
    return F.to_json(F.struct(*columns))
