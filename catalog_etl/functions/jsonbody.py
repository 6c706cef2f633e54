"""Reading recorded response bodies: JSON objects, their typed fields and their keys."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.schemas import (
    CORRUPT_COLUMN,
    DEFAULT_DESCRIPTION,
    LISTING_ELEMENT_SCHEMA,
    RAW_RECORD_COLUMNS,
    RAW_RECORD_PARSE_SCHEMA,
)

from catalog_etl.functions.fields import get_or_default

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def is_one_json_value(text: Column) -> Column:
    """True when the text is one well-formed JSON value and nothing else.

    Spark's readers stop after the first value and accept some non-JSON (single quotes, bare NaN).
    Read strictly between two fields of an outer object, anything too much or too little breaks that
    object. An object that repeats a key is ambiguous and counts as malformed.
    """
    framed = F.concat(F.lit('{"body":'), text, F.lit(',"end":0}'))
    whole = F.json_object_keys(framed) == F.array(F.lit("body"), F.lit("end"))
    return F.coalesce(F.try_parse_json(framed).isNotNull() & whole, F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False)) & is_one_json_value(body)


def parse_raw_record(body: Column) -> Column:
    """The body parsed into the eleven raw record fields plus a corrupt-record marker.

    A field that does not fit its type leaves the text in the marker column.
    """
    return F.from_json(body, RAW_RECORD_PARSE_SCHEMA, _PARSE_OPTIONS)


TEXT_FIELDS = ("slug", "name", "released", "background_image", "description")
TAG_FIELDS = ("parent_platforms", "genres")


def kind_of_field(value: Column, path: str) -> Column:
    """The type of a field of a VARIANT as Spark names it; null if the field is absent."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def fields_have_their_types(value: Column) -> Column:
    """True unless a text field or a platform or genre name holds a non-string, or the rating holds a string.

    The JSON reader turns a number in a text field into its text and the text "NaN" into a number, so
    the types are taken from the record as a VARIANT. Null and absent fields are fine.
    """
    ok = F.coalesce(kind_of_field(value, "$.rating") != "STRING", F.lit(True))
    for name in TEXT_FIELDS:
        ok = ok & F.coalesce(kind_of_field(value, f"$.{name}").isin("STRING", "VOID"), F.lit(True))
    for name in TAG_FIELDS:
        ok = ok & F.coalesce(~kind_of_field(value, f"$.{name}").rlike(r"[<,] ?name: (?!STRING|VOID)"), F.lit(True))
    return ok


def raw_record_fits(parsed: Column, body: Column) -> Column:
    """True when a body, parsed as a raw record, is one JSON object whose fields all fit the record's types."""
    fits = F.coalesce(parsed.isNotNull() & parsed.getField(CORRUPT_COLUMN).isNull(), F.lit(False))
    return fits & is_json_object(body) & fields_have_their_types(F.try_parse_json(body))


def raw_record_columns(parsed: Column, body: Column) -> list[Column]:
    """The eleven fields of a parsed body; an absent description gets the default text."""
    cols = []
    for name in RAW_RECORD_COLUMNS:
        value = parsed.getField(name)
        if name == "description":
            value = get_or_default(body, value, "description", DEFAULT_DESCRIPTION)
        cols.append(value.alias(name))
    return cols


def body_description(body: Column) -> Column:
    """The description of a body that fits the raw record types, as `raw_record_columns` gives it."""
    value = F.from_json(body, "description STRING").getField("description")
    return get_or_default(body, value, "description", DEFAULT_DESCRIPTION)


def body_id(body: Column) -> Column:
    """The body's top-level id as an integer; null if absent, null or not an integer."""
    return F.from_json(body, "id BIGINT").getField("id")


def parse_results(body: Column) -> Column:
    """A listing body's `results` as an array of element texts (null when absent or not an array)."""
    return F.from_json(body, "results ARRAY<STRING>").getField("results")


def parse_listing_element(element: Column) -> Column:
    """A listing element read leniently: each field is null when absent or of another type."""
    return F.from_json(element, LISTING_ELEMENT_SCHEMA)


_JSON_SPACE = " \t\n\r"


def _skip(text: str, i: int) -> int:
    while i < len(text) and text[i] in _JSON_SPACE:
        i += 1
    return i


def results_texts(body: str | None) -> list[str] | None:
    """The exact text of each element of a JSON object's top-level `results` array, in order.

    None when the body is not a JSON object with a `results` array. Values are scanned with the
    standard decoder, so element text is cut from the body unchanged (spacing and escapes kept).
    """
    if body is None:
        return None
    decoder = json.JSONDecoder()
    try:
        i = _skip(body, 0)
        if body[i] != "{":
            return None
        i = _skip(body, i + 1)
        if body[i] == "}":
            return None
        while True:
            key, i = decoder.raw_decode(body, i)
            i = _skip(body, i)
            if body[i] != ":":
                return None
            i = _skip(body, i + 1)
            if key == "results" and body[i] == "[":
                texts: list[str] = []
                i = _skip(body, i + 1)
                if body[i] == "]":
                    return texts
                while True:
                    start = i
                    _, i = decoder.raw_decode(body, i)
                    texts.append(body[start:i])
                    i = _skip(body, i)
                    if body[i] == "]":
                        return texts
                    if body[i] != ",":
                        return None
                    i = _skip(body, i + 1)
            _, i = decoder.raw_decode(body, i)
            i = _skip(body, i)
            if body[i] != ",":
                return None
            i = _skip(body, i + 1)
    except (ValueError, IndexError):
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _results_texts_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(results_texts, na_action="ignore")


def results_element_texts(body: Column) -> Column:
    """Exact text of each `results` element of a listing body (array, null when unusable)."""
    return _results_texts_udf(body)


def array_texts(content: str | None) -> list[str] | None:
    """The text of each element of a JSON array, in order; None if the content is anything else.

    Only one element is decoded at a time, so the size of the whole doesn't matter. An element in which
    an object repeats a key is written anew with the last value.
    """
    repeated = False

    def last_values(pairs: list[tuple[str, object]]) -> dict:
        nonlocal repeated
        found = dict(pairs)
        repeated = repeated or len(found) < len(pairs)
        return found

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    decoder = json.JSONDecoder(object_pairs_hook=last_values, parse_constant=refuse)
    texts: list[str] = []
    try:
        i = _skip(content or "", 0)
        if content[i] != "[":
            return None
        i = _skip(content, i + 1)
        more = content[i] != "]"
        while more:
            start, repeated = i, False
            value, i = decoder.raw_decode(content, start)
            texts.append(json.dumps(value, ensure_ascii=False) if repeated else content[start:i])
            i = _skip(content, i)
            if more := content[i] == ",":
                i = _skip(content, i + 1)
        return texts if content[i] == "]" and _skip(content, i + 1) == len(content) else None
    except (ValueError, IndexError, TypeError, RecursionError):
        return None


#: Whole files are large, so they pass through Python in batches of a hundred, not in Arrow's of thousands.
_array_texts_udf = F.udf(array_texts, T.ArrayType(T.StringType()), useArrow=False)


def array_element_texts(content: Column) -> Column:
    """Text of each element of a JSON array; null for anything else."""
    return _array_texts_udf(content)
