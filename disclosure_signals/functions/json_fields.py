"""Strict JSON document parsing and Python-style field rendering as Column expressions.

A Bronze document is accepted only when it is exactly one JSON value
surrounded by JSON white space, as a strict JSON loader would require.
Spark's JSON reader stops after the first complete value, so the document is
wrapped in an array together with a sentinel element: the parse is valid only
when the array holds exactly the document and the sentinel, in that order.
NaN and Infinity literals are accepted, and a repeated key keeps its last
value (see ``session.REQUIRED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel appended after the document; its decoded text never occurs in filings.
_SENTINEL_JSON = '"\\u0000\\u0001\\u0002end-of-document\\u0002\\u0001\\u0000"'
_SENTINEL_TEXT = "\u0000\u0001\u0002end-of-document\u0002\u0001\u0000"

# Options that make Spark's JSON reader as strict as a standard JSON loader.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

# White space allowed around a JSON value, and white space for the "empty" test.
_JSON_WS = "[ \\t\\n\\r]*"
_BLANK = "^(?U)[\\s\\x1c-\\x1f]*$"


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only white space."""
    return text.rlike(_BLANK)


def _wrapped_text(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]"))


def parse_wrapped(text: Column) -> Column:
    """``array<variant>``: [document, sentinel] when the text is one JSON value.

    Uses the general JSON reader, which also accepts NaN and Infinity.
    """
    return F.from_json(_wrapped_text(text), "array<variant>", STRICT_JSON_OPTIONS)


def single_valid(parsed: Column) -> Column:
    """True when ``parsed`` (from :func:`parse_wrapped`) holds exactly one JSON value."""
    sentinel = F.try_variant_get(F.element_at(parsed, 2), "$", "string")
    return F.coalesce((F.size(parsed) == 2) & (sentinel == F.lit(_SENTINEL_TEXT)), F.lit(False))


def parse_document(text: Column) -> tuple[Column, Column]:
    """(valid, document variant) for a text that must be exactly one JSON value.

    The fast path is the dedicated variant parser.  It rejects NaN and
    Infinity literals, so only texts that fail it and mention one of them
    take the general JSON reader.
    """
    fast = F.try_parse_json(_wrapped_text(text))
    fast_valid = F.coalesce(
        (F.try_variant_get(fast, "$[1]", "string") == F.lit(_SENTINEL_TEXT))
        & F.variant_get(fast, "$[2]", "variant").isNull(), F.lit(False))
    needs_slow = ~fast_valid & (text.contains("NaN") | text.contains("Infinity"))
    slow = F.when(needs_slow, parse_wrapped(text))
    slow_valid = F.coalesce(needs_slow & single_valid(slow), F.lit(False))
    valid = fast_valid | slow_valid
    doc = F.when(fast_valid, F.variant_get(fast, "$[0]", "variant")) \
        .when(slow_valid, F.element_at(slow, 1))
    return valid, doc


def starts_with_object(text: Column) -> Column:
    """For a valid document: True when its single value is a JSON object."""
    return text.rlike("^" + _JSON_WS + "\\{")


def field(value: Column, key: str) -> Column:
    """The variant stored under ``key`` (NULL when the key is absent)."""
    return F.variant_get(value, f"$['{key}']", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def is_container(k: Column) -> Column:
    """True for an ARRAY or OBJECT type name."""
    return k.startswith("ARRAY") | k.startswith("OBJECT")


def is_scalar_non_string(k: Column) -> Column:
    """True for the type name of a JSON null, number or boolean."""
    return (k == "VOID") | (k == "BOOLEAN") | (k == "DOUBLE") | (k == "FLOAT") | \
        k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def long_integers(text: Column, keys: list[str]) -> Column:
    """Values as written under ``keys`` of a JSON object's text; NULL unless it holds a number too long for any type."""
    written = F.from_json(text, ", ".join(f"`{key}` string" for key in keys), STRICT_JSON_OPTIONS)
    return F.when(text.rlike("[0-9]{39}"), written)


def python_text(v: Column, k: Column, default: str, digits: Column) -> Column:
    """Render a JSON value as Python's ``str()`` would after a JSON load.

    ``k`` is the value's type name (:func:`kind`).  Absent gives ``default``;
    null gives 'None'; booleans 'True'/'False'; integers their decimal
    digits; strings as decoded; NaN/Infinity as 'nan'/'inf'/'-inf'; arrays
    and objects as compact JSON.  ``digits`` gives a number as it was written
    (:func:`long_integers`), for integers that the parser could only keep as
    floating-point numbers.
    """
    as_string = F.try_variant_get(v, "$", "string")
    is_float = (k == "DOUBLE") | (k == "FLOAT")
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull(), F.lit(default))
        .when(k == "STRING", as_string)
        .when(k == "VOID", F.lit("None"))
        .when(k == "BOOLEAN", F.when(as_string == "true", F.lit("True")).otherwise(F.lit("False")))
        .when(is_float & F.isnan(as_double), F.lit("nan"))
        .when(is_float & (as_double == float("inf")), F.lit("inf"))
        .when(is_float & (as_double == float("-inf")), F.lit("-inf"))
        .when(k.startswith("ARRAY") | k.startswith("OBJECT"), F.to_json(v))
        .when(is_float & F.coalesce(digits.rlike("^-?[0-9]+$"), F.lit(False)), digits)
        .otherwise(as_string)
    )
