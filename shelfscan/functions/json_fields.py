"""Typed reads of fields from model answers held as JSON text.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (invalid JSON gives
NULL); each field's JSON type is read with ``schema_of_variant`` so that integrality
and string-versus-number checks are exact rather than coercing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT; NULL unless the whole text is one JSON value.

    The parser stops after the first value. Text that goes on after it fails to parse as the
    only item of an array or as the only field of an object.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("\n}"))).isNotNull())
    return F.when(alone, F.try_parse_json(body))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT; NULL when it is missing."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def kind(x: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ARRAY<…>, OBJECT<…>, VOID; NULL when missing."""
    return F.schema_of_variant(x)


def is_null_value(x: Column) -> Column:
    """Missing or JSON null."""
    return x.isNull() | (kind(x) == "VOID")


def _is_number(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


class Typed:
    """A field read with a type rule: ``value`` (NULL when missing, JSON null or mistyped) and ``ok``."""

    def __init__(self, value: Column, ok: Column):
        self.value = value
        self.ok = ok


def string_field(x: Column) -> Typed:
    k = kind(x)
    return Typed(F.when(k == "STRING", F.try_variant_get(x, "$", "string")), is_null_value(x) | (k == "STRING"))


def number_field(x: Column) -> Typed:
    """Any JSON number, as a double."""
    k = kind(x)
    good = _is_number(k)
    return Typed(F.when(good, F.try_variant_get(x, "$", "double")), is_null_value(x) | good)


def integral_number_field(x: Column) -> Typed:
    """An integral JSON number (``7`` or ``7.0``), as a bigint."""
    k = kind(x)
    as_double = F.try_variant_get(x, "$", "double")
    as_long = F.try_variant_get(x, "$", "bigint")
    integral = (k.isin(*INTEGER_KINDS)
                | ((k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")) & (as_double == F.floor(as_double))
                   & as_long.isNotNull()))
    return Typed(F.when(integral, as_long), is_null_value(x) | F.coalesce(integral, F.lit(False)))


def lenient_integer_field(x: Column) -> Typed:
    """An integral JSON number or a string of digits (``"300"`` gives 300; ``300.5`` is mistyped)."""
    number = integral_number_field(x)
    k = kind(x)
    text = F.try_variant_get(x, "$", "string")
    digits = (k == "STRING") & text.rlike(r"^[0-9]+$")
    from_text = F.when(digits, text.try_cast("bigint"))
    ok = number.ok | (digits & from_text.isNotNull())
    return Typed(F.coalesce(number.value, from_text), F.coalesce(ok, F.lit(False)))


def boolean_field(x: Column) -> Typed:
    """A JSON boolean, or the string ``true``/``false``."""
    k = kind(x)
    text = F.try_variant_get(x, "$", "string")
    value = (F.when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
             .when((k == "STRING") & (text == "true"), F.lit(True))
             .when((k == "STRING") & (text == "false"), F.lit(False)))
    return Typed(value, is_null_value(x) | value.isNotNull())


def string_list_field(x: Column) -> Typed:
    """A JSON list whose elements are all strings."""
    k = kind(x)
    as_list = F.try_variant_get(x, "$", "array<variant>")
    all_strings = F.forall(as_list, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    good = k.startswith("ARRAY<") & all_strings
    value = F.when(good, F.try_variant_get(x, "$", "array<string>"))
    return Typed(value, is_null_value(x) | F.coalesce(good, F.lit(False)))
