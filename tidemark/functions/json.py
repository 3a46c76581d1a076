"""Strict JSON tests as built-in column expressions.

Envelopes are parsed once into a VARIANT with ``try_parse_json`` (NULL for text that
is not JSON) and then navigated with ``variant_get``, which reads the binary
encoding without re-parsing. ``schema_of_variant`` is only applied to small scalar
nodes, never to a whole envelope.

Two documented differences from a strict JSON decoder: trailing text after a
complete JSON value is accepted, and an object with a repeated key is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that represent a JSON integer (no fraction, no exponent).
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The first and last microsecond of the years 1 to 9999, in UTC, since 1970.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def parse(text: Column) -> Column:
    """VARIANT for JSON text, NULL when the text is not JSON."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    """The node at ``path`` as VARIANT; NULL when absent (or ``v`` is not a container)."""
    return F.variant_get(v, path, "variant")


def get_as(v: Column, path: str, dtype: str) -> Column:
    """The node at ``path`` cast to ``dtype``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, dtype)


def is_object(v: Column) -> Column:
    """True when ``v`` is a JSON object; False for any other value or SQL NULL.

    Casting a variant to a struct succeeds only for objects, and the probe struct
    reads a single (usually absent) field, so nothing else of the node is copied.
    """
    probe = F.try_variant_get(v, "$", "struct<__probe__: boolean>")
    return F.coalesce(probe.isNotNull(), F.lit(False))


def is_instant_or_null(v: Column, text: Column, path: str) -> Column:
    """True when ``v`` is absent, JSON null or a JSON integer that is, as microseconds
    since 1970, an instant of the years 1 to 9999 (booleans, strings and fractions are
    not integers).

    A VARIANT drops the zeros of ``1.0``, so a number without decimals is also looked
    up as it is written, at ``path`` of the JSON ``text``."""
    kind = F.schema_of_variant(v)
    whole = kind.isin(*_INTEGER_KINDS) | (
        kind.rlike(r"^DECIMAL\(\d+,0\)$")
        & F.coalesce(F.get_json_object(text, path).rlike(r"^-?\d+$"), F.lit(False)))
    inside = F.coalesce(get_as(v, "$", "bigint").between(FIRST_MICROS, LAST_MICROS), F.lit(False))
    return v.isNull() | F.is_variant_null(v) | (whole & inside)


def to_text(v: Column) -> Column:
    """Compact JSON text of a variant node."""
    return F.to_json(v)
