"""Wire formats of the change stream, as column expressions.

Row images carry money as strings with two decimals (``"12.30"``) and timestamps
as ISO-8601 UTC text with six fractional digits and a ``Z``; ids and quantities are
JSON numbers. ``to_json`` alone would drop NULL fields, cut timestamps to
milliseconds and write decimals as numbers, so each field is rendered explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_micros(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds (the session zone is pinned to UTC)."""
    return F.date_format(ts, ISO_MICROS)


def image_value(c: Column, dtype: T.DataType) -> Column:
    """Render one row-image field the way the connector sends it."""
    if isinstance(dtype, T.DecimalType):
        return c.cast(T.DecimalType(dtype.precision, dtype.scale)).cast("string")
    if isinstance(dtype, T.TimestampType):
        return iso_micros(c)
    return c


def row_image(cols: dict[str, tuple[Column, T.DataType]]) -> Column:
    """JSON object text of a row image, NULL fields kept."""
    fields = [image_value(c, t).alias(name) for name, (c, t) in cols.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
