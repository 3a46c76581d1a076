"""Erasure of personal fields from the change log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import record_id

PERSONAL = ("email", "first_name", "last_name")


def _change(node: Column, names: Sequence[str], to: Callable[[Column], Column]) -> Column:
    """A JSON object with the values of ``names`` changed; any other JSON value as it is."""
    fields = F.try_variant_get(node, "$", "map<string, variant>")
    changed = F.transform_values(fields, lambda name, value: F.when(name.isin(list(names)), to(value)).otherwise(value))
    return F.when(fields.isNotNull(), F.to_variant_object(changed)).otherwise(node)


def without_fields(envelope: Column, names: Sequence[str]) -> Column:
    """The envelope's JSON with ``names`` null in both row images, wherever an image has them."""
    image = lambda node: _change(node, names, lambda _: F.parse_json(F.lit("null")))
    payload = lambda node: _change(node, ("before", "after"), image)
    return F.to_json(_change(F.parse_json(envelope), ("payload",), payload))


def erased(rows: DataFrame, gone: DataFrame, names: Sequence[str] = PERSONAL) -> DataFrame:
    """``rows`` of one topic with ``erased``: whether the id of the record key is in ``gone``.

    Payloads of those rows lose the fields ``names``; all others stay byte for byte."""
    ids = gone.toDF("_gone").where("_gone is not null").distinct()
    hit = F.col("_gone").isNotNull()
    return (rows.withColumn("_id", record_id()).join(ids, F.col("_id") == F.col("_gone"), "left")
            .withColumn("event_payload", F.when(hit & F.col("event_payload").isNotNull(),
                                                without_fields(F.col("event_payload"), names)).otherwise(F.col("event_payload")))
            .withColumn("erased", hit).drop("_id", "_gone"))
