"""tidemark: a change-data-capture warehouse built from Spark DataFrame operators.

Row changes captured from an operational database arrive as keyed change records.
tidemark validates and decodes them, lands them once in an append-only raw log,
rebuilds each entity's latest state, keeps type-2 history for slowly changing
dimensions, joins facts to the dimension versions valid at the time, and audits
the result with data-quality and reconciliation checks.

Layout:

* ``tidemark.spec``       entity specs (topic, key, row image, tracked columns)
* ``tidemark.sources``    readers for tables, change records and the raw log
* ``tidemark.functions``  column expressions (JSON validation, wire formats)
* ``tidemark.operators``  generic DataFrame operators (decode, latest state,
                          SCD2, point-in-time join, checks, capture)
* ``tidemark.plans``      the shop warehouse: models, marts, checks, builds
* ``tidemark.streaming``  Structured Streaming ingestion into the raw log
"""

__version__ = "0.1.0"
