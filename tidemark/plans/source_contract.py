"""The source schema's constraints, checked on table dumps.

The operational database declares primary keys, NOT NULL columns, a unique
e-mail, a unique (order, product) pair per item, four foreign keys, non-negative
money, positive quantities and three value sets. A dump is a table-by-table
export, identified by the UTC date of ``dump_at``; its five tables are checked
against each other. Output: one row per ``(dump_date, table, rule, id)`` violated.

Each table is read once. Rules on single rows are settled right then. For the others, a
row claims keys: its own, of which there must be one, and those it refers to, which must
exist. One aggregate over the claims of all tables finds the keys that break a rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.spec import BY_NAME, ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES

# Table to rule to the columns that identify a row, besides the id.
UNIQUE = {"customers": {"email_unique": ["email"]}, "order_items": {"pair_unique": ["order_id", "product_id"]}}
# Table to rule to the column that refers to another table, and that table.
REFERENCES = {"orders": {"fk_customer": ("customer_id", "customers")},
              "order_items": {"fk_order": ("order_id", "orders"), "fk_product": ("product_id", "products")},
              "payments": {"fk_order": ("order_id", "orders")}}
MONEY_COLUMNS = {"products": "price", "orders": "total_amount", "order_items": "unit_price", "payments": "amount"}
VALUES = {"orders": {"order_status": ("status", ORDER_STATUSES)},
          "payments": {"payment_status": ("status", PAYMENT_STATUSES), "payment_method": ("payment_method", PAYMENT_METHODS)}}


def _row_rules(table: str) -> dict[str, Column]:
    """Rule to the condition of a violating row."""
    rules = {"not_null": reduce(Column.__or__, [F.col(c).isNull() for c in ["id", *BY_NAME[table].attribute_names]])}
    if table in MONEY_COLUMNS:
        rules["money"] = F.col(MONEY_COLUMNS[table]) < 0
    if table == "order_items":
        rules["quantity"] = F.col("quantity") <= 0
    return rules | {rule: ~F.col(c).isin(*allowed) for rule, (c, allowed) in VALUES.get(table, {}).items()}


def _findings(dump: DataFrame, table: str) -> DataFrame:
    """dump_date, table, id, rule, and for a claim the key's space and text and whether it is the row's own."""

    def finding(rule: str, when: Column, space: str | None = None, key: Column | None = None, own: bool | None = None) -> Column:
        return F.when(when, F.struct(
            F.lit(rule).alias("rule"), F.lit(space).cast("string").alias("space"),
            (F.lit(None) if key is None else key).cast("string").alias("key"), F.lit(own).cast("boolean").alias("own")))

    def claim(rule: str, space: str, columns: list[str], own: bool) -> Column:
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
        return finding(rule, known, space, F.concat_ws("|", *[F.col(c).cast("string") for c in columns]), own)

    found = [finding(rule, bad) for rule, bad in _row_rules(table).items()]
    found += [claim(rule, f"{table}.{rule}", columns, True) for rule, columns in {"pk": ["id"], **UNIQUE.get(table, {})}.items()]
    found += [claim(rule, f"{parent}.pk", [column], False) for rule, (column, parent) in REFERENCES.get(table, {}).items()]
    return dump.select(F.to_date("dump_at").alias("dump_date"), F.lit(table).alias("table"), F.col("id").cast("bigint").alias("id"),
                       F.inline(F.array_compact(F.array(*found))))


def check_source_contract(dumps: dict[str, DataFrame]) -> DataFrame:
    """Constraint violations of each dump; ``dumps`` maps entity name to its dump table."""
    found = reduce(DataFrame.union, [_findings(df, table) for table, df in dumps.items()])
    path = new_work_dir(found.sparkSession, "source-contract")
    found.write.parquet(path)
    found = found.sparkSession.read.schema(found.schema).parquet(path)
    key = ["dump_date", "space", "key"]
    owners = found.where("space is not null").groupBy(*key).agg(F.count_if("own").alias("owners")).where("owners <> 1")
    claims = found.join(owners, key).where(F.when(F.col("own"), F.col("owners") > 1).otherwise(F.col("owners") == 0))
    out = ["dump_date", "table", "rule", "id"]
    return found.where("space is null").select(*out).union(claims.select(*out)).distinct()
