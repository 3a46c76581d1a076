"""Build each warehouse model once and reuse it.

Composed lazily, a fact table embeds the plan of its dimensions, which embed the
plan of their events, several times over; the optimizer then works on one very
large plan and recomputes shared parts. :class:`Models` builds every model at most
once per run and writes the ones that several others read (the two dimensions
and ``fct_orders``) to the cluster's shared checkpoint folder, then reads them
back. Reading back a written table cuts the lineage, so a lost executor costs
one stage instead of the whole history, and later plans start from a plain
Parquet scan with column pruning.

With ``write_all`` every model is written (a full refresh, below ``target`` when
given) and each layer reads the written tables of the one before. Meanwhile, its rows
are counted, and those that meet a condition of ``watch``, with no second read.

Without a shared folder (``spark.checkpoint.dir`` unset) only models without history
can be built, and they stay lazy.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date
from tidemark.plans import warehouse as W
from tidemark.session import new_work_dir
from tidemark.spec import (CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SHOP_ENTITIES,
                           EntitySpec)


def schema_of(model: str) -> str:
    """The schema that a model is published in: stg, int or marts."""
    prefix = model.split("_")[0]
    return prefix if prefix in ("stg", "int") else "marts"


class Models:
    """The warehouse models over one raw log, built on demand and memoized."""

    def __init__(self, raw: DataFrame, materialize: bool = True, calendar_start: str = DEFAULT_START,
                 calendar_end: str = DEFAULT_END, target: str | None = None,
                 write_all: bool = False, path: str = "{model}",
                 watch: dict[str, dict[str, Column]] | None = None):
        self.raw = raw
        self.spark = raw.sparkSession
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._memo: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        self._dir = None
        self.write_all = write_all
        self.path = path                      # where a model goes below the target
        self.watch = watch or {}              # model to name to condition: rows to count while writing
        self.written: dict[str, str] = {}
        self.counts: dict[str, dict[str, int]] = {}
        if target:
            self._dir = target.rstrip("/")
        elif materialize:
            try:
                self._dir = new_work_dir(self.spark, "models")
            except RuntimeError:
                self._dir = None

    # -- helpers -----------------------------------------------------------
    def _keep(self, name: str, build) -> DataFrame:
        with self._lock:
            if name in self._memo:
                return self._memo[name]
        df = build()
        with self._lock:
            return self._memo.setdefault(name, df)

    def _written(self, name: str, build) -> DataFrame:
        def make():
            df = build()
            if self._dir is None:
                return df
            path = f"{self._dir}/{self.path.format(schema=schema_of(name), model=name)}"
            if self.write_all:
                seen = Observation()
                df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[
                    F.count_if(condition).alias(rule) for rule, condition in self.watch.get(name, {}).items()])
            df.write.mode("errorifexists").parquet(path)
            self.written[name] = path
            if self.write_all:
                self.counts[name] = seen.get
            return self.spark.read.parquet(path)
        return self._keep(name, make)

    # -- models ------------------------------------------------------------
    def _layer(self, name: str, build) -> DataFrame:
        return self._written(name, build) if self.write_all else self._keep(name, build)

    def staged(self, spec: EntitySpec) -> DataFrame:
        return self._layer(f"stg_{spec.name}_cdc", lambda: W.staged(self.raw, spec))

    def events(self, spec: EntitySpec) -> DataFrame:
        from tidemark.operators.staging import canonical_events
        if self.write_all:
            return self._layer(f"int_{spec.name}_events",
                               lambda: canonical_events(self.staged(spec), spec))
        return self._keep(f"int_{spec.name}_events", lambda: W.events(self.raw, spec))

    def current(self, spec: EntitySpec) -> DataFrame:
        from tidemark.operators.latest import latest_state
        if self.write_all:
            return self._layer(f"int_{spec.name}_current",
                               lambda: latest_state(self.events(spec), spec.key))
        return self._keep(f"int_{spec.name}_current", lambda: W.current(self.raw, spec))

    def live(self, spec: EntitySpec) -> DataFrame:
        return self.current(spec).where(~F.col("is_deleted"))

    def dim_customers(self) -> DataFrame:
        return self._written("dim_customers", lambda: W.scd2_dimension(
            self.events(CUSTOMERS), CUSTOMERS))

    def dim_products(self) -> DataFrame:
        return self._written("dim_products", lambda: W.scd2_dimension(
            self.events(PRODUCTS), PRODUCTS))

    def dim_date(self) -> DataFrame:
        return self._layer("dim_date", lambda: dim_date(self.spark, self.calendar_start,
                                                        self.calendar_end))

    def fct_orders(self) -> DataFrame:
        return self._written("fct_orders", lambda: W.fct_orders(
            self.raw, dim_cust=self.dim_customers(),
            calendar_start=self.calendar_start, calendar_end=self.calendar_end,
            orders_current=self.current(ORDERS)))

    def fct_order_items(self) -> DataFrame:
        return self._layer("fct_order_items", lambda: W.fct_order_items(
            self.raw, orders_fact=self.fct_orders(), dim_prod=self.dim_products(),
            items_current=self.current(ORDER_ITEMS)))

    def fct_payments(self) -> DataFrame:
        return self._layer("fct_payments", lambda: W.fct_payments(
            self.raw, orders_fact=self.fct_orders(), dim_cust=self.dim_customers(),
            calendar_start=self.calendar_start, calendar_end=self.calendar_end,
            payments_current=self.current(PAYMENTS)))

    def model(self, name: str) -> DataFrame:
        """The model of this name."""
        return {n: build for layer in self.layers() for n, build in layer.items()}[name]()

    def layers(self) -> list[dict[str, Callable[[], DataFrame]]]:
        """Every model of a full refresh, grouped so that a layer only reads
        models of earlier layers."""
        stg = {f"stg_{s.name}_cdc": (lambda s=s: self.staged(s)) for s in SHOP_ENTITIES}
        ev = {f"int_{s.name}_events": (lambda s=s: self.events(s)) for s in SHOP_ENTITIES}
        cur = {f"int_{s.name}_current": (lambda s=s: self.current(s)) for s in SHOP_ENTITIES}
        cur.update(dim_customers=self.dim_customers, dim_products=self.dim_products,
                   dim_date=self.dim_date)
        return [stg, ev, cur, {"fct_orders": self.fct_orders},
                {"fct_order_items": self.fct_order_items, "fct_payments": self.fct_payments}]

    def all_models(self, parallelism: int = 4) -> dict[str, DataFrame]:
        """Build every model, layer by layer; the models of one layer are built
        (and, with ``write_all``, written) by ``parallelism`` concurrent jobs."""
        out: dict[str, DataFrame] = {}
        for layer in self.layers():
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                built = dict(zip(layer, pool.map(lambda build: build(), layer.values())))
            out.update(built)
        return out
