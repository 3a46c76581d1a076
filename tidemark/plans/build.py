"""Full refresh of the warehouse and its quality gate.

``build_warehouse`` writes every layer in dependency order (staging, events,
current state, dimensions, calendar, facts), the tables of one layer by
concurrent jobs, each written table being read back by the next layer, so no layer is computed twice and a lost executor costs one
layer's stage rather than the whole lineage. It then runs the check suite over
the written tables and, by default, fails when any check finds violations.

``quality_report`` runs the whole suite and returns one row per check with its
violation count; a check with no violations is still reported. Rules on single rows are
counted while the tables are written, so only the other checks read them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quality import union_all
from tidemark.plans import checks as C
from tidemark.plans.models import Models


class QualityGateError(RuntimeError):
    """Raised when the check suite finds violations and the build must fail."""


# Checks computed from the warehouse models alone.
MODEL_CHECKS: dict[str, Callable[[Models], DataFrame]] = {
    "check_row_count": C.check_row_count,
    "check_items_per_order": C.check_items_per_order,
    "check_item_values": C.check_item_values,
    "check_order_totals": C.check_order_totals,
    "check_payment_attempts": C.check_payment_attempts,
    "check_distinct_methods": C.check_distinct_methods,
    "check_last_payment": C.check_last_payment,
    "check_paid_in_full": C.check_paid_in_full,
    "check_status_domains": C.check_status_domains,
    "check_timestamp_order": C.check_timestamp_order,
    "check_not_null": C.check_not_null,
    "check_unique": C.check_unique,
    "check_accepted_values": C.check_accepted_values,
    "check_relationships": C.check_relationships,
    "check_version_start_unique": C.check_version_start_unique,
    "check_one_current": C.check_one_current,
    "check_current_flag": C.check_current_flag,
    "check_contiguous": C.check_contiguous,
    "check_positive_interval": C.check_positive_interval,
    "check_orders_per_customer": C.check_orders_per_customer,
    "check_order_after_customer": C.check_order_after_customer,
    "check_order_after_product": C.check_order_after_product,
    "check_payment_after_order": C.check_payment_after_order,
    "check_updated_at_advances": C.check_updated_at_advances,
    "check_change_sequence": C.check_change_sequence,
}


# Those that compare with the expected sizes of the source.
SIZE_CHECKS = {"check_row_count", "check_items_per_order", "check_payment_attempts",
               "check_orders_per_customer"}


def watched_rows() -> dict[str, dict[str, Column]]:
    """Model to rule to condition, for counting violating rows while a model is written."""
    out: dict[str, dict[str, Column]] = {}
    for check, models in C.row_rules().items():
        for model, rules in models.items():
            out.setdefault(model, {}).update({f"{check}.{rule}": bad for rule, bad in rules.items()})
    return out


def _known_violations(m: Models) -> dict[str, int]:
    """Violations that the counts made while writing settle: all checks of single rows
    that no row breaks, and the null counts."""
    out = {}
    for check, models in C.row_rules().items():
        if all(model in m.counts for model in models):
            found = [m.counts[model].get(f"{check}.{rule}") for model, rules in models.items() for rule in rules]
            if None not in found and (check == "check_not_null" or not any(found)):
                out[check] = sum(n > 0 for n in found)
    return out


def quality_report(m: Models, extra: dict[str, DataFrame] | None = None, bounds: C.SeedBounds = C.SEED,
                   names: Iterable[str] = MODEL_CHECKS) -> DataFrame:
    """``check, violations`` for the checks ``names`` (and ``extra`` checks whose inputs
    are not the warehouse, such as source dumps or a replay).

    Tables are only read for what wasn't counted while they were written."""
    known = {name: n for name, n in _known_violations(m).items() if name in names}
    checks = {name: MODEL_CHECKS[name](m, bounds) if name in SIZE_CHECKS else MODEL_CHECKS[name](m)
              for name in names if name not in known}
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
              .select(F.lit(name).alias("check"), "violations")
              for name, df in sorted((checks | (extra or {})).items())]
    settled = m.spark.createDataFrame(sorted(known.items()), "check string, violations bigint")
    return union_all([settled, *counts])


def build_models(raw: DataFrame, target: str, path: str = "{model}", parallelism: int = 4) -> Models:
    """Write all models below ``target`` and count violating rows on the way."""
    m = Models(raw, target=target, write_all=True, path=path, watch=watched_rows())
    m.all_models(parallelism)
    return m


def build_warehouse(raw: DataFrame, target: str, on_violation: str = "fail", parallelism: int = 4,
                    bounds: C.SeedBounds = C.SEED) -> DataFrame:
    """Write every model below ``target`` and run the suite.

    Returns ``kind, name, rows, status``: for every model the rows written, for every
    check its violations (status passed or failed). With ``on_violation="fail"``, a suite
    with violations raises :class:`QualityGateError` once all is written and checked.
    """
    if on_violation not in ("fail", "report"):
        raise ValueError("on_violation must be 'fail' or 'report'")
    m = build_models(raw, target, parallelism=parallelism)
    report = quality_report(m, bounds=bounds).collect()                     # one row a check
    failing = [f"{r['check']}={r['violations']}" for r in report if r["violations"]]
    if failing and on_violation == "fail":
        raise QualityGateError(f"{len(failing)} checks found violations: {', '.join(failing)}")
    rows = [("model", name, counts["rows"], "written") for name, counts in m.counts.items()]
    rows += [("check", r["check"], r["violations"], "failed" if r["violations"] else "passed") for r in report]
    return raw.sparkSession.createDataFrame(rows, "kind string, name string, rows bigint, status string")
