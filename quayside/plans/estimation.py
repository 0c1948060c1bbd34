"""Estimating jobs: pricing damage against tariffs, line amounts, order totals and gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import estimates as est
from quayside.sources import read_table


def _t(spark: SparkSession, base: str, *names: str):
    return [read_table(spark, base, n) for n in names]


def order_estimation(spark: SparkSession, base: str) -> DataFrame:
    """Per order with a tariff: priced and unpriced damage lines, fresh totals and the gate."""
    ro, dmg, tl, tariff, rc = _t(spark, base, "repair_order", "damage", "tariff_line", "tariff",
                                 "repair_code")
    return est.order_estimation(ro, dmg, tl, tariff, rc)["summary"]


def damage_tariff_match(spark: SparkSession, base: str) -> DataFrame:
    """Each damage line's tariff line, found by exact (tariff, quantity, combined code)."""
    ro, dmg, tl, rc = _t(spark, base, "repair_order", "damage", "tariff_line", "repair_code")
    return est.damage_tariff_match(ro, dmg, tl, rc)


def unpriced_damage(spark: SparkSession, base: str) -> DataFrame:
    """Damage lines of orders with a tariff that find no tariff line."""
    ro, dmg, tl, rc = _t(spark, base, "repair_order", "damage", "tariff_line", "repair_code")
    return est.unpriced_damage(ro, dmg, tl, rc)


def estimate_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stored estimate lines re-matched against today's tariffs."""
    e, dmg, ro, tl, tariff, rc = _t(spark, base, "estimate", "damage", "repair_order",
                                    "tariff_line", "tariff", "repair_code")
    return est.estimate_refresh(e, dmg, ro, tl, tariff, rc)


def estimate_line_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Labour, subtotal, tax and total of every stored estimate line."""
    e, tl, tariff = _t(spark, base, "estimate", "tariff_line", "tariff")
    return est.estimate_line_amounts(e, tl, tariff)


def order_estimate_totals(spark: SparkSession, base: str) -> DataFrame:
    """Approved-line totals of every repair order."""
    ro, e = _t(spark, base, "repair_order", "estimate")
    return est.order_estimate_totals(ro, e)


def approval_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each order may be approved, with the first failing reason."""
    ro, e = _t(spark, base, "repair_order", "estimate")
    return est.approval_gate(ro, e)


def order_default_tariff(spark: SparkSession, base: str) -> DataFrame:
    """Each order's customer default tariff and currency."""
    ro, tariff = _t(spark, base, "repair_order", "tariff")
    return est.order_default_tariff(ro, tariff)


def line_numbering(spark: SparkSession, base: str) -> DataFrame:
    """Damage lines renumbered 1..n per order."""
    return est.line_numbering(read_table(spark, base, "damage"))


def tariff_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per tariff, damage lines of its orders that find a price and that do not."""
    ro, dmg, tl, rc = _t(spark, base, "repair_order", "damage", "tariff_line", "repair_code")
    return est.tariff_coverage(ro, dmg, tl, rc)


def publish_order_estimation(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write fresh estimate lines (new ids), the unpriced damage list and order totals together.

    Each damage line is estimated once; a later run adds what has come since, and the totals
    of the orders that changed.
    """
    from pyspark.sql import functions as F
    from quayside.plans.publish import (highest_id, latest_published, next_run_key, not_published, publish,
                                        read_published, with_new_ids)
    ro, dmg, tl, tariff, rc, e = _t(spark, base, "repair_order", "damage", "tariff_line", "tariff",
                                    "repair_code", "estimate")
    out = est.order_estimation(ro, dmg, tl, tariff, rc)
    lines = with_new_ids(not_published(out["lines"], out_dir, "estimate", ["damage_id"]), ["damage_id"],
                         highest_id(e.select("id"), out_dir, "estimate"))
    totals, before = out["summary"], latest_published(spark, out_dir, "order_totals", ["order_id"])
    if before is not None:
        totals = totals.subtract(before.select(*totals.columns))
    key = next_run_key(spark, out_dir, "order_estimation")
    publish(spark, out_dir, key, {
        "estimate": lines, "order_totals": totals,
        "unpriced_damage": not_published(out["unpriced"], out_dir, "unpriced_damage", ["damage_id"])})
    return read_published(spark, out_dir, "order_totals").where(F.col("run") == key)


def estimate_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per tariff, stored estimate lines that today's prices would change, and the value drift."""
    e, dmg, ro, tl, tariff, rc = _t(spark, base, "estimate", "damage", "repair_order",
                                    "tariff_line", "tariff", "repair_code")
    return est.estimate_price_drift(e, dmg, ro, tl, tariff, rc)
