"""Reporting and KPI jobs over orders, estimates and work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import reports as rp
from quayside.sources import read_table


def repair_summary(spark: SparkSession, base: str) -> DataFrame:
    """Approved lines of orders awaiting review, per customer and currency, with totals."""
    return rp.repair_summary(read_table(spark, base, "repair_order"),
                             read_table(spark, base, "estimate"))


def damage_listing(spark: SparkSession, base: str) -> DataFrame:
    """Every damage line with its container and printed code."""
    return rp.damage_listing(read_table(spark, base, "repair_order"),
                             read_table(spark, base, "damage"),
                             read_table(spark, base, "repair_code"))


def repair_fact(spark: SparkSession, base: str) -> DataFrame:
    """The repair KPI fact."""
    return rp.repair_fact(read_table(spark, base, "repair_order"),
                          read_table(spark, base, "work_order"))


def repair_pivot(spark: SparkSession, base: str) -> DataFrame:
    """The repair fact rolled up by depot and state."""
    return rp.repair_pivot(repair_fact(spark, base))


def work_order_board(spark: SparkSession, base: str) -> DataFrame:
    """Work-order counts for the workshop board."""
    return rp.work_order_board(read_table(spark, base, "work_order"),
                               read_table(spark, base, "repair_order"))


def container_repair_history(spark: SparkSession, base: str) -> DataFrame:
    """Repair visits and approved value per container."""
    return rp.container_repair_history(read_table(spark, base, "repair_order"),
                                       read_table(spark, base, "estimate"))


def mechanic_productivity(spark: SparkSession, base: str) -> DataFrame:
    """Finished work, planned STS and actual hours per mechanic."""
    return rp.mechanic_productivity(read_table(spark, base, "work_order"))


def depot_daily_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Orders created, approved and completed per depot and day."""
    return rp.depot_daily_throughput(read_table(spark, base, "repair_order"))


def partner_approval_rate(spark: SparkSession, base: str) -> DataFrame:
    """Estimate lines and value each customer approved."""
    return rp.partner_approval_rate(read_table(spark, base, "repair_order"),
                                    read_table(spark, base, "estimate"))


def estimate_invoice_gap(spark: SparkSession, base: str) -> DataFrame:
    """Estimate total against invoice amount of every billed order."""
    return rp.estimate_invoice_gap(read_table(spark, base, "repair_order"),
                                   read_table(spark, base, "estimate"))


def repeat_damage_containers(spark: SparkSession, base: str) -> DataFrame:
    """Containers back within 90 days with the same damage."""
    return rp.repeat_damage_containers(read_table(spark, base, "repair_order"),
                                       read_table(spark, base, "damage"))


def lead_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of approval lead time per depot."""
    return rp.lead_time_quantiles(read_table(spark, base, "repair_order"))


def distinct_containers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct containers per depot and month."""
    return rp.distinct_containers_approx(read_table(spark, base, "repair_order"))
