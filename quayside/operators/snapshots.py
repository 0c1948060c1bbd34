"""Comparing two states of a table, and stock kept month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import WIDE_MONEY, WIDE_QTY
from quayside.operators.inventory import done_moves


def table_changes(before: DataFrame, after: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """``key, field_name, old_value, new_value`` for every field that differs between two states of a table.

    A row that one state lacks has null values there. Values are compared as decimals, so 5 and
    5.0000 are equal; rows whose fields all agree are dropped right at the join.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*[F.col(f).cast(WIDE_QTY).alias(f) for f in fields]).alias(name))

    both = side(before, "old").join(side(after, "new"), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    values = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f"old.{f}").alias("old_value"),
                                F.col(f"new.{f}").alias("new_value")) for f in fields])
    return (both.select(*key, F.explode(F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))).alias("v"))
            .select(*key, "v.*"))


def tariff_changes(tariffs: tuple[DataFrame, DataFrame], lines: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Values that differ between two states of tariffs and their priced lines, with the customer concerned.

    ``tariffs`` and ``lines`` are the states before and after. Tariffs have ``id, partner_id,
    sts_value``, lines ``line_id, tariff_id, labour_price, subtotal``.
    """
    rates = table_changes(*tariffs, ["id"], ["sts_value"]).withColumn("tariff_id", F.col("id"))
    amounts = table_changes(*lines, ["line_id", "tariff_id"], ["labour_price", "subtotal"])
    changes = (rates.withColumnRenamed("id", "res_id").withColumn("model", F.lit("repair.tariff")).unionByName(
        amounts.withColumnRenamed("line_id", "res_id").withColumn("model", F.lit("repair.tariff.line"))))
    owners = tariffs[0].select("id", "partner_id").unionByName(tariffs[1].select("id", "partner_id")).groupBy(
        F.col("id").alias("tariff_id")).agg(F.max("partner_id").alias("partner_id"))
    return changes.join(owners, "tariff_id", "left").select(
        "model", "res_id", "field_name", "tariff_id", "partner_id", "old_value", "new_value")


STOCK_KEY = ["warehouse_id", "product_id"]


def depot_flow(stock_move: DataFrame) -> DataFrame:
    """``warehouse_id, product_id, date, received, issued`` of done moves into or out of a depot's stock."""
    inside = F.lit("internal")
    moves = done_moves(stock_move, ("id", *STOCK_KEY, "quantity", "date", "src_usage", "dest_usage"))
    into, out_of = F.col("dest_usage").eqNullSafe(inside), F.col("src_usage").eqNullSafe(inside)
    none = F.lit(0).cast(WIDE_QTY)
    return moves.where(into != out_of).select(
        *STOCK_KEY, "date", F.when(into, F.col("quantity")).otherwise(none).cast(WIDE_QTY).alias("received"),
        F.when(out_of, F.col("quantity")).otherwise(none).cast(WIDE_QTY).alias("issued"))


def stock_by_month(stock_move: DataFrame, product: DataFrame, last_month: Column) -> DataFrame:
    """Opening stock, receipts, issues and closing stock of every depot, product and month, with its value.

    Months run from the first one with a move to ``last_month``, idle ones included.
    """
    until = F.add_months(last_month, 1).cast("timestamp_ntz")
    flow = depot_flow(stock_move.where(F.col("date") < until)).withColumn("month", F.trunc("date", "month"))
    monthly = flow.groupBy(*STOCK_KEY, "month").agg(F.sum("received").alias("received"), F.sum("issued").alias("issued"))
    none = F.lit(0).cast(WIDE_QTY)
    idle = monthly.groupBy(*STOCK_KEY).agg(F.min("month").alias("first")).select(
        *STOCK_KEY, F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"),
        none.alias("received"), none.alias("issued"))
    every = monthly.unionByName(idle).groupBy(*STOCK_KEY, "month").agg(
        *[F.sum(c).cast(WIDE_QTY).alias(c) for c in ("received", "issued")])
    net = F.col("received") - F.col("issued")
    closing = F.sum(net).over(Window.partitionBy(*STOCK_KEY).orderBy("month")).cast(WIDE_QTY)
    price = product.select(F.col("id").alias("product_id"), "standard_price")
    return (every.withColumn("closing", closing).join(price, "product_id", "left")
            .select(*STOCK_KEY, "month", (F.col("closing") - net).cast(WIDE_QTY).alias("opening"), "received", "issued",
                    "closing", F.round(F.col("closing") * F.col("standard_price"), 2).cast(WIDE_MONEY).alias("value")))


def stock_since(closing: DataFrame, stock_move: DataFrame, closed: Column, as_of: Column) -> DataFrame:
    """``warehouse_id, product_id, quantity`` at ``as_of``: stock when ``closed`` plus the moves from then on."""
    later = depot_flow(stock_move.where((F.col("date") >= closed) & (F.col("date") <= as_of)))
    moved = later.select(*STOCK_KEY, (F.col("received") - F.col("issued")).alias("quantity"))
    return (closing.select(*STOCK_KEY, F.col("closing").alias("quantity")).unionByName(moved)
            .groupBy(*STOCK_KEY).agg(F.sum("quantity").cast(WIDE_QTY).alias("quantity")))
