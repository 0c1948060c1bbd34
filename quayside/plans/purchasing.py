"""Purchasing jobs: receipts, open quantities, printed statements and parts to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import purchasing as pu
from quayside.operators.numbering import number_within_groups
from quayside.plans.publish import highest_id, next_run_key, not_published, publish, read_published, with_new_ids
from quayside.sources import copies_once, read_table


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in names]


def purchase_receipt_split(spark: SparkSession, base: str) -> DataFrame:
    """Receipts to create or reuse per purchase order and destination."""
    return pu.purchase_receipt_split(*_tables(
        spark, base, "purchase_order", "purchase_line", "product", "operation_type", "stock_move"))


def purchase_open_quantity(spark: SparkSession, base: str) -> DataFrame:
    """New moves for the open quantity of every purchase line."""
    return pu.purchase_open_quantity(*_tables(
        spark, base, "purchase_order", "purchase_line", "product", "stock_move"))


def purchase_statement(spark: SparkSession, base: str) -> DataFrame:
    """Numbered purchase lines with depot, subtotal, tax and total, and order totals."""
    return pu.purchase_statement(*_tables(spark, base, "purchase_line", "product", "operation_type"))


def parts_to_buy(spark: SparkSession, base: str) -> DataFrame:
    """Parts each depot must buy for its open work orders."""
    return pu.parts_to_buy(*_tables(spark, base, "repair_order", "work_order", "product", "stock_move", "operation_type"),
                           purchase_open_quantity(spark, base))


def purchase_receiving(spark: SparkSession, base: str) -> DataFrame:
    """Receipts of confirmed purchases, with how many moves each still needs."""
    return pu.purchase_receiving(*_tables(
        spark, base, "purchase_order", "purchase_line", "product", "stock_move", "operation_type"), purchase_open_quantity(spark, base))


def publish_purchase_receiving(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write new receipts and one draft move per line that still lacks goods, numbered within its receipt.

    A line gets its moves once; a later run makes those of lines that have come since.
    """
    pair = ["order_id", "operation_type_id"]
    stock_move, = _tables(spark, base, "stock_move")
    lines = not_published(purchase_open_quantity(spark, base), out_dir, "receipt_move", ["purchase_line_id"])
    wanted = purchase_receiving(spark, base).where("reason is null and operation_type_id is not null")
    wanted = wanted.join(lines.select(*pair).distinct(), pair, "left_semi")
    new = with_new_ids(wanted.where("picking_id is null").drop("picking_id"), pair,
                       highest_id(stock_move.select("picking_id"), out_dir, "receipt", "picking_id"), "picking_id")
    receipts = new.unionByName(wanted.where("picking_id is not null"))
    moves = lines.select("purchase_line_id", *pair, "product_id", "move_qty", "uom_id", "date_planned").join(
        receipts.select(*pair, "picking_id", "dest_location_id"), pair)
    # Moves that wait in a receipt used again take their place among the new ones.
    waiting = copies_once(stock_move.where(F.col("state").isin("draft", "confirmed", "assigned")).select(
        F.col("id").alias("move_id"), "picking_id", F.col("date_expected").alias("date_planned"))).join(
        receipts.select("picking_id"), "picking_id", "left_semi")
    numbered = number_within_groups(moves.withColumn("move_id", F.lit(None).cast("bigint")).unionByName(
        waiting, allowMissingColumns=True), ["picking_id"], ["date_planned", "move_id", "purchase_line_id"], "n")
    numbered = numbered.withColumn("sequence", (F.col("n") * 5).cast("int")).drop("n")
    key = next_run_key(spark, out_dir, "purchase_receiving")
    publish(spark, out_dir, key, {
        "receipt": new.select("picking_id", *pair, "dest_location_id"),
        "receipt_move": numbered.where("move_id is null").drop("move_id").withColumn("state", F.lit("draft")),
        "move_sequence": numbered.where("move_id is not null").select("move_id", "picking_id", "sequence")})
    return read_published(spark, out_dir, "receipt_move").where(F.col("run") == key)
