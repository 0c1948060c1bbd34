"""Purchasing: receipts per destination, open quantities, the purchase statement and parts to buy.

An order's lines can go to different depots: each line names the operation type that
receives it. ``purchase_line.move_ids`` links a line to the stock moves made for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.money import MONEY, QTY, money, tax_amount
from quayside.operators.inventory import WIDE_QTY
from quayside.operators.numbering import number_within_groups
from quayside.sources import copies_once

GOODS = ("product", "consu")
CONFIRMED = "purchase"
#: Moves under way: neither done nor cancelled.
PENDING = ("draft", "confirmed", "assigned")


def half_up_to_step(q: Column, step: Column) -> Column:
    """Round half-up to a multiple of ``step`` (a unit's rounding)."""
    return (F.round(q / step, 0) * step).cast(QTY)


def convert(q: Column, src_factor: Column, dst_factor: Column, dst_rounding: Column) -> Column:
    """Quantity in a source unit expressed in a target unit of the same family."""
    return half_up_to_step(q / src_factor * dst_factor, dst_rounding)


def unit_factors(product: DataFrame) -> DataFrame:
    """(uom_id, unit_factor) of every unit, as its lowest-id product has it."""
    return product.groupBy("uom_id").agg(F.min_by("uom_factor", "id").alias("unit_factor"))


def _goods_lines(purchase_order: DataFrame, purchase_line: DataFrame, product: DataFrame) -> DataFrame:
    """Lines of confirmed orders for goods that are received into stock."""
    orders = purchase_order.where(F.col("state") == CONFIRMED).select(
        F.col("id").alias("order_id"), "partner_id", F.col("dest_location_id").alias("drop_ship_location_id"))
    goods = product.where(F.col("type").isin(*GOODS)).select(
        F.col("id").alias("product_id"), F.col("uom_id").alias("product_uom_id"),
        F.col("uom_factor").alias("product_factor"), F.col("uom_rounding").alias("product_rounding"))
    return (purchase_line.withColumnRenamed("id", "purchase_line_id")
            .join(orders, "order_id").join(goods, "product_id"))


def purchase_receipt_split(purchase_order: DataFrame, purchase_line: DataFrame, product: DataFrame,
                           operation_type: DataFrame, stock_move: DataFrame) -> DataFrame:
    """One receipt per (confirmed order, operation type of its lines): reuse, create, or reject.

    The order's open picking into the type's depot is reused, none means a new receipt, and
    several reject the pair. The goods of a drop-shipped order go to its own location instead
    of the type's. ``scheduled`` is the earliest planned date, null if no line has one.
    """
    types = operation_type.select(F.col("id").alias("operation_type_id"), "warehouse_id",
                                  F.col("dest_location_id").alias("type_location_id"))
    lines = _goods_lines(purchase_order, purchase_line, product).join(types, "operation_type_id", "left")
    wanted = lines.groupBy("order_id", "operation_type_id").agg(
        F.min("warehouse_id").alias("warehouse_id"), F.min("date_planned").alias("scheduled"),
        F.min(F.coalesce("drop_ship_location_id", "type_location_id")).alias("dest_location_id"))
    pending = stock_move.where(F.col("state").isin(*PENDING) & F.col("picking_id").isNotNull())
    moves = stock_move.where(F.col("picking_type_code") == "incoming").select(
        F.col("id").alias("move_id"), "picking_id", "warehouse_id")
    linked = lines.select("order_id", "operation_type_id", "warehouse_id", F.explode("move_ids").alias("move_id"))
    receipts = (linked.join(moves, ["move_id", "warehouse_id"])
                .join(pending.select("picking_id").distinct(), "picking_id", "left_semi")
                .select("order_id", "operation_type_id", "picking_id").distinct()
                .groupBy("order_id", "operation_type_id")
                .agg(F.count(F.lit(1)).alias("open"), F.min("picking_id").alias("picking_id")))
    found = F.coalesce("open", F.lit(0))
    return wanted.join(receipts, ["order_id", "operation_type_id"], "left").select(
        "order_id", "operation_type_id", "warehouse_id",
        F.when(found > 1, "reject").when(found == 1, "reuse").otherwise("create").alias("action"),
        F.when(found == 1, F.col("picking_id")).alias("picking_id"), "dest_location_id", "scheduled",
        F.when(found > 1, "several open receipts").alias("reason"))


def purchase_open_quantity(purchase_order: DataFrame, purchase_line: DataFrame, product: DataFrame,
                           stock_move: DataFrame) -> DataFrame:
    """A new move for what each line of a confirmed order still lacks.

    Moves made for the line count, done or pending, each converted to the line's unit;
    cancelled ones and returns to the vendor do not. ``open_qty`` is in the line's unit,
    ``move_qty`` in the product's.
    """
    lines = _goods_lines(purchase_order, purchase_line, product)
    live = copies_once(stock_move.where((F.col("state") != "cancel") & (F.col("dest_usage") != "supplier"))
                       .select(F.col("id").alias("move_id"), "quantity", "uom_id"))
    live = live.join(unit_factors(product), "uom_id", "left").select(
        "move_id", F.col("quantity").alias("moved"), "unit_factor")
    moved = (lines.select("purchase_line_id", "uom_factor", "uom_rounding", F.explode("move_ids").alias("move_id"))
             .distinct().join(live, "move_id")
             .groupBy("purchase_line_id").agg(F.sum(convert(
                 F.col("moved"), F.coalesce("unit_factor", "uom_factor"), F.col("uom_factor"),
                 F.col("uom_rounding"))).alias("moved")))
    missing = (F.col("quantity") - F.coalesce("moved", F.lit(0))).cast(QTY)
    open_ = lines.join(moved, "purchase_line_id", "left").withColumn("open_qty", half_up_to_step(missing, F.col("uom_rounding")))
    move_qty = F.when(F.col("uom_id") == F.col("product_uom_id"), F.col("open_qty")).otherwise(convert(
        F.col("open_qty"), F.col("uom_factor"), F.col("product_factor"), F.col("product_rounding")))
    return open_.where("open_qty > 0").select(
        "purchase_line_id", "order_id", "product_id", "operation_type_id", "open_qty",
        move_qty.alias("move_qty"), F.col("product_uom_id").alias("uom_id"), "drop_ship_location_id", "date_planned")


def purchase_statement(purchase_line: DataFrame, product: DataFrame, operation_type: DataFrame) -> DataFrame:
    """Numbered order lines with the depot each goes to and amounts, and a total row per order.

    ``*_shown`` columns are the printed integers (truncated); totals are summed
    from the exact amounts before truncation.
    """
    types = operation_type.select(F.col("id").alias("operation_type_id"), F.col("warehouse_id").alias("depot_id"))
    names = product.select(F.col("id").alias("product_id"), "default_code", "dimension")
    subtotal = money(F.col("quantity") * F.col("price_unit"))
    tax = tax_amount(subtotal, F.col("tax_ids"))
    lines = purchase_line.select("order_id", F.col("id").alias("purchase_line_id"), "product_id", "operation_type_id",
                                 "quantity", subtotal.alias("subtotal"), tax.alias("tax"),
                                 money(subtotal + tax).alias("total"))
    numbered = number_within_groups(lines, ["order_id"], ["purchase_line_id"], "line_no")
    rows = numbered.join(types, "operation_type_id", "left").join(names, "product_id", "left").select(
        "order_id", "line_no", "purchase_line_id", "default_code", "dimension", "quantity", "depot_id",
        "subtotal", "tax", "total", F.lit(False).alias("is_total"))
    totals = lines.groupBy("order_id").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("subtotal", "tax", "total")])
    out = rows.unionByName(totals.withColumn("is_total", F.lit(True)), allowMissingColumns=True)
    return out.select("*", *[F.format_number(F.col(c).cast("bigint"), 0).alias(f"{c}_shown")
                             for c in ("subtotal", "tax", "total")])


def parts_to_buy(repair_order: DataFrame, work_order: DataFrame, product: DataFrame, stock_move: DataFrame,
                 operation_type: DataFrame, open_quantity: DataFrame) -> DataFrame:
    """Per depot, the stockable parts that open work orders need beyond stock and deliveries.

    ``open_quantity`` is the result of ``purchase_open_quantity``; drop-shipped goods never reach a
    depot. Sums are exact and rounded half-up at the end; stock on hand can be negative.
    """
    orders = repair_order.where(F.col("state").isin("approved", "planned", "in_progress")).select(
        F.col("id").alias("order_id"), "warehouse_id")
    goods = product.where(F.col("type") == "product").select(
        F.col("id").alias("product_id"), "standard_price", F.col("uom_id").alias("own_uom_id"), "uom_factor")
    needed = (work_order.where(F.col("state").isin("new", "assigned")).select("order_id", F.explode("materials").alias("m"))
              .join(orders, "order_id")
              .groupBy("warehouse_id", F.col("m.product_id").alias("product_id"), F.col("m.uom_id").alias("uom_id"))
              .agg(F.sum(F.coalesce("m.quantity", F.lit(0))).cast("decimal(20,4)").alias("quantity")))
    in_own_unit = F.when((F.col("uom_id") == F.col("own_uom_id")) | F.col("unit_factor").isNull(), F.col("quantity")).otherwise(
        F.col("quantity") * F.col("uom_factor").cast("decimal(12,6)") / F.col("unit_factor").cast("decimal(12,6)"))
    demand = (needed.join(goods, "product_id").join(unit_factors(product), "uom_id", "left")
              .groupBy("warehouse_id", "product_id", "standard_price").agg(F.sum(in_own_unit).alias("demand")))

    into, out_of = F.col("dest_usage") == "internal", F.col("src_usage") == "internal"
    done = F.col("state") == "done"
    coming = F.col("state").isin(*PENDING) & (F.col("src_usage") == "supplier") & into
    moves = copies_once(stock_move.where((done & (into | out_of)) | coming).select(
        "id", "warehouse_id", "product_id", "quantity", "state", "src_usage", "dest_usage"))
    none = F.lit(0).cast(QTY)
    on_hand = F.when(done, F.when(into, F.col("quantity")).otherwise(none) - F.when(out_of, F.col("quantity")).otherwise(none))
    types = operation_type.select(F.col("id").alias("operation_type_id"), "warehouse_id")
    ordered = open_quantity.where("drop_ship_location_id is null").join(types, "operation_type_id").select(
        "warehouse_id", "product_id", none.alias("on_hand"), F.col("move_qty").alias("incoming"))
    supply = (moves.select("warehouse_id", "product_id", F.coalesce(on_hand, none).alias("on_hand"),
                           F.when(coming, F.col("quantity")).otherwise(none).alias("incoming"))
              .unionByName(ordered).groupBy("warehouse_id", "product_id")
              .agg(F.sum("on_hand").alias("on_hand"), F.sum("incoming").alias("incoming")))
    have, due = (F.coalesce(c, F.lit(0)) for c in ("on_hand", "incoming"))
    buy = F.greatest(F.col("demand") - have - due, F.lit(0)).cast("decimal(24,9)")
    return demand.join(supply, ["warehouse_id", "product_id"], "left").select(
        "warehouse_id", "product_id", F.round("demand", 4).cast(WIDE_QTY).alias("demand"),
        have.cast(WIDE_QTY).alias("on_hand"), due.cast(WIDE_QTY).alias("incoming"),
        F.round(buy, 4).cast(WIDE_QTY).alias("to_buy"),
        F.round(buy * F.col("standard_price").cast("decimal(13,4)"), 2).cast("decimal(28,2)").alias("cost"))


def purchase_receiving(purchase_order: DataFrame, purchase_line: DataFrame, product: DataFrame, stock_move: DataFrame,
                       operation_type: DataFrame, open_quantity: DataFrame) -> DataFrame:
    """Per confirmed order and operation type: the receipt its goods come with and the moves that it still needs.

    An open receipt is used again; with several, nothing is made. Goods go to the order's own
    location if it has one. ``open_quantity`` has a row for each line that is not fully moved.
    """
    pair = ["order_id", "operation_type_id"]
    lines = _goods_lines(purchase_order, purchase_line, product)
    pending = stock_move.where(F.col("state").isin(*PENDING) & F.col("picking_id").isNotNull()
                               & ~F.col("dest_usage").eqNullSafe(F.lit("supplier"))).select(F.col("id").alias("move_id"), "picking_id")
    receipts = (lines.select(*pair, F.explode("move_ids").alias("move_id")).join(pending, "move_id")
                .select(*pair, "picking_id").distinct().groupBy(*pair)
                .agg(F.count(F.lit(1)).alias("open"), F.min("picking_id").alias("picking_id")))
    wanted = (lines.join(open_quantity.select("purchase_line_id", F.lit(1).alias("lacks")), "purchase_line_id", "left")
              .groupBy(*pair).agg(F.count("lacks").cast("int").alias("lacking"),
                                  F.min("drop_ship_location_id").alias("own_location")))
    types = operation_type.select(F.col("id").alias("operation_type_id"), F.col("dest_location_id").alias("type_location"))
    several = F.coalesce(F.col("open") > 1, F.lit(False))
    # An operation type can be missing, so the pair is compared with nulls as equal.
    same = F.lit(True)
    for name in pair:
        same = same & wanted[name].eqNullSafe(receipts[name])
    return (wanted.join(receipts, same, "left").select(wanted["*"], "open", "picking_id").join(types, "operation_type_id", "left")
            .select(*pair, F.when(~several, F.col("picking_id")).alias("picking_id"),
                    F.coalesce("own_location", "type_location").alias("dest_location_id"),
                    F.when(several, 0).otherwise(F.col("lacking")).alias("new_moves"),
                    F.when(several, "several open receipts").alias("reason")))
