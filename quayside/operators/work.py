"""Work orders: generation from approved estimates, materials, stock moves, hours and checks.

Per-work-order children (materials) are nested arrays; jobs explode them next to
their parent instead of joining a separate table, which keeps each work order's
rows in the partition that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.money import QTY, money
from quayside.functions.timeutil import hours_between
from quayside.operators.estimates import approval_gate

STARTED = ("in_progress", "done", "rework")
MECHANICS = ("mechanic1_id", "mechanic2_id", "mechanic3_id", "mechanic4_id")


def decimal_text(c: Column) -> Column:
    """A decimal written with at least one and no needless fraction digits (20 -> '20.0')."""
    s = c.cast("string")
    trimmed = F.when(s.contains("."), F.regexp_replace(s, "0+$", "")).otherwise(F.concat(s, F.lit(".")))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def work_order_generation(repair_order: DataFrame, estimate: DataFrame,
                          tariff_line: DataFrame) -> DataFrame:
    """One new work order per approved estimate line of each order that passes the gate."""
    ok = approval_gate(repair_order, estimate).where("ok").select("order_id")
    lines = tariff_line.select(F.col("id").alias("tariff_line_id"), "component_id", "location_id",
                               "damage_type_id", "repair_type_id",
                               F.col("sts").alias("line_sts"), "length", "width", "materials")
    e = (estimate.where(F.col("approved")).join(ok, "order_id", "left_semi")
         .select(F.col("id").alias("estimate_id"), "order_id", "tariff_line_id", "quantity"))
    j = e.join(lines, "tariff_line_id")
    qty = F.col("quantity").cast(QTY)
    return j.select("estimate_id", "order_id", "tariff_line_id", "component_id", "location_id",
                    "damage_type_id", "repair_type_id", qty.alias("quantity"),
                    (F.col("line_sts") * qty).cast(QTY).alias("sts"),
                    F.concat(decimal_text(F.col("width")), F.lit(" x "),
                             decimal_text(F.col("length"))).alias("dimension"),
                    F.lit("new").alias("state"), "materials")


def work_material_explosion(generated: DataFrame) -> DataFrame:
    """Bill of materials of each generated work order, unscaled by its quantity."""
    return generated.select("estimate_id", F.explode("materials").alias("m")).select(
        "estimate_id", F.col("m.id").alias("material_id"), F.col("m.product_id").alias("product_id"),
        F.col("m.quantity").alias("quantity"), F.col("m.quantity").alias("actual_quantity"),
        F.col("m.uom_id").alias("uom_id"))


def _stockable(product: DataFrame) -> DataFrame:
    return product.where(F.col("type") == "product").select(F.col("id").alias("product_id"))


def first_mechanic() -> Column:
    return F.coalesce(*[F.col(m) for m in MECHANICS])


def material_issue_moves(work_order: DataFrame, product: DataFrame) -> DataFrame:
    """One issue move per stockable material of each started work order, at planned quantity."""
    wo = work_order.where(F.col("state").isin(*STARTED)).select(
        F.col("id").alias("work_order_id"), "state", first_mechanic().alias("employee_id"),
        F.explode("materials").alias("m"))
    rows = wo.select("work_order_id", "state", "employee_id",
                     F.col("m.id").alias("material_id"), F.col("m.product_id").alias("product_id"),
                     F.col("m.quantity").alias("quantity"), F.col("m.uom_id").alias("uom_id"),
                     F.col("m.src_location_id").alias("src_location_id"))
    rows = rows.join(_stockable(product), "product_id", "left_semi")
    done = F.when(F.col("state") == "done", F.col("quantity")).otherwise(F.lit(0).cast(QTY))
    return rows.select("work_order_id", "material_id", "product_id", "quantity", "uom_id",
                       "src_location_id", "employee_id", done.cast(QTY).alias("done_quantity"))


def material_return_moves(work_order: DataFrame, tariff_line: DataFrame,
                          product: DataFrame) -> DataFrame:
    """Return moves of broken parts: returnable stockable materials x work-order quantity."""
    returnable = (product.where((F.col("type") == "product") & (F.col("return_required") == F.lit(True)))
                  .select(F.col("id").alias("product_id")))
    wo = work_order.where(F.col("state").isin(*STARTED)).select(
        F.col("id").alias("work_order_id"), "tariff_line_id", F.col("quantity").alias("wo_qty"))
    lines = tariff_line.select(F.col("id").alias("tariff_line_id"), "materials")
    rows = wo.join(lines, "tariff_line_id").select(
        "work_order_id", "wo_qty", F.explode("materials").alias("m")).select(
        "work_order_id", F.col("m.id").alias("material_id"), F.col("m.product_id").alias("product_id"),
        (F.col("m.quantity") * F.col("wo_qty")).cast(QTY).alias("quantity"),
        F.col("m.uom_id").alias("uom_id"))
    return rows.join(returnable, "product_id", "left_semi").select(
        "work_order_id", "material_id", "product_id", "quantity", "uom_id")


def move_location_sync(stock_move: DataFrame, work_order: DataFrame) -> DataFrame:
    """Issue moves take the source location of their work order's latest material of that product."""
    moves = (stock_move.where(F.col("work_order_id").isNotNull()
                              & (F.col("picking_type_code") == "mrp_operation")
                              & (F.col("src_usage") == "internal"))
             .select(F.col("id").alias("move_id"), "work_order_id", "product_id",
                     F.col("src_location_id").alias("own")).distinct())
    mats = work_order.select(F.col("id").alias("work_order_id"),
                             F.explode("materials").alias("m")).where(
        F.col("m.src_location_id").isNotNull())
    latest = mats.groupBy("work_order_id", F.col("m.product_id").alias("product_id")).agg(
        F.max_by(F.col("m.src_location_id"), F.col("m.id")).alias("new_loc"))
    j = moves.join(latest, ["work_order_id", "product_id"], "left")
    loc = F.coalesce(F.col("new_loc"), F.col("own"))
    return j.select("move_id", "work_order_id", loc.alias("src_location_id"),
                    (~loc.eqNullSafe(F.col("own"))).alias("changed"))


def repair_time() -> Column:
    """Hours from start to end plus rework time; 0 when either time is missing."""
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return F.when(both, hours_between(F.col("start_time"), F.col("end_time"))
                  + F.coalesce(F.col("rework_time"), F.lit(0.0))).otherwise(F.lit(0.0))


def work_order_hours(work_order: DataFrame) -> DataFrame:
    return work_order.select(F.col("id").alias("work_order_id"),
                             repair_time().cast("double").alias("repair_time"))


def work_order_blockers(work_order: DataFrame, repair_order: DataFrame,
                        product: DataFrame) -> DataFrame:
    """Work orders that cannot start, finish or take a QC failure, with the reason."""
    stockable = _stockable(product)
    mats = work_order.select(F.col("id").alias("work_order_id"), "state",
                             F.explode("materials").alias("m")).select(
        "work_order_id", "state", F.col("m.product_id").alias("product_id"),
        F.col("m.src_location_id").alias("src"), F.col("m.actual_quantity").alias("actual"))
    start = (mats.where(F.col("state").isin("new", "assigned") & F.col("src").isNull())
             .join(stockable, "product_id", "left_semi")
             .select("work_order_id", F.lit("start").alias("step"),
                     F.lit("missing source location").alias("reason")).distinct())
    done = (mats.where(F.col("state").isin("in_progress", "rework")
                       & (F.col("actual").isNull() | (F.col("actual") <= 0)))
            .select("work_order_id", F.lit("done").alias("step"),
                    F.lit("zero actual quantity").alias("reason")).distinct())
    review = repair_order.where(F.col("state").isin("to_review", "rework")).select(
        F.col("id").alias("order_id"))
    qc = (work_order.where((F.col("state") != "cancel") & first_mechanic().isNull())
          .join(review, "order_id", "left_semi")
          .select(F.col("id").alias("work_order_id"), F.lit("qc_fail").alias("step"),
                  F.lit("no mechanic").alias("reason")))
    return start.unionByName(done).unionByName(qc)


def parts_spend(work_order: DataFrame, product: DataFrame, repair_order: DataFrame,
                done_only: bool = False) -> DataFrame:
    """Planned and used stockable parts and their cost per (order, product), with order totals."""
    wo = work_order if not done_only else work_order.where(F.col("state") == "done")
    mats = wo.select("order_id", F.explode("materials").alias("m")).select(
        "order_id", F.col("m.product_id").alias("product_id"),
        F.col("m.quantity").alias("quantity"), F.col("m.actual_quantity").alias("actual"))
    prods = product.where(F.col("type") == "product").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "standard_price")
    per = (mats.join(prods, "product_id")
           .groupBy("order_id", "product_id", "product_name", "standard_price")
           .agg(F.sum("quantity").alias("planned_qty"),
                F.sum(F.coalesce(F.col("actual"), F.lit(0).cast(QTY))).alias("actual_qty")))
    names = repair_order.select(F.col("id").alias("order_id"), F.col("name").alias("order_name"))
    per = per.join(names, "order_id", "left").select(
        "order_id", "product_id",
        F.concat(F.col("order_name"), F.lit(" - "), F.col("product_name")).alias("name"),
        F.col("planned_qty").cast(QTY).alias("planned_qty"),
        F.col("actual_qty").cast(QTY).alias("actual_qty"),
        money(F.col("actual_qty") * F.col("standard_price")).alias("cost"))
    totals = per.groupBy("order_id").agg(
        F.sum("planned_qty").cast(QTY).alias("planned_qty"),
        F.sum("actual_qty").cast(QTY).alias("actual_qty"),
        F.sum("cost").cast("decimal(18,2)").alias("cost")).select(
        "order_id", F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("string").alias("name"), "planned_qty", "actual_qty", "cost")
    return per.unionByName(totals)


def order_activity_rollup(repair_order: DataFrame, work_order: DataFrame, stock_move: DataFrame,
                          damage: DataFrame) -> DataFrame:
    """Checked hours, work orders, issue/return pickings and photos of every repair order."""
    wo = work_order.select(F.col("id").alias("work_order_id"), "order_id", "state", "qc_status",
                           repair_time().alias("h"))
    wo_stats = wo.groupBy("order_id").agg(
        F.sum(F.when((F.col("state") == "done") & (F.col("qc_status") == "passed"), F.col("h"))
              ).alias("repair_hours"),
        F.count(F.lit(1)).alias("work_orders"))
    moves = stock_move.where((F.col("picking_type_code") == "mrp_operation")
                             & F.col("picking_id").isNotNull()
                             & F.col("work_order_id").isNotNull()).select(
        "work_order_id", "picking_id",
        (F.col("dest_usage") == "production").alias("is_issue"),
        (F.col("src_usage") == "production").alias("is_return"))
    mv = moves.join(wo.select("work_order_id", "order_id"), "work_order_id")
    # One row per (order, picking) with its kinds first, then plain counts: two distinct
    # counts would otherwise expand every move row.
    per_picking = mv.groupBy("order_id", "picking_id").agg(
        F.bool_or("is_issue").alias("is_issue"), F.bool_or("is_return").alias("is_return"))
    pick_stats = per_picking.groupBy("order_id").agg(
        F.count_if("is_issue").alias("issue_pickings"), F.count_if("is_return").alias("return_pickings"))
    photos = damage.groupBy("order_id").agg(F.sum(F.size(F.filter(
        F.coalesce(F.col("photo_slots"), F.array()),
        lambda s: s["file_name"].isNotNull()))).alias("photos"))
    orders = repair_order.select(F.col("id").alias("order_id"))
    j = (orders.join(wo_stats, "order_id", "left").join(pick_stats, "order_id", "left")
         .join(photos, "order_id", "left"))
    return j.select("order_id",
                    F.coalesce("repair_hours", F.lit(0.0)).cast("double").alias("repair_hours"),
                    F.coalesce("work_orders", F.lit(0)).cast("int").alias("work_orders"),
                    F.coalesce("issue_pickings", F.lit(0)).cast("int").alias("issue_pickings"),
                    F.coalesce("return_pickings", F.lit(0)).cast("int").alias("return_pickings"),
                    F.coalesce("photos", F.lit(0)).cast("int").alias("photos"))


def order_completion(repair_order: DataFrame, work_order: DataFrame) -> DataFrame:
    """In-progress orders whose work is complete move to review when QC staff is known."""
    finished = (F.col("qc_status").isNotNull() | F.col("state").isin("done", "cancel"))
    stats = work_order.groupBy("order_id").agg(
        F.bool_and(finished).alias("complete"),
        F.max("end_time").alias("last_end"),
        F.min_by("mechanic1_id", "id").alias("first_mechanic"))
    orders = repair_order.where(F.col("state") == "in_progress").select(
        F.col("id").alias("order_id"), "qc_staff_id")
    j = orders.join(stats, "order_id")
    qc = F.coalesce(F.col("qc_staff_id"), F.col("first_mechanic"))
    return j.select("order_id", "complete",
                    F.when(F.col("complete"), F.col("last_end")).alias("completion_time"),
                    qc.alias("qc_staff_id"),
                    F.when(F.col("complete") & qc.isNotNull(), F.lit("to_review"))
                    .otherwise(F.lit("in_progress")).alias("new_state"))


def depot_operations(operation_type: DataFrame) -> DataFrame:
    """Each depot's first issue and return operation of repairs; null where it has none.

    Issues move stock from internal to production, returns from production back to internal.
    """
    issue = (F.col("repair") & (F.col("src_usage") == "internal")
             & (F.col("dest_usage") == "production"))
    ret = (F.col("return_repair") & (F.col("src_usage") == "production")
           & (F.col("dest_usage") == "internal"))
    return operation_type.groupBy("warehouse_id").agg(
        F.min(F.when(issue, F.col("id"))).alias("repair_operation_id"),
        F.min(F.when(ret, F.col("id"))).alias("return_operation_id"))


def depot_operation_types(repair_order: DataFrame, operation_type: DataFrame) -> DataFrame:
    """Each order with its depot's first repair-issue and repair-return operation types."""
    return repair_order.select(F.col("id").alias("order_id"), "warehouse_id").join(
        depot_operations(operation_type), "warehouse_id", "left").select(
        "order_id", "warehouse_id", "repair_operation_id", "return_operation_id")


def items_to_finish(repair_order: DataFrame, work_order: DataFrame, product: DataFrame, stock_move: DataFrame) -> DataFrame:
    """Open work orders of orders in progress: whether each starts now, and gets its parts moved.

    ``starts`` marks new and assigned ones, ``moves`` those of them without parts returned from
    production so far, and ``unplaced`` and ``unused`` those whose materials lack a source
    location or an actual quantity.
    """
    orders = repair_order.where(F.col("state") == "in_progress").select(F.col("id").alias("order_id"))
    starts = F.col("state").isin("new", "assigned")
    items = (work_order.where(F.col("state").isin("new", "assigned", "in_progress")).join(orders, "order_id", "left_semi")
             .select(F.col("id").alias("work_order_id"), "order_id", "mechanic1_id", "materials", starts.alias("starts"),
                     (starts & F.exists("materials", lambda m: m["src_location_id"].isNull())).alias("unplaced")))
    unused = (items.select("work_order_id", F.explode("materials").alias("m"))
              .where(F.coalesce(F.col("m.actual_quantity") <= 0, F.lit(True)))
              .select("work_order_id", F.col("m.product_id").alias("product_id"))
              .join(_stockable(product), "product_id", "left_semi")
              .select("work_order_id", F.lit(True).alias("unused")).distinct())
    returned = (stock_move.where((F.col("src_usage") == "production") & F.col("work_order_id").isNotNull())
                .select("work_order_id", F.lit(True).alias("returned")).distinct())
    no = F.lit(False)
    return (items.drop("materials").join(unused, "work_order_id", "left").join(returned, "work_order_id", "left")
            .select("work_order_id", "order_id", "mechanic1_id", "starts", F.coalesce("unplaced", no).alias("unplaced"),
                    F.coalesce("unused", no).alias("unused"), (F.col("starts") & F.col("returned").isNull()).alias("moves")))


def finish_all_items(items: DataFrame, repair_order: DataFrame, work_order: DataFrame,
                     operation_type: DataFrame) -> DataFrame:
    """Outcome per order of finishing all its ``items_to_finish``, or the first reason against it.

    An order with a reason stays as it is. The others go to review when QC staff is known, if
    need be the first mechanic, and no rework still waits for its check.
    """
    totals = items.groupBy("order_id").agg(
        F.count_if("starts").alias("started"), F.count(F.lit(1)).alias("finished"), F.count_if("moves").alias("moved"),
        F.bool_or("unplaced").alias("unplaced"), F.bool_or("unused").alias("unused"),
        F.min_by("mechanic1_id", F.when(F.col("mechanic1_id").isNotNull(), F.col("work_order_id"))).alias("mechanic"))
    unchecked = work_order.where((F.col("state") == "rework") & F.col("qc_status").isNull()).select(
        "order_id", F.lit(True).alias("unchecked")).distinct()
    orders = repair_order.select(F.col("id").alias("order_id"), "warehouse_id", "qc_staff_id")
    reason = (F.when(F.col("return_operation_id").isNull(), "no return operation")
              .when(F.col("repair_operation_id").isNull(), "no issue operation")
              .when(F.col("unplaced"), "missing source location")
              .when(F.col("unused"), "zero actual quantity"))
    found = (totals.join(orders, "order_id").join(depot_operations(operation_type), "warehouse_id", "left")
             .join(unchecked, "order_id", "left").withColumn("reason", reason))
    goes = F.col("reason").isNull()
    staff = F.when(goes, F.coalesce("qc_staff_id", "mechanic")).otherwise(F.col("qc_staff_id"))
    counts = [F.when(goes, F.col(c)).otherwise(0).cast("int").alias(c) for c in ("started", "finished", "moved")]
    return found.select("order_id", "reason", *counts, staff.alias("qc_staff_id"),
                        F.when(goes & staff.isNotNull() & F.col("unchecked").isNull(), "to_review")
                        .otherwise("in_progress").alias("new_state"))
