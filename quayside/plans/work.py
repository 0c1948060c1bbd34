"""Work-order jobs: generation, materials, stock moves, hours, blockers and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import work as wk
from quayside.sources import read_table

GENERATED_COLUMNS = ("estimate_id", "order_id", "tariff_line_id", "component_id", "location_id",
                     "damage_type_id", "repair_type_id", "quantity", "sts", "dimension", "state")


def _generated(spark: SparkSession, base: str) -> DataFrame:
    return wk.work_order_generation(read_table(spark, base, "repair_order"),
                                    read_table(spark, base, "estimate"),
                                    read_table(spark, base, "tariff_line"))


def work_order_generation(spark: SparkSession, base: str) -> DataFrame:
    """New work orders for the approved lines of orders that pass the approval gate."""
    return _generated(spark, base).select(*GENERATED_COLUMNS)


def work_material_explosion(spark: SparkSession, base: str) -> DataFrame:
    """Materials of the newly generated work orders."""
    return wk.work_material_explosion(_generated(spark, base))


def material_issue_moves(spark: SparkSession, base: str) -> DataFrame:
    """Issue moves of started work orders."""
    return wk.material_issue_moves(read_table(spark, base, "work_order"),
                                   read_table(spark, base, "product"))


def material_return_moves(spark: SparkSession, base: str) -> DataFrame:
    """Return moves of broken parts of started work orders."""
    return wk.material_return_moves(read_table(spark, base, "work_order"),
                                    read_table(spark, base, "tariff_line"),
                                    read_table(spark, base, "product"))


def move_location_sync(spark: SparkSession, base: str) -> DataFrame:
    """Issue moves with their material's current source location."""
    return wk.move_location_sync(read_table(spark, base, "stock_move"),
                                 read_table(spark, base, "work_order"))


def work_order_hours(spark: SparkSession, base: str) -> DataFrame:
    """Actual repair hours of every work order."""
    return wk.work_order_hours(read_table(spark, base, "work_order"))


def work_order_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Work orders blocked from starting, finishing or failing QC."""
    return wk.work_order_blockers(read_table(spark, base, "work_order"),
                                  read_table(spark, base, "repair_order"),
                                  read_table(spark, base, "product"))


def parts_spend(spark: SparkSession, base: str) -> DataFrame:
    """Parts planned, used and their cost per order and product, with order totals."""
    return wk.parts_spend(read_table(spark, base, "work_order"), read_table(spark, base, "product"),
                          read_table(spark, base, "repair_order"))


def order_activity_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hours, work orders, pickings and photos per repair order."""
    return wk.order_activity_rollup(read_table(spark, base, "repair_order"),
                                    read_table(spark, base, "work_order"),
                                    read_table(spark, base, "stock_move"),
                                    read_table(spark, base, "damage"))


def order_completion(spark: SparkSession, base: str) -> DataFrame:
    """In-progress orders whose work is complete."""
    return wk.order_completion(read_table(spark, base, "repair_order"),
                               read_table(spark, base, "work_order"))


def depot_operation_types(spark: SparkSession, base: str) -> DataFrame:
    """Each order's depot issue and return operation types."""
    return wk.depot_operation_types(read_table(spark, base, "repair_order"), read_table(spark, base, "operation_type"))


def _items_to_finish(spark: SparkSession, base: str, repair_order: DataFrame, work_order: DataFrame) -> DataFrame:
    return wk.items_to_finish(repair_order, work_order, *[read_table(spark, base, t) for t in ("product", "stock_move")])


def finish_all_items(spark: SparkSession, base: str) -> DataFrame:
    """What finishing all repair items does to each order in progress, or why it cannot."""
    orders, work_orders = read_table(spark, base, "repair_order"), read_table(spark, base, "work_order")
    return wk.finish_all_items(_items_to_finish(spark, base, orders, work_orders), orders, work_orders,
                               read_table(spark, base, "operation_type"))


def repair_hours_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted repair hours of held-out finished work orders (ids divisible by 5).

    The model learns from the other finished work orders.
    """
    from pyspark.sql import functions as F
    from quayside.operators import learning
    examples = learning.hour_examples(read_table(spark, base, "work_order"),
                                      read_table(spark, base, "repair_order"))
    held_out = (F.col("work_order_id") % 5) == 0
    model = learning.fit_hours_model(examples.where(~held_out))
    return learning.predict_hours(model, examples.where(held_out))


#: Approval stamp written on orders whose work orders are generated.
APPROVAL_STAMP = "2025-01-01 00:00:00"


def publish_work_orders(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write a work order for each approved estimate line without a published one; approve the orders."""
    from pyspark.sql import functions as F
    from quayside.plans.publish import (highest_id, next_run_key, not_published, publish, read_published,
                                        with_new_ids)
    generated = not_published(_generated(spark, base), out_dir, "work_order", ["estimate_id"])
    top = highest_id(read_table(spark, base, "work_order").select("id"), out_dir, "work_order")
    work_orders = with_new_ids(generated.select(*GENERATED_COLUMNS), ["estimate_id"], top)
    materials = wk.work_material_explosion(generated)
    approved = generated.select("order_id").distinct().select(
        "order_id", F.lit("approved").alias("state"),
        F.lit(APPROVAL_STAMP).cast("timestamp_ntz").alias("approval_date"))
    key = next_run_key(spark, out_dir, "work_order_generation")
    publish(spark, out_dir, key, {"work_order": work_orders, "work_material": materials,
                                  "order_update": approved})
    return read_published(spark, out_dir, "work_order").where(F.col("run") == key)


def publish_finished_items(spark: SparkSession, base: str, out_dir: str, finished_at: str) -> DataFrame:
    """Finish all items of orders in progress at ``finished_at`` and write what changes.

    That is the work orders, issue and return moves of those that get their parts moved, the issue
    moves completed, the orders' new states and the parts spent. Work orders finished before are
    left out; those that an order has got since are finished now.
    """
    from pyspark.sql import functions as F
    from quayside.plans.billing import current_orders
    from quayside.plans.publish import latest_published, next_run_key, publish, read_published
    now = F.lit(finished_at).cast("timestamp_ntz")
    work_order, product = read_table(spark, base, "work_order"), read_table(spark, base, "product")
    before = latest_published(spark, out_dir, "finished_work_order", ["work_order_id"])
    if before is not None:
        work_order = work_order.join(before.select(F.col("work_order_id").alias("id")), "id", "left_anti")
    orders = current_orders(spark, base, out_dir)
    items = _items_to_finish(spark, base, orders, work_order)
    outcome = wk.finish_all_items(items, orders, work_order, read_table(spark, base, "operation_type")).where("reason is null")
    items = items.join(outcome, "order_id", "left_semi")
    moving = items.where("moves").select(F.col("work_order_id").alias("id"))
    done = work_order.withColumn("state", F.lit("done"))
    moved = done.join(moving, "id", "left_semi")
    finished = done.join(items.select(F.col("work_order_id").alias("id"), "starts"), "id")
    pending = read_table(spark, base, "stock_move").where(
        (F.col("dest_usage") == "production") & F.col("state").isin("draft", "confirmed", "assigned"))
    key = next_run_key(spark, out_dir, "finish_all_items")
    publish(spark, out_dir, key, {
        "finished_work_order": finished.select(
            F.col("id").alias("work_order_id"), "order_id", "state",
            F.when(F.col("starts"), now).otherwise(F.coalesce("start_time", now)).alias("start_time"), now.alias("end_time")),
        "issue_move": wk.material_issue_moves(moved, product),
        "return_move": wk.material_return_moves(moved, read_table(spark, base, "tariff_line"), product),
        "completed_move": pending.join(items.select("work_order_id"), "work_order_id", "left_semi")
        .select(F.col("id").alias("move_id"), "work_order_id", F.lit("done").alias("state")).distinct(),
        "parts_spent": wk.parts_spend(finished, product, read_table(spark, base, "repair_order")),
        "order_update": outcome.select("order_id", F.col("new_state").alias("state")),
        "finished_order": outcome.select("order_id", F.col("new_state").alias("state"), "qc_staff_id", F.when(
            F.col("new_state") == "to_review", now).alias("completion_date"))})
    return read_published(spark, out_dir, "finished_order").where(F.col("run") == key)
