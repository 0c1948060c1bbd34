"""States that build up over several runs: billing, finished work, totals, stock and receipts.

Rows built here are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from quayside.operators import snapshots
from quayside.plans import estimation, purchasing, work
from quayside.plans.publish import latest_published, publish, read_published
from quayside.sources import read_table


def _folder(spark, medium, **changed):
    """A copy of the tables in which some are replaced."""
    base = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(medium):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(medium, name), os.path.join(base, name))
    for name, rows in changed.items():
        rows.write.parquet(f"{base}/{name}.parquet")
    return base


def _simulated(orders, checks, events, nights):
    """Billing order by order and night by night."""
    out = {}
    for o in orders:
        state, invoices, deletions, last = o.state, 0, 0, None
        ok, reason = checks[o.id]
        waiting = sorted(events[o.name])
        for night in nights:
            while waiting and waiting[0][0] <= night:
                _, _, method = waiting.pop(0)
                if state == "draft_invoice":
                    state = "invoiced" if method == "invoice_validate" else "2binvoiced"
                    deletions += method == "unlink"
            if state == "2binvoiced" and ok and (o.completion_date is None or o.completion_date < night):
                state, invoices, last = "draft_invoice", invoices + 1, night.date()
        out[o.id] = (state, invoices, deletions, last, reason if state == "2binvoiced" else None)
    return out


def test_the_newest_row_wins_also_when_an_old_value_returns(spark):
    out = tempfile.mkdtemp(prefix="latest-")
    for run, value in enumerate("aba"):
        publish(spark, out, f"r{run}", {"t": spark.createDataFrame([(1, value, 0), (2, "x", run)], "id int, v string, step int")})
    assert {tuple(r) for r in latest_published(spark, out, "t", ["id"], "step").select("id", "v", "run").collect()} == {
        (1, "a", "r2"), (2, "x", "r2")}


def test_order_totals_are_written_again_when_they_change_back(spark, medium, monkeypatch):
    out, original = tempfile.mkdtemp(prefix="totals-"), estimation.est.order_estimation

    def shifted(*tables):
        found = original(*tables)
        return found | {"summary": found["summary"].withColumn("priced_lines", F.lit(-1).cast(found["summary"].schema["priced_lines"].dataType))}

    first = estimation.publish_order_estimation(spark, medium, out).count()
    monkeypatch.setattr(estimation.est, "order_estimation", shifted)
    assert estimation.publish_order_estimation(spark, medium, out).count() == first
    monkeypatch.setattr(estimation.est, "order_estimation", original)
    assert estimation.publish_order_estimation(spark, medium, out).count() == first
    assert latest_published(spark, out, "order_totals", ["order_id"]).where("priced_lines = -1").count() == 0


def test_work_orders_that_come_later_are_finished_by_the_next_run(spark, medium):
    outcome = work.finish_all_items(spark, medium).where("reason is null and new_state = 'in_progress'")
    orders = read_table(spark, medium, "repair_order").where("state = 'in_progress'")
    items = read_table(spark, medium, "work_order").join(outcome.select("order_id").distinct(), "order_id", "left_semi")
    columns = read_table(spark, medium, "work_order").columns
    base, out = _folder(spark, medium, repair_order=orders, work_order=items.select(columns)), tempfile.mkdtemp(prefix="finish-")
    stayed = work.publish_finished_items(spark, base, out, "2025-01-01 08:00:00").count()
    assert stayed == outcome.count()
    later = items.where("state in ('new', 'assigned', 'in_progress')").withColumn("id", F.col("id") + 10 ** 9)
    grown = _folder(spark, medium, repair_order=orders, work_order=items.unionByName(later).select(columns))
    assert work.publish_finished_items(spark, grown, out, "2025-01-02 08:00:00").count() == stayed
    done = read_published(spark, out, "finished_work_order").select("work_order_id")
    assert done.count() == done.distinct().count() == 2 * later.count()


def test_changes_of_a_table_are_symmetric(spark):
    before = spark.createDataFrame([(1, 5.0, None), (2, 1.0, 2.0), (3, 7.0, 7.0)], "id long, a double, b double")
    after = spark.createDataFrame([(1, "5.0000", "1"), (2, "1", "2"), (4, "7", None)], "id long, a string, b string")
    there = {tuple(r) for r in snapshots.table_changes(before, after, ["id"], ["a", "b"]).collect()}
    back = {tuple(r) for r in snapshots.table_changes(after, before, ["id"], ["a", "b"]).collect()}
    assert {(i, f, n, o) for i, f, o, n in there} == back
    assert {(i, f, o and float(o), n and float(n)) for i, f, o, n in there} == {
        (1, "b", None, 1.0), (3, "a", 7.0, None), (3, "b", 7.0, None), (4, "a", None, 7.0)}
    assert snapshots.table_changes(before, before, ["id"], ["a", "b"]).count() == 0


def test_purchases_are_received_once(spark, medium):
    report = purchasing.purchase_receiving(spark, medium)
    lacking = purchasing.purchase_open_quantity(spark, medium)
    assert report.count() == report.select("order_id", "operation_type_id").distinct().count() > 0
    refused = report.where("reason is not null")
    assert refused.where("picking_id is not null or new_moves > 0").count() == 0
    blocked = lacking.join(refused, ["order_id", "operation_type_id"], "left_semi").count()
    assert report.agg(F.sum("new_moves")).first()[0] == lacking.count() - blocked
    out = tempfile.mkdtemp(prefix="receipts-")
    made = purchasing.publish_purchase_receiving(spark, medium, out)
    placed = made.count()
    assert placed == report.where("operation_type_id is not null").agg(F.sum("new_moves")).first()[0]
    assert purchasing.publish_purchase_receiving(spark, medium, out).count() == 0
    numbers = read_published(spark, out, "receipt_move").select("picking_id", "sequence").unionByName(
        read_published(spark, out, "move_sequence").select("picking_id", "sequence"))
    per = numbers.groupBy("picking_id").agg(F.count(F.lit(1)).alias("n"), F.max("sequence").alias("top"), F.min("sequence").alias("low"))
    assert per.where("top != 5 * n or low != 5").count() == 0
