"""Small exact cases of stock ageing, expiry, work hours and billing days.

Rows built here are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from quayside.operators import work as wk
from tests.rows import table


def _move(i, day, qty, src="supplier", dest="internal", **kw):
    row = {"id": i, "product_id": 1, "quantity": D(qty), "state": "done", "date": day,
           "src_usage": src, "dest_usage": dest, "warehouse_id": 1, "src_location_id": 8,
           "dest_location_id": 9, "src_location": "Vendors", "dest_location": "D01/Stock",
           "picking_type_code": "incoming", "uom_id": 1}
    row.update(kw)
    return row


def test_rework_time_counts_twice(spark):
    wo = table(spark, "work_order", [
        {"id": 1, "start_time": dt.datetime(2024, 1, 1, 8), "end_time": dt.datetime(2024, 1, 1, 12),
         "rework_time": 1.0, "materials": [], "state": "done"},
        {"id": 2, "start_time": None, "end_time": dt.datetime(2024, 1, 1, 12), "rework_time": 3.0,
         "materials": [], "state": "done"}])
    got = {r.work_order_id: r.repair_time for r in wk.work_order_hours(wo).collect()}
    assert got == {1: 5.0, 2: 0.0}


def test_decimal_text_keeps_one_fraction_digit(spark):
    df = spark.createDataFrame([(D("20"),), (D("10.9"),), (D("2.25"),), (D("0"),)], "v decimal(18,4)")
    got = [r[0] for r in df.select(wk.decimal_text(F.col("v"))).collect()]
    assert got == ["20.0", "10.9", "2.25", "0.0"]
