"""Approximate KPIs stay within their stated tolerance of the exact answer."""

import os

from pyspark.sql import functions as F

from quayside.operators import reports as rp
from quayside.sources import read_table


def test_quantiles_are_ranked_values(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "sf0.01"), "repair_order")
    got = {r.warehouse_id: r for r in rp.lead_time_quantiles(orders).collect()}
    o = orders.where(F.col("create_date").isNotNull() & F.col("approval_date").isNotNull())
    h = (F.timestamp_diff("MICROSECOND", "create_date", "approval_date") / 3.6e9).alias("h")
    per = {}
    for r in o.select("warehouse_id", h).collect():
        per.setdefault(r.warehouse_id, []).append(r.h)
    assert set(per) == set(got)
    for wid, hs in per.items():
        hs.sort()
        n = len(hs)
        assert got[wid].orders == n
        for q, v in ((0.5, got[wid].p50_hours), (0.9, got[wid].p90_hours)):
            ranks = [i + 1 for i, x in enumerate(hs) if abs(x - v) < 1e-6]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_containers_within_five_percent(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "sf0.1"), "repair_order")
    got = rp.distinct_containers_approx(orders)
    exact = (orders.select("warehouse_id", rp.container_key(F.col("container_label")).alias("c"),
                           F.trunc("create_date", "month").alias("month"))
             .where(F.col("c").isNotNull()).groupBy("warehouse_id", "month")
             .agg(F.count_distinct("c").alias("exact"), F.count(F.lit(1)).alias("n")))
    j = got.join(exact, ["warehouse_id", "month"], "full").collect()
    assert j and all(r.containers is not None and r.exact is not None for r in j)
    assert all(abs(r.containers - r.exact) <= 0.05 * r.exact and r.orders == r.n for r in j)
