"""Estimate price drift equals the refresh job's changes summed by hand."""

import os
from collections import defaultdict
from decimal import Decimal

from quayside.plans import estimation
from quayside.sources import read_table


def test_drift_matches_refresh(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    refreshed = {r.estimate_id: r for r in estimation.estimate_refresh(spark, base).collect()}
    tariff_of = {r.id: r.tariff_id for r in read_table(spark, base, "repair_order").collect()}
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for e in read_table(spark, base, "estimate").collect():
        r = refreshed.get(e.id)
        if r is None or e.order_id not in tariff_of:
            continue
        w = want[tariff_of[e.order_id]]
        w[0] += 1
        w[1] += int(r.changed)
        w[2] += e.labour_price + e.material_price
        w[3] += r.labour_price + r.material_price
    got = {r.tariff_id: [r.lines, r.changed_lines, r.stored_value, r.current_value]
           for r in estimation.estimate_price_drift(spark, base).collect()}
    assert got == dict(want)
