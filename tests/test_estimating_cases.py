"""Small exact cases of pricing, matching and gating.

Rows built here are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from quayside.operators import estimates as est
from tests.rows import table

T0 = dt.datetime(2024, 1, 1)

CODES = [
    {"id": 1, "kind": "component", "code": "PAA", "name": "panel"},
    {"id": 2, "kind": "location", "code": "DB1N", "name": "door"},
    {"id": 3, "kind": "damage", "code": "DT", "name": "dent"},
    {"id": 4, "kind": "repair_type", "code": "RP", "name": "repair"},
]


def test_line_amounts_exclude_quantity(spark):
    estimate = table(spark, "estimate", [{"id": 1, "order_id": 1, "tariff_line_id": 7, "quantity": 2,
                                          "sts": D("1.5"), "labour_price": D("0"),
                                          "material_price": D("70"), "tax_ids": [1], "approved": True}])
    line = table(spark, "tariff_line", [{"id": 7, "tariff_id": 3, "tax_ids": [1], "materials": []}])
    tariff = table(spark, "tariff", [{"id": 3, "sts_value": D("20")}])
    row = est.estimate_line_amounts(estimate, line, tariff).collect()[0]
    assert (row.labour_price, row.subtotal, row.tax, row.total) == (D("30.00"), D("100.00"),
                                                                    D("10.00"), D("110.00"))


def test_missing_tariff_gives_null_amounts(spark):
    estimate = table(spark, "estimate", [{"id": 1, "order_id": 1, "tariff_line_id": 99, "quantity": 1,
                                          "sts": D("1"), "labour_price": D("0"),
                                          "material_price": D("1"), "tax_ids": []}])
    line = table(spark, "tariff_line", [])
    tariff = table(spark, "tariff", [])
    row = est.estimate_line_amounts(estimate, line, tariff).collect()[0]
    assert row.labour_price is None and row.total is None


def test_match_key_is_text(spark):
    """Tariff length 10.9 matches typed '10'; typed '010' matches nothing."""
    codes = table(spark, "repair_code", CODES)
    order = table(spark, "repair_order", [{"id": 1, "tariff_id": 5, "state": "draft"},
                                          {"id": 2, "tariff_id": None, "state": "draft"}])
    line = table(spark, "tariff_line", [
        {"id": 11, "tariff_id": 5, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": D("10.9"), "width": D("20"), "quantity": D("1"),
         "repair_code": "0123AB", "sts": D("1"), "material_price": D("5"), "tax_ids": [1],
         "materials": []},
        # same key, higher id: never chosen
        {"id": 12, "tariff_id": 5, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": D("10"), "width": D("20.5"), "quantity": D("1"),
         "repair_code": "ZZ", "sts": D("9"), "material_price": D("9"), "tax_ids": [2],
         "materials": []}])
    damage = table(spark, "damage", [
        {"id": 100, "order_id": 1, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": 1},
        {"id": 101, "order_id": 1, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "010", "width": "20", "quantity": 1},
        {"id": 102, "order_id": 1, "component_id": None, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": 1},
        {"id": 103, "order_id": 1, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": None},
        {"id": 104, "order_id": 2, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": 1}])
    priced = est.damage_tariff_match(order, damage, line, codes).collect()
    assert [(r.damage_id, r.tariff_line_id, r.repair_code) for r in priced] == [(100, 11, "0123AB")]
    unpriced = sorted(r.damage_id for r in est.unpriced_damage(order, damage, line, codes).collect())
    assert unpriced == [101, 102, 103]


def test_gate_reasons_in_order(spark):
    orders = table(spark, "repair_order", [{"id": i, "state": s} for i, s in
                                           [(1, "draft"), (2, "submitted"), (3, "submitted"),
                                            (4, "submitted"), (5, "submitted")]])
    estimate = table(spark, "estimate", [
        {"id": 1, "order_id": 1, "approved": True, "tax_ids": [1]},
        {"id": 2, "order_id": 2, "approved": True, "tax_ids": [1]},
        {"id": 3, "order_id": 2, "approved": True, "tax_ids": [2]},
        {"id": 4, "order_id": 3, "approved": True, "tax_ids": []},
        {"id": 5, "order_id": 4, "approved": None, "tax_ids": [1]},
        {"id": 6, "order_id": 5, "approved": True, "tax_ids": [1, 1]},
        {"id": 7, "order_id": 5, "approved": False, "tax_ids": [2]}])
    got = {r.order_id: (r.ok, r.reason) for r in est.approval_gate(orders, estimate).collect()}
    assert got == {1: (False, "not submitted"), 2: (False, "mixed or missing tax"),
                   3: (False, "mixed or missing tax"), 4: (False, "no approved line"),
                   5: (True, None)}


def test_order_estimation_counts_and_gate(spark):
    codes = table(spark, "repair_code", CODES)
    order = table(spark, "repair_order", [{"id": 1, "tariff_id": 5, "state": "submitted"}])
    tariff = table(spark, "tariff", [{"id": 5, "sts_value": D("20")}])
    line = table(spark, "tariff_line", [
        {"id": 11, "tariff_id": 5, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": D("10"), "width": D("20"), "quantity": D("2"),
         "repair_code": "X", "sts": D("1.5"), "material_price": D("70"), "tax_ids": [1],
         "materials": []}])
    damage = table(spark, "damage", [
        {"id": 100, "order_id": 1, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": 2},
        {"id": 101, "order_id": 1, "component_id": 1, "location_id": 2, "damage_type_id": 3,
         "repair_type_id": 4, "length": "10", "width": "20", "quantity": 3}])
    s = est.order_estimation(order, damage, line, tariff, codes)["summary"].collect()[0]
    assert (s.priced_lines, s.unpriced_lines, s.untaxed, s.tax, s.total, s.sts, s.gate_ok) == (
        1, 1, D("100.00"), D("10.00"), D("110.00"), D("1.5000"), True)
