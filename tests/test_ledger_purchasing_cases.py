"""Invoice rates, FX revaluation, account lookup and purchasing on hand-built rows.

Rows built here are made up for the test."""

import datetime as dt
from decimal import Decimal as D
from quayside.operators import purchasing as pu
from quayside.operators import work as wk
from tests.rows import table


def orders_and_goods(spark):
    orders = table(spark, "purchase_order", [
        {"id": 1, "state": "purchase"}, {"id": 2, "state": "purchase", "dest_location_id": 77}, {"id": 3, "state": "draft"}])
    goods = table(spark, "product", [
        {"id": 50, "type": "product", "uom_id": 1, "uom_factor": D(1), "uom_rounding": D("0.01"), "standard_price": D("2.5")},
        {"id": 51, "type": "service", "uom_id": 1, "uom_factor": D(1), "uom_rounding": D("0.01")},
        {"id": 52, "type": "consu", "uom_id": 2, "uom_factor": D("0.1"), "uom_rounding": D(1)}])
    return orders, goods


def line(key, order, product, operation, moves, quantity=10, uom=1, factor="1"):
    return {"id": key, "order_id": order, "product_id": product, "operation_type_id": operation, "move_ids": moves,
            "quantity": D(quantity), "uom_id": uom, "uom_factor": D(factor), "uom_rounding": D("0.01"),
            "price_unit": D("3"), "tax_ids": [1]}


def test_open_quantity_ignores_cancelled_and_supplier_moves(spark):
    orders, goods = orders_and_goods(spark)
    lines = table(spark, "purchase_line", [
        line(1, 1, 50, 10, [1, 2, 3, 4]), line(2, 1, 51, 10, []), line(3, 3, 50, 10, []), line(4, 2, 50, 10, None),
        line(5, 1, 50, 10, [5]), line(6, 1, 50, 10, [], 2, 2, "0.1")])
    move = {"uom_id": 1, "state": "done", "dest_usage": "internal"}
    moves = table(spark, "stock_move", [
        move | {"id": 1, "quantity": D(4)}, move | {"id": 1, "quantity": D(4)},
        move | {"id": 2, "quantity": D(3), "state": "cancel"}, move | {"id": 3, "quantity": D(2), "dest_usage": "supplier"},
        move | {"id": 4, "quantity": D("0.1"), "uom_id": 2}, move | {"id": 5, "quantity": D(11)}])
    got = {r.purchase_line_id: (r.open_qty, r.move_qty) for r in
           pu.purchase_open_quantity(orders, lines, goods, moves).collect()}
    assert got == {1: (D(5), D(5)), 4: (D(10), D(10)), 6: (D(2), D(20))}


def test_receipts_are_split_by_depot_and_reused(spark):
    orders, goods = orders_and_goods(spark)
    lines = table(spark, "purchase_line", [line(1, 1, 50, 10, [1]), line(2, 1, 50, 20, [2]), line(3, 1, 51, 30, []),
                                           line(4, 2, 50, 10, [3, 4]), line(5, 2, 52, 20, None)])
    types = table(spark, "operation_type", [{"id": 10, "warehouse_id": 1, "dest_location_id": 300},
                                            {"id": 20, "warehouse_id": 2, "dest_location_id": 400}])
    moves = table(spark, "stock_move", [
        {"id": i, "picking_id": p, "warehouse_id": w, "state": s, "picking_type_code": "incoming"}
        for i, p, w, s in [(1, 91, 1, "assigned"), (2, 92, 2, "done"), (3, 93, 1, "draft"), (4, 94, 1, "confirmed")]])
    got = {(r.order_id, r.warehouse_id): (r.action, r.picking_id, r.dest_location_id) for r in
           pu.purchase_receipt_split(orders, lines, goods, types, moves).collect()}
    assert got == {(1, 1): ("reuse", 91, 300), (1, 2): ("create", None, 400),
                   (2, 1): ("reject", None, 77), (2, 2): ("create", None, 77)}


def test_statement_names_the_depot_of_each_line(spark):
    _, goods = orders_and_goods(spark)
    types = table(spark, "operation_type", [{"id": 10, "warehouse_id": 1}, {"id": 20, "warehouse_id": 2}])
    lines = table(spark, "purchase_line", [line(7, 1, 50, 20, []), line(8, 1, 50, 10, [])])
    got = sorted(pu.purchase_statement(lines, goods, types).collect(), key=lambda r: (r.is_total, r.line_no))
    assert [(r.line_no, r.depot_id, r.subtotal, r.total) for r in got] == [
        (1, 2, D(30), D(33)), (2, 1, D(30), D(33)), (None, None, D(60), D(66))]


def test_parts_to_buy_counts_stock_and_deliveries(spark):
    orders, goods = orders_and_goods(spark)
    material = {"id": 1, "product_id": 50, "quantity": D(9), "actual_quantity": None, "uom_id": 1, "src_location_id": None}
    work = table(spark, "work_order", [{"id": 1, "order_id": 5, "state": "new", "materials": [
        material, material | {"uom_id": 2, "quantity": D(1)}, material | {"product_id": 51}]}])
    move = {"warehouse_id": 3, "product_id": 50, "src_usage": "supplier", "dest_usage": "internal"}
    moves = table(spark, "stock_move", [move | {"id": 1, "quantity": D(4), "state": "done"},
                                        move | {"id": 2, "quantity": D(2), "state": "assigned"}])
    repairs = table(spark, "repair_order", [{"id": 5, "state": "planned", "warehouse_id": 3}])
    types = table(spark, "operation_type", [{"id": 10, "warehouse_id": 3}])
    lines = table(spark, "purchase_line", [line(1, 1, 50, 10, [], 3), line(2, 2, 50, 10, [], 50)])
    still_open = pu.purchase_open_quantity(orders, lines, goods, moves)
    got = pu.parts_to_buy(repairs, work, goods, moves, types, still_open).collect()
    assert [tuple(r) for r in got] == [(3, 50, D(19), D(4), D(5), D(10), D(25))]


def test_depot_operation_types_pick_lowest_ids(spark):
    orders = table(spark, "repair_order", [{"id": 1, "warehouse_id": 1}, {"id": 2, "warehouse_id": 2}])
    types = spark.createDataFrame(
        [(12, 1, True, False, "internal", "production"), (11, 1, True, False, "internal", "production"),
         (13, 1, False, True, "production", "internal"), (14, 1, True, False, "internal", "internal")],
        "id bigint, warehouse_id bigint, repair boolean, return_repair boolean, src_usage string, "
        "dest_usage string")
    got = {r.order_id: (r.repair_operation_id, r.return_operation_id)
           for r in wk.depot_operation_types(orders, types).collect()}
    assert got == {1: (11, 13), 2: (None, None)}
