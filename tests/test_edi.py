"""EDI documents: record layout, widths and the whole-number rounding of amounts.

Rows built here are made up for the test."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from quayside.operators import edi
from tests.rows import table


def _setup(spark, material=D("70"), notes="first line\nsecond line", parts=D("1.5")):
    order = table(spark, "repair_order", [{
        "id": 1, "state": "submitted", "partner_id": 9, "shop_code": "ab1", "mode_id": 30,
        "posting_date": dt.datetime(2024, 7, 3, 9), "container_label": "csqu3054383x",
        "repair_cause": "2", "third_party_location": "abc", "wo_type": "W", "reference": "REF123",
        "internal_notes": notes}])
    partner = table(spark, "partner", [{"id": 9, "edi_partner": True, "ref": "mscx9", "edi_lines": []}])
    codes = table(spark, "repair_code", [
        {"id": 30, "kind": "mode", "code": "s", "name": "m"},
        {"id": 3, "kind": "damage", "code": "dt", "name": "dent"},
        {"id": 2, "kind": "location", "code": "db1n", "name": "door"}])
    damage = table(spark, "damage", [{"id": 5, "order_id": 1, "damage_type_id": 3, "location_id": 2,
                                      "third_party_indicator": "w", "photo_slots": []}])
    estimate = table(spark, "estimate", [{
        "id": 8, "order_id": 1, "damage_id": 5, "tariff_line_id": 40, "approved": True, "quantity": 2,
        "sts": D("1.5"), "labour_price": D("30"), "material_price": material, "tax_ids": [1]}])
    line = table(spark, "tariff_line", [{"id": 40, "repair_code": "0123ab", "tax_ids": [1], "materials": [
        {"id": 1, "product_id": 70, "quantity": parts, "uom_id": 1},
        {"id": 2, "product_id": 71, "quantity": D("1.125"), "uom_id": 1}]}])
    product = table(spark, "product", [{"id": 70, "part_number_generation": True},
                                       {"id": 71, "part_number_generation": True}])
    return edi.edi_records(order, partner, estimate, damage, line, codes, product)


def test_record_layout(spark):
    rows = _setup(spark).orderBy("line_no").collect()
    recs = [r.record for r in rows]
    assert all(len(r) == 80 for r in recs)
    assert recs[0].rstrip() == "CTLAB1"
    assert recs[1].rstrip() == "HD1MSCXAB103072024CSQU3054383S2ABCW"
    assert recs[2].rstrip() == "HD2" + " " * 26 + "REF123" + "0" * 16 + "000000010000"
    assert recs[3].rstrip() == "RMKFIRST LINE"
    assert recs[4].rstrip() == "RPRDT  0123ABDB1N0020000000035000075W"
    assert [r.rstrip() for r in recs[5:]] == ["PRT030", "PRT0225"]
    assert [r.line_no for r in rows] == list(range(1, 8))


def test_records_that_lose_text_or_digits_are_marked(spark):
    def cropped(**changed):
        return [r.record[:3] for r in _setup(spark, **changed).orderBy("line_no").collect() if r.cropped]

    assert cropped(notes="short") == ["HD1"]  # the partner's code and the label are too long
    assert cropped(notes="two\nlines") == cropped(notes="x" * 78) == ["HD1", "RMK"]
    assert cropped(notes=None, parts=D("65")) == ["HD1", "PRT"]


def test_amounts_round_with_carry(spark):
    rows = _setup(spark, material=D("25.998")).orderBy("line_no").collect()
    assert rows[4].record.startswith("RPRDT  0123ABDB1N002000000001300")


def test_documents_are_written_per_order_with_crlf(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="edi-"), "docs")
    edi.write_documents(_setup(spark), out)
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.startswith("part-")]
    data = b"".join(open(f, "rb").read() for f in files)
    assert data.count(b"\r\n") == 7 and all(len(x) == 80 for x in data.split(b"\r\n")[:-1])
