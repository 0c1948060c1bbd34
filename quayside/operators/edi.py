"""The 80-column EDI estimate document sent to EDI customers for each submitted order.

Each record type is a projection of one table (order header, approved estimate
lines, part materials); the records are unioned, numbered per order and written
as one CRLF text file per order. Records are cut at their first line break and
padded or cropped to 80 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.estimates import order_estimate_totals

RECORD_WIDTH = 80
#: Characters that end a line (as Python's ``str.splitlines`` treats them).
LINE_BREAKS = "\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029"
#: Record order within a document.
RECORD_RANK = {"CTL": 0, "HD1": 1, "HD2": 2, "RMK": 3, "RPR": 4, "PRT": 5}


def crop(c: Column, n: int) -> Column:
    """The first ``n`` characters (shorter texts are not padded); null reads as empty."""
    return F.substring(F.coalesce(c, F.lit("")), 1, n)


def longer(widths: dict[str, int]) -> Column:
    """Whether any of the columns holds more characters than its field."""
    return F.greatest(F.lit(False), *(F.coalesce(F.length(name) > n, F.lit(False)) for name, n in widths.items()))


def up(c: Column) -> Column:
    return F.upper(F.coalesce(c, F.lit("")))


def fixed_number(x: Column, int_digits: int, frac_digits: int) -> Column:
    """Integer part zero-padded to at least ``int_digits``, then ``frac_digits`` digits, no point.

    The whole value is rounded half-even first, so a carry reaches the integer part.
    """
    v = F.bround(F.coalesce(x, F.lit(0)).cast("decimal(38,10)"), frac_digits)
    whole = v.cast("bigint")
    frac = ((v - whole) * F.lit(10 ** frac_digits)).cast("bigint")
    text = F.format_string(f"%0{int_digits}d", whole)
    if frac_digits:
        text = F.concat(text, F.format_string(f"%0{frac_digits}d", frac))
    return text


def part_quantity(q: Column) -> Column:
    """Last two integer digits, then one or two fraction digits (3 -> 030, 2.25 -> 0225)."""
    v = F.bround(F.coalesce(q, F.lit(0)).cast("decimal(38,10)"), 2)
    whole = F.format_string("%02d", v.cast("bigint"))
    cents = F.format_string("%02d", ((v - v.cast("bigint")) * 100).cast("bigint"))
    frac = F.when(cents.endswith("0"), F.substring(cents, 1, 1)).otherwise(cents)
    return F.concat(F.substring(whole, -2, 2), frac)


def edi_orders(repair_order: DataFrame, partner: DataFrame) -> DataFrame:
    edi = partner.where(F.col("edi_partner") == F.lit(True)).select(
        F.col("id").alias("partner_id"), F.col("ref").alias("partner_ref"))
    return repair_order.where(F.col("state") == "submitted").join(edi, "partner_id")


def edi_records(repair_order: DataFrame, partner: DataFrame, estimate: DataFrame,
                damage: DataFrame, tariff_line: DataFrame, repair_code: DataFrame,
                product: DataFrame) -> DataFrame:
    """(order_id, line_no, record, cropped) of every EDI document.

    ``cropped`` marks records in which a field lost text or digits to the layout.
    """
    orders = edi_orders(repair_order, partner)
    codes = repair_code.select(F.col("id").alias("cid"), F.col("code"))
    mode = codes.select(F.col("cid").alias("mode_id"), F.col("code").alias("mode_code"))
    totals = order_estimate_totals(repair_order, estimate).select(
        F.col("order_id").alias("id"), F.col("untaxed"))
    o = orders.join(mode, "mode_id", "left").join(totals, "id", "left")

    def rec(kind: str, body: Column, seq: Column = F.lit(0), sub: Column = F.lit(0),
            lost: Column = F.lit(False)) -> list:
        return [F.col("id").alias("order_id"), F.lit(RECORD_RANK[kind]).alias("rank"),
                seq.cast("bigint").alias("seq"), sub.cast("int").alias("sub"),
                F.concat(F.lit(kind), body).alias("raw"), lost.alias("lost")]

    shop = up(F.col("shop_code"))
    ctl = o.select(*rec("CTL", shop))
    hd1 = o.select(*rec("HD1", F.concat(
        up(crop(F.col("partner_ref"), 4)), shop,
        F.coalesce(F.date_format("posting_date", "ddMMyyyy"), F.lit("")),
        up(crop(F.col("container_label"), 11)), up(F.col("mode_code")),
        F.coalesce(F.col("repair_cause"), F.lit("")), up(F.col("third_party_location")),
        F.coalesce(F.col("wo_type"), F.lit(""))), lost=longer({"partner_ref": 4, "container_label": 11})))
    hd2 = o.select(*rec("HD2", F.concat(F.lit(" " * 26), crop(F.col("reference"), 10),
                                       F.lit("0" * 16), fixed_number(F.col("untaxed"), 10, 2)),
                        lost=longer({"reference": 10})))
    rmk = o.select(*rec("RMK", up(crop(F.col("internal_notes"), 77)), lost=longer({"internal_notes": 77})))

    lines = (estimate.where(F.col("approved"))
             .join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
             .select(F.col("id").alias("estimate_id"), "order_id", "damage_id", "tariff_line_id",
                     "quantity", "sts", "material_price"))
    dmg = damage.select(F.col("id").alias("damage_id"), "damage_type_id",
                        F.col("location_id").alias("loc_id"), "third_party_indicator")
    dcode = codes.select(F.col("cid").alias("damage_type_id"), F.col("code").alias("damage_code"))
    lcode = codes.select(F.col("cid").alias("loc_id"), F.col("code").alias("loc_code"))
    tl = tariff_line.select(F.col("id").alias("tariff_line_id"),
                            F.col("repair_code").alias("line_repair_code"), "materials")
    lj = (lines.join(dmg, "damage_id", "left").join(dcode, "damage_type_id", "left")
          .join(lcode, "loc_id", "left").join(tl, "tariff_line_id", "left"))
    per_unit = F.col("quantity") > 0
    material = F.when(per_unit, F.col("material_price") / F.col("quantity")).otherwise(F.col("material_price"))
    sts = F.when(per_unit, F.col("sts") / F.col("quantity")).otherwise(F.col("sts"))
    rpr = lj.select(F.col("order_id").alias("id"), "estimate_id", "quantity", "materials",
                    F.concat(up(crop(F.col("damage_code"), 2)), F.lit("  "),
                             up(crop(F.col("line_repair_code"), 6)), up(crop(F.col("loc_code"), 4)),
                             fixed_number(F.bround(F.col("quantity"), 0), 3, 0),
                             fixed_number(material, 10, 2), fixed_number(sts, 2, 2),
                             up(F.col("third_party_indicator"))).alias("body"),
                    longer({"damage_code": 2, "line_repair_code": 6, "loc_code": 4}).alias("short"))
    rpr_rows = rpr.select(*rec("RPR", F.col("body"), F.col("estimate_id"), lost=F.col("short")))

    numbered = product.where(F.col("part_number_generation") == F.lit(True)).select(
        F.col("id").alias("product_id"))
    parts = (rpr.select("id", "estimate_id", "quantity", F.posexplode("materials").alias("pos", "m"))
             .select("id", "estimate_id", "pos", F.col("m.product_id").alias("product_id"),
                     (F.col("m.quantity") * F.col("quantity")).alias("q"))
             .join(numbered, "product_id", "left_semi"))
    prt = parts.select(*rec("PRT", part_quantity(F.col("q")), F.col("estimate_id"), F.col("pos"),
                            F.coalesce(F.bround("q", 2) >= 100, F.lit(False))))

    allr = ctl.unionByName(hd1).unionByName(hd2).unionByName(rmk).unionByName(rpr_rows).unionByName(prt)
    first_line = F.regexp_extract(F.col("raw"), f"^([^{LINE_BREAKS}]*)", 1)
    from quayside.operators.numbering import number_within_groups
    n = number_within_groups(allr, ["order_id"], ["rank", "seq", "sub"], "line_no")
    return n.select("order_id", "line_no", F.rpad(first_line, RECORD_WIDTH, " ").alias("record"),
                    (F.col("lost") | (first_line != F.col("raw")) | (F.length(first_line) > RECORD_WIDTH)).alias("cropped"))


def write_documents(records: DataFrame, path: str) -> None:
    """Write one CRLF text document per order under ``path/order_id=<id>/``."""
    (records.repartition("order_id").sortWithinPartitions("order_id", "line_no")
     .select("order_id", "record").write.mode("overwrite").partitionBy("order_id")
     .option("lineSep", "\r\n").text(path))
