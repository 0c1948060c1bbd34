"""Estimating repair orders: match damage to tariff prices, price lines, total and gate.

The core join prices each damage line by exact match of (order's tariff,
quantity, combined code) against the tariff lines. A tariff can hold hundreds of
thousands of lines and a few keys repeat, so tariff lines are first reduced to
the lowest id per key (a partial aggregation that absorbs repeated keys) and
only then joined to the damage lines on the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import (attach_codes, damage_match_code, tariff_line_code)
from quayside.functions.money import MONEY, QTY, money, tax_amount, zero_if_null

ESTIMATE_COLUMNS = ("damage_id", "order_id", "tariff_line_id", "quantity", "repair_code",
                    "sts", "material_price", "tax_ids")


#: Tariff-line values an estimate line copies from its matched line.
PRICE_COLUMNS = ("repair_code", "sts", "material_price", "tax_ids")


def tariff_line_keys(tariff_line: DataFrame, repair_code: DataFrame,
                     carry: tuple = ()) -> DataFrame:
    """(line_id, tariff_id, quantity, combined_code, *carry) of every tariff line."""
    coded = attach_codes(tariff_line.select("id", "tariff_id", "component_id", "location_id",
                                            "damage_type_id", "repair_type_id", "length",
                                            "width", "quantity", *carry), repair_code)
    return coded.select(F.col("id").alias("line_id"), "tariff_id", "quantity",
                        tariff_line_code().alias("combined_code"), *carry)


def first_line_per_key(tariff_line: DataFrame, repair_code: DataFrame,
                       carry: tuple = ()) -> DataFrame:
    """The lowest tariff line id of each (tariff, quantity, combined code), with its values.

    The values travel through the aggregation as a struct ordered by id, so the
    tariff lines are shuffled once, by their key, and the key-partitioned result
    feeds the join with the damage lines without another exchange.
    """
    keys = tariff_line_keys(tariff_line, repair_code, carry)
    k = ("tariff_id", "quantity", "combined_code")
    if not carry:
        return keys.groupBy(*k).agg(F.min("line_id").alias("tariff_line_id"))
    first = keys.groupBy(*k).agg(F.min(F.struct("line_id", *carry)).alias("f"))
    return first.select(*k, F.col("f.line_id").alias("tariff_line_id"),
                        *[F.col(f"f.{c}").alias(c) for c in carry])


def damage_keys(repair_order: DataFrame, damage: DataFrame, repair_code: DataFrame) -> DataFrame:
    """Damage lines of orders with a tariff, with their match key.

    ``quantity`` is the damage quantity; ``match_quantity`` is it as a tariff decimal.
    """
    orders = repair_order.where(F.col("tariff_id").isNotNull()).select(
        F.col("id").alias("order_id"), "tariff_id")
    dmg = damage.select(F.col("id").alias("damage_id"), "order_id", "component_id", "location_id",
                        "damage_type_id", "repair_type_id", "length", "width", "quantity")
    coded = attach_codes(dmg.join(orders, "order_id"), repair_code)
    return coded.select("damage_id", "order_id", "tariff_id", "quantity",
                        F.col("quantity").cast(QTY).alias("match_quantity"),
                        damage_match_code().alias("combined_code"))


def _match(keys: DataFrame, firsts: DataFrame, carry: tuple = ()) -> DataFrame:
    return keys.join(
        firsts,
        (keys.tariff_id == firsts.tariff_id) & (keys.match_quantity == firsts.quantity)
        & (keys.combined_code == firsts.combined_code),
        "left",
    ).select(keys["*"], firsts["tariff_line_id"], *[firsts[c] for c in carry])


def matched_damage(repair_order: DataFrame, damage: DataFrame, tariff_line: DataFrame,
                   repair_code: DataFrame, carry: tuple = PRICE_COLUMNS) -> DataFrame:
    """Every damage line of an order with a tariff, its matched line id (null if none) and values."""
    return _match(damage_keys(repair_order, damage, repair_code),
                  first_line_per_key(tariff_line, repair_code, carry), carry)


def damage_tariff_match(repair_order: DataFrame, damage: DataFrame, tariff_line: DataFrame,
                        repair_code: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    """Fresh estimate lines: each priced damage line with its tariff line's values."""
    m = matched if matched is not None else matched_damage(repair_order, damage, tariff_line,
                                                           repair_code)
    return (m.where(F.col("tariff_line_id").isNotNull())
            .select("damage_id", "order_id", "tariff_line_id", F.col("quantity").cast("int"),
                    "repair_code", "sts", "material_price", "tax_ids"))


def unpriced_damage(repair_order: DataFrame, damage: DataFrame, tariff_line: DataFrame,
                    repair_code: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    """Damage lines of orders with a tariff that find no tariff line."""
    m = matched if matched is not None else matched_damage(repair_order, damage, tariff_line,
                                                           repair_code, carry=())
    return (m.where(F.col("tariff_line_id").isNull())
            .select("damage_id", "order_id", "combined_code", F.col("quantity").cast("int")))


def line_amounts(labour: "F.Column", material: "F.Column", tax_ids: "F.Column") -> dict:
    """labour, subtotal (no quantity), tax and total of one estimate line."""
    labour_m = money(labour)
    subtotal = money(labour_m + material)
    tax = tax_amount(subtotal, tax_ids)
    return {"labour_price": labour_m, "subtotal": subtotal, "tax": tax,
            "total": money(subtotal + tax)}


def estimate_line_amounts(estimate: DataFrame, tariff_line: DataFrame,
                          tariff: DataFrame) -> DataFrame:
    """Labour, subtotal, tax and total of each stored estimate line at its tariff's STS value."""
    rates = (tariff_line.select(F.col("id").alias("tariff_line_id"), "tariff_id")
             .join(tariff.select(F.col("id").alias("tariff_id"), "sts_value"), "tariff_id")
             .select("tariff_line_id", "sts_value"))
    e = estimate.select(F.col("id").alias("estimate_id"), "tariff_line_id", "sts",
                        "material_price", "tax_ids")
    priced = e.join(rates, "tariff_line_id", "left")
    a = line_amounts(F.col("sts") * F.col("sts_value"), F.col("material_price"), F.col("tax_ids"))
    ok = F.col("sts_value").isNotNull()
    return priced.select(
        "estimate_id",
        *[F.when(ok, a[k]).cast(MONEY).alias(k) for k in ("labour_price", "subtotal", "tax", "total")])


def stored_line_amounts(estimate: DataFrame) -> DataFrame:
    """Stored estimate lines with their subtotal (no quantity), tax and total."""
    subtotal = money(F.col("labour_price") + F.col("material_price"))
    tax = tax_amount(subtotal, F.col("tax_ids"))
    return estimate.select("*", subtotal.alias("subtotal"), tax.alias("tax"),
                           money(subtotal + tax).alias("total"))


def _sum_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.sum("subtotal").alias("untaxed"), F.sum("tax").alias("tax"),
        F.sum("total").alias("total"), F.sum("sts").alias("sts"))


def _with_zero_totals(orders: DataFrame, sums: DataFrame) -> DataFrame:
    out = orders.join(sums, "order_id", "left")
    return out.select(
        "order_id",
        zero_if_null(F.col("untaxed"), MONEY).cast(MONEY).alias("untaxed"),
        zero_if_null(F.col("tax"), MONEY).cast(MONEY).alias("tax"),
        zero_if_null(F.col("total"), MONEY).cast(MONEY).alias("total"),
        zero_if_null(F.col("sts"), QTY).cast(QTY).alias("sts"))


def order_estimate_totals(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Untaxed, tax, total and STS over each order's approved stored lines; zeros with none."""
    approved = stored_line_amounts(estimate.where(F.col("approved")))
    orders = repair_order.select(F.col("id").alias("order_id"))
    return _with_zero_totals(orders, _sum_lines(approved))


def _gate(orders: DataFrame, approved_lines: DataFrame) -> DataFrame:
    """First failing approval rule per order, given its state and approved lines."""
    stats = approved_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_approved"),
        F.bool_or(F.size(F.coalesce(F.col("tax_ids"), F.array())) == 0).alias("any_untaxed"),
        F.min(F.array_min("tax_ids")).alias("min_tax"),
        F.max(F.array_max("tax_ids")).alias("max_tax"))
    g = orders.join(stats, "order_id", "left")
    reason = (F.when(F.col("state") != "submitted", F.lit("not submitted"))
              .when(F.coalesce(F.col("any_untaxed"), F.lit(False))
                    | (F.col("min_tax") < F.col("max_tax")), F.lit("mixed or missing tax"))
              .when(F.coalesce(F.col("n_approved"), F.lit(0)) == 0, F.lit("no approved line")))
    return g.select("order_id", reason.isNull().alias("ok"), reason.alias("reason"))


def approval_gate(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Whether each order's estimate may be approved, with the first failing reason."""
    orders = repair_order.select(F.col("id").alias("order_id"), "state")
    return _gate(orders, estimate.where(F.col("approved")).select("order_id", "tax_ids"))


def order_estimation(repair_order: DataFrame, damage: DataFrame, tariff_line: DataFrame,
                     tariff: DataFrame, repair_code: DataFrame) -> dict:
    """Estimate every order with a tariff from its damage lines.

    Returns the fresh estimate lines, the unpriced damage lines and the per-order
    summary (counts, totals and the approval gate over the fresh lines).
    """
    matched = matched_damage(repair_order, damage, tariff_line, repair_code)
    fresh = damage_tariff_match(repair_order, damage, tariff_line, repair_code, matched)
    unpriced = unpriced_damage(repair_order, damage, tariff_line, repair_code, matched)
    rates = tariff.select(F.col("id").alias("tariff_id"), "sts_value")
    orders = repair_order.where(F.col("tariff_id").isNotNull()).select(
        F.col("id").alias("order_id"), "tariff_id", "state")
    priced = fresh.join(orders.select("order_id", "tariff_id"), "order_id").join(
        rates, "tariff_id", "left")
    a = line_amounts(F.col("sts") * F.col("sts_value"), F.col("material_price"), F.col("tax_ids"))
    lines = priced.select("damage_id", "order_id", "tariff_line_id", "quantity", "repair_code",
                          "sts", money(F.col("material_price")).alias("material_price"),
                          "tax_ids", F.lit(True).alias("approved"),
                          a["labour_price"].alias("labour_price"), a["subtotal"].alias("subtotal"),
                          a["tax"].alias("tax"), a["total"].alias("total"))
    counts = matched.groupBy("order_id").agg(
        F.count("tariff_line_id").cast("int").alias("priced_lines"),
        F.count_if(F.col("tariff_line_id").isNull()).cast("int").alias("unpriced_lines"))
    totals = _with_zero_totals(orders.select("order_id"), _sum_lines(lines))
    gate = _gate(orders.select("order_id", "state"), lines.select("order_id", "tax_ids"))
    summary = (orders.select("order_id").join(counts, "order_id", "left")
               .join(totals, "order_id").join(gate, "order_id")
               .select("order_id",
                       F.coalesce("priced_lines", F.lit(0)).cast("int").alias("priced_lines"),
                       F.coalesce("unpriced_lines", F.lit(0)).cast("int").alias("unpriced_lines"),
                       "untaxed", "tax", "total", "sts",
                       F.col("ok").alias("gate_ok"), F.col("reason").alias("gate_reason")))
    return {"lines": lines, "unpriced": unpriced, "summary": summary}


def estimate_refresh(estimate: DataFrame, damage: DataFrame, repair_order: DataFrame,
                     tariff_line: DataFrame, tariff: DataFrame, repair_code: DataFrame) -> DataFrame:
    """Re-match stored estimate lines against today's tariff, keeping approval."""
    # The matched line belongs to the order's tariff, so its STS value comes from there.
    fresh = matched_damage(repair_order, damage, tariff_line, repair_code).where(
        F.col("tariff_line_id").isNotNull())
    rates = tariff.select(F.col("id").alias("tariff_id"), "sts_value")
    fresh = fresh.join(rates, "tariff_id", "left").select(
        "damage_id",
        F.col("tariff_line_id").alias("n_line"), F.col("quantity").alias("n_qty"),
        F.col("repair_code").alias("n_code"), F.col("sts").alias("n_sts"),
        money(F.col("sts") * F.col("sts_value")).alias("n_labour"),
        money(F.col("material_price")).alias("n_material"), F.col("tax_ids").alias("n_taxes"),
        F.lit(True).alias("n_match"))
    est = estimate.join(damage.select(F.col("id").alias("damage_id")), "damage_id", "left_semi")
    j = est.join(fresh, "damage_id", "left")
    hit = F.coalesce(F.col("n_match"), F.lit(False))

    def pick(new, old):
        return F.when(hit, F.col(new)).otherwise(F.col(old))

    out = j.select(
        F.col("id").alias("estimate_id"), "damage_id",
        pick("n_line", "tariff_line_id").alias("tariff_line_id"),
        pick("n_qty", "quantity").cast("int").alias("quantity"),
        pick("n_code", "repair_code").alias("repair_code"),
        pick("n_sts", "sts").cast(QTY).alias("sts"),
        pick("n_labour", "labour_price").cast(MONEY).alias("labour_price"),
        pick("n_material", "material_price").cast(MONEY).alias("material_price"),
        pick("n_taxes", "tax_ids").alias("tax_ids"),
        "approved",
        F.col("tariff_line_id").alias("o_line"), F.col("quantity").alias("o_qty"),
        F.col("repair_code").alias("o_code"), F.col("sts").alias("o_sts"),
        F.col("labour_price").alias("o_labour"), F.col("material_price").alias("o_material"),
        F.col("tax_ids").alias("o_taxes"))
    same = (F.col("tariff_line_id").eqNullSafe(F.col("o_line"))
            & F.col("quantity").eqNullSafe(F.col("o_qty"))
            & F.col("repair_code").eqNullSafe(F.col("o_code"))
            & F.col("sts").eqNullSafe(F.col("o_sts"))
            & F.col("labour_price").eqNullSafe(F.col("o_labour"))
            & F.col("material_price").eqNullSafe(F.col("o_material"))
            & F.col("tax_ids").eqNullSafe(F.col("o_taxes")))
    return out.select("estimate_id", "damage_id", "tariff_line_id", "quantity", "repair_code",
                      "sts", "labour_price", "material_price", "tax_ids", "approved",
                      (~same).alias("changed"))


def order_default_tariff(repair_order: DataFrame, tariff: DataFrame,
                         company_currency: int = 1) -> DataFrame:
    """Each order's customer default tariff (lowest active id) and its currency."""
    firsts = (tariff.where(F.col("active") == F.lit(True))
              .groupBy("partner_id").agg(F.min("id").alias("tariff_id")))
    cur = tariff.select(F.col("id").alias("tariff_id"), F.col("currency_id").alias("t_cur"))
    return (repair_order.select(F.col("id").alias("order_id"), "partner_id")
            .join(firsts, "partner_id", "left").join(cur, "tariff_id", "left")
            .select("order_id", "tariff_id",
                    F.coalesce("t_cur", F.lit(company_currency).cast("bigint")).alias("currency_id")))


def line_numbering(damage: DataFrame) -> DataFrame:
    """Damage lines numbered 1..n per order by ascending id."""
    from quayside.operators.numbering import number_within_groups
    d = damage.select(F.col("id").alias("damage_id"), "order_id")
    return number_within_groups(d, ["order_id"], ["damage_id"], "seq_num")


def tariff_coverage(repair_order: DataFrame, damage: DataFrame, tariff_line: DataFrame,
                    repair_code: DataFrame) -> DataFrame:
    """Per tariff: damage lines of its orders, how many find a price and how many do not."""
    m = matched_damage(repair_order, damage, tariff_line, repair_code, carry=())
    return (m.groupBy("tariff_id")
            .agg(F.count(F.lit(1)).alias("damage_lines"),
                 F.count("tariff_line_id").alias("priced_lines"))
            .select("tariff_id", "damage_lines", "priced_lines",
                    (F.col("damage_lines") - F.col("priced_lines")).alias("unpriced_lines"),
                    (F.col("priced_lines") / F.col("damage_lines")).cast("double")
                    .alias("priced_share")))


def estimate_price_drift(estimate: DataFrame, damage: DataFrame, repair_order: DataFrame,
                         tariff_line: DataFrame, tariff: DataFrame, repair_code: DataFrame) -> DataFrame:
    """Per tariff: stored estimate lines whose price today's tariff would change, and by how much.

    Quotes drift when a tariff is repriced or its lines are edited after the
    estimate was made; this shows where re-estimating before invoicing matters.
    """
    refreshed = estimate_refresh(estimate, damage, repair_order, tariff_line, tariff, repair_code)
    stored = estimate.select(F.col("id").alias("estimate_id"), "order_id",
                             (F.col("labour_price") + F.col("material_price")).alias("stored_value"))
    orders = repair_order.select(F.col("id").alias("order_id"), "tariff_id")
    j = (refreshed.select("estimate_id", "changed",
                          (F.col("labour_price") + F.col("material_price")).alias("current_value"))
         .join(stored, "estimate_id").join(orders, "order_id"))
    agg = j.groupBy("tariff_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("changed").alias("changed_lines"),
        F.sum("stored_value").cast("decimal(28,2)").alias("stored_value"),
        F.sum("current_value").cast("decimal(28,2)").alias("current_value"))
    return agg.select("tariff_id", "lines", "changed_lines", "stored_value", "current_value",
                      (F.col("current_value") - F.col("stored_value")).cast("decimal(28,2)").alias("drift"))
