"""Reports and KPIs over orders, estimates and work orders.

Multi-dimension counts are computed in one pass: each row emits one (dimension,
value) pair per dimension and a single aggregation counts them, instead of one
scan per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import attach_codes, damage_print_code
from quayside.functions.money import MONEY, QTY, WIDE_MONEY, WIDE_QTY, money, tax_amount
from quayside.operators.numbering import number_within_groups
from quayside.operators.work import MECHANICS, repair_time

FACT_STATES = ("approved", "planned", "in_progress", "to_review", "draft_invoice", "invoiced", "done")
BILLED_STATES = ("2binvoiced", "draft_invoice", "invoiced", "done")


def container_key(label: Column) -> Column:
    """Container number upper-cased without spaces; null when nothing is left."""
    k = F.upper(F.regexp_replace(label, " ", ""))
    return F.when(k != "", k)


def repair_summary(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Approved lines of orders awaiting review, numbered per (customer, currency), with totals."""
    orders = repair_order.where(F.col("state") == "to_review").select(
        F.col("id").alias("order_id"), "partner_id", "currency_id")
    e = estimate.where(F.col("approved")).join(orders, "order_id")
    q = F.col("quantity")
    subtotal = money(F.col("labour_price") + F.col("material_price"))
    tax = tax_amount(subtotal, F.col("tax_ids"))
    lines = e.select("partner_id", "currency_id", "order_id", F.col("id").alias("estimate_id"),
                     money(F.col("labour_price") * q).alias("labour"),
                     money(F.col("material_price") * q).alias("material"),
                     subtotal.alias("subtotal"), tax.alias("tax"),
                     money(subtotal + tax).alias("total"))
    amounts = ("labour", "material", "subtotal", "tax", "total")
    numbered = number_within_groups(lines, ["partner_id", "currency_id"], ["order_id", "estimate_id"],
                                    "line_no").select(
        "partner_id", "currency_id", "line_no", "estimate_id", F.lit(False).alias("is_total"), *amounts)
    totals = lines.groupBy("partner_id", "currency_id").agg(
        *[F.sum(a).cast(MONEY).alias(a) for a in amounts]).select(
        "partner_id", "currency_id", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("bigint").alias("estimate_id"), F.lit(True).alias("is_total"), *amounts)
    return numbered.unionByName(totals)


def damage_listing(repair_order: DataFrame, damage: DataFrame, repair_code: DataFrame) -> DataFrame:
    """Every damage line with its order's container and its printed combined code."""
    orders = repair_order.select(F.col("id").alias("order_id"), "container_label")
    d = damage.select(F.col("id").alias("damage_id"), "order_id", "component_id", "location_id",
                      "damage_type_id", "repair_type_id", "length", "width", "quantity")
    coded = attach_codes(d.join(orders, "order_id"), repair_code)
    return coded.select("order_id", "damage_id", "container_label",
                        damage_print_code().alias("combined_code"), "quantity")


def _lead_days(start: str, end: str) -> Column:
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    minutes = F.timestamp_diff("MINUTE", F.col(start), F.col(end))
    return F.when(both, minutes.cast("double") / F.lit(1440.0)).otherwise(F.lit(0.0))


def repair_fact(repair_order: DataFrame, work_order: DataFrame) -> DataFrame:
    """Orders x work orders x materials with hours and three lead times, identical rows merged."""
    o = repair_order.where(F.col("state").isin(*FACT_STATES)).select(
        F.col("id").alias("order_id"), "container_label", "partner_id", "warehouse_id",
        "qc_staff_id", "state", "create_date", "approval_date", "repair_date", "completion_date")
    wo = work_order.select("order_id", "component_id", "location_id", "damage_type_id",
                           "repair_type_id", "sts", repair_time().alias("repair_hours"),
                           F.explode("materials").alias("m"))
    j = o.join(wo, "order_id")
    return j.select("order_id", "container_label", "partner_id", "warehouse_id", "qc_staff_id",
                    "state", "component_id", "location_id", "damage_type_id", "repair_type_id",
                    F.col("m.product_id").alias("product_id"),
                    F.col("m.quantity").alias("planned_qty"),
                    F.col("m.actual_quantity").alias("actual_qty"), "sts",
                    F.col("repair_hours").cast("double").alias("repair_hours"),
                    _lead_days("create_date", "approval_date").alias("approval_days"),
                    _lead_days("approval_date", "repair_date").alias("repair_days"),
                    _lead_days("repair_date", "completion_date").alias("completion_days")
                    ).distinct()


def repair_pivot(fact: DataFrame) -> DataFrame:
    """Fact rolled up by (depot, state), depot and grand total."""
    r = fact.rollup("warehouse_id", "state").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("approval_days").alias("avg_approval_days"),
        F.avg("repair_days").alias("avg_repair_days"),
        F.avg("completion_days").alias("avg_completion_days"),
        F.sum("planned_qty").cast(WIDE_QTY).alias("sum_planned_qty"),
        F.sum("actual_qty").cast(WIDE_QTY).alias("sum_actual_qty"),
        F.sum("sts").cast(WIDE_QTY).alias("sum_sts"),
        F.sum("repair_hours").cast("double").alias("sum_hours"))
    return r.select("level", "warehouse_id", "state", "rows", "avg_approval_days",
                    "avg_repair_days", "avg_completion_days", "sum_planned_qty", "sum_actual_qty",
                    "sum_sts", "sum_hours")


def _dimension_counts(df: DataFrame, dims: dict, count_name: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value"))
                      for name, expr in dims.items()])
    return (df.select(F.explode(pairs).alias("d"))
            .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias(count_name)))


def work_order_board(work_order: DataFrame, repair_order: DataFrame) -> DataFrame:
    """Work orders counted by container, first mechanic, state and QC status."""
    orders = repair_order.select(F.col("id").alias("order_id"), "container_label")
    j = work_order.select("order_id", "mechanic1_id", "state", "qc_status").join(
        orders, "order_id", "left")
    return _dimension_counts(j, {"container": F.col("container_label"),
                                 "mechanic": F.col("mechanic1_id"), "state": F.col("state"),
                                 "qc_status": F.col("qc_status")}, "work_orders")


def approved_value_per_order(estimate: DataFrame) -> DataFrame:
    return estimate.where(F.col("approved")).groupBy("order_id").agg(
        F.sum(F.col("labour_price") + F.col("material_price")).alias("approved_untaxed"))


def container_repair_history(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Per container: visits, first and last visit, depots and approved estimate value."""
    o = repair_order.select(F.col("id").alias("order_id"),
                            container_key(F.col("container_label")).alias("container"),
                            "create_date", "warehouse_id").where(F.col("container").isNotNull())
    j = o.join(approved_value_per_order(estimate), "order_id", "left")
    return j.groupBy("container").agg(
        F.count(F.lit(1)).alias("visits"), F.min("create_date").alias("first_visit"),
        F.max("create_date").alias("last_visit"),
        F.count_distinct("warehouse_id").alias("depots"),
        F.coalesce(F.sum("approved_untaxed"), F.lit(0)).cast(WIDE_MONEY).alias("approved_untaxed"))


def mechanic_productivity(work_order: DataFrame) -> DataFrame:
    """Per mechanic: finished work orders, planned STS, actual hours and their ratio."""
    done = work_order.where(F.col("state") == "done").select(
        "sts", repair_time().alias("h"),
        F.explode(F.array_distinct(F.filter(F.array(*[F.col(m) for m in MECHANICS]),
                                            lambda x: x.isNotNull()))).alias("mechanic_id"))
    agg = done.groupBy("mechanic_id").agg(
        F.count(F.lit(1)).alias("done_orders"),
        F.sum("sts").cast(WIDE_QTY).alias("planned_sts"),
        F.sum("h").cast("double").alias("actual_hours"))
    ratio = F.when(F.col("planned_sts") != 0,
                   F.col("actual_hours") / F.col("planned_sts").cast("double"))
    return agg.select("mechanic_id", "done_orders", "planned_sts", "actual_hours",
                      ratio.alias("ratio"))


def depot_daily_throughput(repair_order: DataFrame) -> DataFrame:
    """Per depot and day: orders created, approved and completed."""
    events = F.array(
        F.struct(F.lit(0).alias("k"), F.to_date("create_date").alias("day")),
        F.struct(F.lit(1).alias("k"), F.to_date("approval_date").alias("day")),
        F.struct(F.lit(2).alias("k"), F.to_date("completion_date").alias("day")))
    e = repair_order.select("warehouse_id", F.explode(events).alias("e")).where(
        F.col("e.day").isNotNull())
    return e.groupBy("warehouse_id", F.col("e.day").alias("day")).agg(
        F.count_if(F.col("e.k") == 0).alias("created"),
        F.count_if(F.col("e.k") == 1).alias("approved"),
        F.count_if(F.col("e.k") == 2).alias("completed"))


def partner_approval_rate(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Per customer: estimate lines and value, and the share the customer approved."""
    orders = repair_order.select(F.col("id").alias("order_id"), "partner_id")
    e = estimate.join(orders, "order_id")
    v = F.col("labour_price") + F.col("material_price")
    ok = F.coalesce(F.col("approved"), F.lit(False))
    agg = e.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("approved_lines"),
        F.sum(v).cast(WIDE_MONEY).alias("value"),
        F.coalesce(F.sum(F.when(ok, v)), F.lit(0)).cast(WIDE_MONEY).alias("approved_value"))
    return agg.select("partner_id", "lines", "approved_lines",
                      (F.col("approved_lines") / F.col("lines")).cast("double").alias("line_share"),
                      "value", "approved_value",
                      F.when(F.col("value") != 0, F.col("approved_value").cast("double")
                             / F.col("value").cast("double")).alias("value_share"))


def estimate_invoice_gap(repair_order: DataFrame, estimate: DataFrame) -> DataFrame:
    """Billed orders' approved estimate total against the quantity-scaled invoice amount."""
    orders = repair_order.where(F.col("state").isin(*BILLED_STATES)).select(
        F.col("id").alias("order_id"))
    v = F.col("labour_price") + F.col("material_price")
    sums = estimate.where(F.col("approved")).groupBy("order_id").agg(
        F.sum(v).alias("est"), F.sum(F.col("quantity") * v).alias("inv"))
    j = orders.join(sums, "order_id", "left")
    est = F.coalesce(F.col("est"), F.lit(0)).cast(WIDE_MONEY)
    inv = F.coalesce(F.col("inv"), F.lit(0)).cast(WIDE_MONEY)
    return j.select("order_id", est.alias("estimate_untaxed"), inv.alias("invoice_untaxed"),
                    (inv - est).cast(WIDE_MONEY).alias("gap"))


def repeat_damage_containers(repair_order: DataFrame, damage: DataFrame,
                             window_days: int = 90) -> DataFrame:
    """Consecutive visits of a container within ``window_days`` sharing a damage triple."""
    o = repair_order.select(F.col("id").alias("order_id"),
                            container_key(F.col("container_label")).alias("container"),
                            "create_date").where(F.col("container").isNotNull())
    # Visits are numbered per container, then each visit meets the next one by an
    # equi-join on (container, number), so a much-visited container is not one task.
    visits = number_within_groups(o, ["container"], ["create_date", "order_id"], "visit")
    first = visits.select("container", F.col("order_id").alias("first_order_id"),
                          F.col("create_date").alias("t0"), (F.col("visit") + 1).alias("visit"))
    nxt = visits.select("container", F.col("order_id").alias("next_order_id"),
                        F.col("create_date").alias("t1"), "visit")
    pairs = first.join(nxt, ["container", "visit"]).where(
        F.col("t1") < F.col("t0") + F.make_dt_interval(F.lit(window_days)))
    trip = ["component_id", "location_id", "damage_type_id"]
    d = damage.where(F.col("component_id").isNotNull() & F.col("location_id").isNotNull()
                     & F.col("damage_type_id").isNotNull()).select("order_id", *trip).distinct()
    a = pairs.join(d.withColumnRenamed("order_id", "first_order_id"), "first_order_id")
    b = a.join(d.withColumnRenamed("order_id", "next_order_id"), ["next_order_id", *trip])
    return b.select("container", "first_order_id", "next_order_id", *trip,
                    F.timestamp_diff("DAY", F.col("t0"), F.col("t1")).cast("int")
                    .alias("days_between"))


def lead_time_quantiles(repair_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per depot: approximate median and 90th percentile of hours from creation to approval."""
    o = repair_order.where(F.col("create_date").isNotNull() & F.col("approval_date").isNotNull())
    h = (F.timestamp_diff("MICROSECOND", F.col("create_date"), F.col("approval_date"))
         .cast("double") / F.lit(3_600_000_000.0))
    agg = o.select("warehouse_id", h.alias("h")).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("p"))
    return agg.select("warehouse_id", "orders", F.col("p")[0].alias("p50_hours"),
                      F.col("p")[1].alias("p90_hours"))


def distinct_containers_approx(repair_order: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per depot and month: approximate distinct containers (HyperLogLog++) and exact orders."""
    o = repair_order.select("warehouse_id",
                            container_key(F.col("container_label")).alias("container"),
                            F.trunc("create_date", "month").alias("month")).where(
        F.col("container").isNotNull())
    return o.groupBy("warehouse_id", "month").agg(
        F.approx_count_distinct("container", rsd).alias("containers"),
        F.count(F.lit(1)).alias("orders"))
