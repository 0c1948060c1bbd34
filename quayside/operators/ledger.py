"""Invoices and repairs in company currency: exchange rates, ledger lines and margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.money import WIDE_MONEY, money
from quayside.operators.work import parts_spend, repair_time

#: The currency in which depots keep their books.
COMPANY_CURRENCY = 1


def records(office_record: DataFrame, kind: str) -> DataFrame:
    """The office records of one kind, with their own columns."""
    return office_record.where(F.col(kind).isNotNull()).select("id", f"{kind}.*")


def rate_lists(rate: DataFrame) -> DataFrame:
    """``currency_id, rates``: every currency's rates, oldest first.

    ``rate`` has ``id, currency_id, valid_from, rate``. Of two rates from one day the higher id
    counts. A currency's list grows with the days on which it was quoted, not with the invoices.
    """
    return rate.groupBy("currency_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "id", "rate"))).alias("rates"))


def rate_at(when: Column) -> Column:
    """The last of ``rates`` that is valid at ``when``, or of all if that is null; null if there is none."""
    return F.try_element_at(F.filter("rates", lambda r: when.isNull() | (r["valid_from"] <= when)), F.lit(-1))["rate"]


def invoice_rates(invoice: DataFrame, rate: DataFrame) -> DataFrame:
    """``invoice`` with the ``rate`` it is booked at: its own if one was entered by hand, else that of its date."""
    own = F.when(F.col("currency_rate") != 0, F.col("currency_rate"))
    found = F.when(F.col("currency_id") == COMPANY_CURRENCY, F.lit(1)).otherwise(
        F.coalesce(own, rate_at(F.col("date_invoice")), F.lit(1)))
    return (invoice.join(rate_lists(rate), "currency_id", "left")
            .withColumn("rate", found.cast("decimal(18,6)")).drop("rates"))


def booked_lines(journal_line: DataFrame, rated: DataFrame) -> DataFrame:
    """Ledger lines of invoices, those in foreign currency converted at their invoice's rate."""
    lines = journal_line.join(rated.select(F.col("id").alias("invoice_id"), "rate"), "invoice_id")
    foreign = F.col("currency_id").isNotNull() & F.coalesce(F.col("amount_currency") != 0, F.lit(False))
    value = money(F.abs("amount_currency") / F.col("rate"))
    credit, debit = F.coalesce("credit", F.lit(0)), F.coalesce("debit", F.lit(0))
    return lines.select(
        "id", "invoice_id", "account_id", "currency_id", "amount_currency", foreign.alias("revalued"),
        money(F.when(foreign & (credit == 0) & (debit != 0), value).otherwise(debit)).alias("debit"),
        money(F.when(foreign & (credit != 0), value).otherwise(credit)).alias("credit"))


def invoice_booking(rated: DataFrame, lines: DataFrame) -> DataFrame:
    """What each invoice's lines come to in company currency, and whether they still balance."""
    sums = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"), F.count_if("revalued").cast("int").alias("revalued"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in ("debit", "credit")])
    return (rated.select(F.col("id").alias("invoice_id"), "rate").join(sums, "invoice_id", "left")
            .na.fill(0, ["lines", "revalued"])
            .withColumns({c: F.coalesce(c, F.lit(0).cast(WIDE_MONEY)) for c in ("debit", "credit")})
            .withColumn("difference", (F.col("debit") - F.col("credit")).cast(WIDE_MONEY)))


def repair_margin(repair_order: DataFrame, estimate: DataFrame, tariff: DataFrame, rate: DataFrame,
                  work_order: DataFrame, product: DataFrame) -> DataFrame:
    """Per customer and month: what finished repairs were billed at, what their parts cost and how long they took.

    Each source is summed per order before it meets the others, so an order counts once.
    """
    currencies = tariff.select(F.col("id").alias("tariff_id"), F.col("currency_id").alias("tariff_currency"))
    orders = (repair_order.where(F.col("state").isin("2binvoiced", "draft_invoice", "invoiced", "done"))
              .join(currencies, "tariff_id", "left")
              .select(F.col("id").alias("order_id"), "partner_id", "completion_date", F.when(
                  F.col("tariff_id").isNull(), F.col("currency_id")).otherwise(F.col("tariff_currency")).alias("currency_id"))
              .join(rate_lists(rate), "currency_id", "left"))
    rate_ = F.when(F.col("currency_id") == COMPANY_CURRENCY, F.lit(1)).otherwise(
        F.coalesce(rate_at(F.col("completion_date")), F.lit(1))).cast("decimal(18,6)")
    billed = estimate.where("approved").groupBy("order_id").agg(
        F.sum(F.col("quantity") * (F.col("labour_price") + F.col("material_price"))).cast(WIDE_MONEY).alias("billed"))
    parts = parts_spend(work_order, product, repair_order).where("product_id is null").select("order_id", "cost")
    hours = work_order.groupBy("order_id").agg(F.sum(repair_time().cast("double")).alias("hours"))
    each = (orders.withColumn("rate", rate_).drop("rates").join(billed, "order_id", "left")
            .join(parts, "order_id", "left").join(hours, "order_id", "left"))
    none = F.lit(0).cast(WIDE_MONEY)
    return (each.groupBy("partner_id", F.trunc("completion_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("orders"),
        F.coalesce(F.sum(F.round(F.col("billed") / F.col("rate"), 2)), none).cast(WIDE_MONEY).alias("revenue"),
        F.coalesce(F.sum("cost"), none).cast(WIDE_MONEY).alias("parts_cost"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
        .select("partner_id", "month", "orders", "revenue", "parts_cost",
                (F.col("revenue") - F.col("parts_cost")).cast(WIDE_MONEY).alias("margin"), "hours"))
