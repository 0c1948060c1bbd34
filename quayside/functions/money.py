"""Money, tax and rounding expressions.

Money columns are decimals; rounding to cents is half-up (Spark's ``round`` on
decimals), while Python-style display rounding is half-even (``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Percentage of each tax id. Unknown tax ids carry 0 %.
TAX_PERCENT = {1: 10, 2: 5, 3: 8}

MONEY = "decimal(18,2)"
QTY = "decimal(18,4)"
WIDE_MONEY = "decimal(28,2)"
WIDE_QTY = "decimal(28,4)"


def money(c: Column) -> Column:
    """Round half-up to cents and type as money."""
    return F.round(c, 2).cast(MONEY)


def tax_percent(tax_id: Column) -> Column:
    expr = F.lit(0)
    for tid, pct in TAX_PERCENT.items():
        expr = F.when(tax_id == tid, F.lit(pct)).otherwise(expr)
    return expr


def tax_amount(base: Column, tax_ids: Column) -> Column:
    """Sum over the distinct tax ids of ``base x percent / 100``, each rounded half-up to cents."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(
        F.array_distinct(F.coalesce(tax_ids, F.array().cast("array<bigint>"))),
        zero,
        lambda acc, t: (acc + F.round(base * tax_percent(t) / F.lit(100), 2)).cast(MONEY),
    )


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))
