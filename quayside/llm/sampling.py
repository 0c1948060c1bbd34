"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAIN = 1_000_000


def training_sample(rows: DataFrame, most: int, by: str, per: str | None = None) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of ``by``; the same ones every time.

    With ``per``, a column of few values such as a language, about ``most`` rows of each value.
    """
    chance = F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(_GRAIN))
    if per is None:
        share = most / max(rows.count(), 1)
        return rows if share >= 1 else rows.where(chance < int(share * _GRAIN))
    sizes = rows.groupBy(per).agg((F.lit(most * _GRAIN) / F.count(F.lit(1))).alias("_share"))
    return rows.join(F.broadcast(sizes), per).where(chance < F.col("_share")).drop("_share")
