"""Combined match codes of tariff lines and damage lines.

A repair is identified by ``C|L|D|R|A x B``: the component, location, damage
and repair-type codes and the two dimensions. Tariff lines write dimensions as
integers truncated toward zero; damage lines keep them exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_COLUMNS = ("component_id", "location_id", "damage_type_id", "repair_type_id")


def code_table(repair_code: DataFrame) -> DataFrame:
    """(code_id, code) for every catalogue entry: a small, fixed dimension."""
    return repair_code.select(F.col("id").alias("code_id"), F.col("code"))


def attach_codes(df: DataFrame, repair_code: DataFrame, prefix: str = "c_") -> DataFrame:
    """Add ``c_component`` ... ``c_repair_type`` code texts for the four code ids.

    The catalogue is small, so Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    codes = code_table(repair_code)
    names = ("component", "location", "damage", "repair_type")
    out = df
    for col_name, short in zip(CODE_COLUMNS, names):
        c = codes.select(F.col("code_id").alias(f"_{short}_id"), F.col("code").alias(f"{prefix}{short}"))
        out = out.join(c, out[col_name] == c[f"_{short}_id"], "left").drop(f"_{short}_id")
    return out


def integer_text(c: Column) -> Column:
    """A decimal truncated toward zero and written as a plain integer (10.9 -> '10')."""
    return c.cast("bigint").cast("string")


def combined_code(comp: Column, loc: Column, dam: Column, rep: Column,
                  a: Column, b: Column) -> Column:
    """``C|L|D|R|A x B``; null when any part is null."""
    return F.concat(comp, F.lit("|"), loc, F.lit("|"), dam, F.lit("|"), rep, F.lit("|"),
                    a, F.lit(" x "), b)


def tariff_line_code(prefix: str = "c_") -> Column:
    """Combined code of a tariff line; a missing code contributes an empty text."""
    e = F.lit("")
    return combined_code(F.coalesce(F.col(f"{prefix}component"), e),
                         F.coalesce(F.col(f"{prefix}location"), e),
                         F.coalesce(F.col(f"{prefix}damage"), e),
                         F.coalesce(F.col(f"{prefix}repair_type"), e),
                         integer_text(F.col("length")), integer_text(F.col("width")))


def typed_dimension(c: Column) -> Column:
    """A hand-typed dimension as used in the match key: null or empty reads ``0``."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("0"))


def damage_match_code(prefix: str = "c_") -> Column:
    """Combined code of a damage line for matching; null when a code id is null."""
    return combined_code(F.col(f"{prefix}component"), F.col(f"{prefix}location"),
                         F.col(f"{prefix}damage"), F.col(f"{prefix}repair_type"),
                         typed_dimension(F.col("length")), typed_dimension(F.col("width")))


def damage_print_code(prefix: str = "c_") -> Column:
    """Combined code as printed: empty text for null codes and dimensions."""
    e = F.lit("")
    return combined_code(F.coalesce(F.col(f"{prefix}component"), e),
                         F.coalesce(F.col(f"{prefix}location"), e),
                         F.coalesce(F.col(f"{prefix}damage"), e),
                         F.coalesce(F.col(f"{prefix}repair_type"), e),
                         F.coalesce(F.col("length"), e), F.coalesce(F.col("width"), e))
