"""Typed access to the depot tables stored as Parquet, one folder per data set.

Catalyst prunes the columns each job uses and pushes its filters into the scan,
so readers return the whole table lazily and jobs select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Depot tables and the key column of each.
TABLES = {
    "repair_code": "id",
    "partner": "id",
    "product": "id",
    "tariff": "id",
    "tariff_line": "id",
    "tariff_sheet": "sheet_id",
    "repair_order": "id",
    "damage": "id",
    "estimate": "id",
    "work_order": "id",
    "stock_move": "id",
    "call_log": "id",
    "operation_type": "id",
    "purchase_order": "id",
    "purchase_line": "id",
    "office_record": "id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one depot table from ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per id, for feeds that can deliver the same row twice.

    Copies share every column, so any survivor is right. The aggregation is
    partial per partition first, so a key repeated many times costs one row
    per partition in the shuffle.
    """
    return df.dropDuplicates([key])


def copies_once(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries after projecting the columns a job needs.

    Repeated deliveries are identical copies, so a distinct over the projected
    columns (which include the id) keeps exactly one of each. It runs as a hash
    aggregation with no buffers, combined per partition before the shuffle.
    """
    return df.distinct()
