"""Build small tables by hand with the schemas of the depot tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_SCHEMAS: dict = {}


def schema(spark: SparkSession, name: str):
    if name not in _SCHEMAS:
        base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
        _SCHEMAS[name] = spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema
    return _SCHEMAS[name]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``rows`` (dicts; missing columns are null) with table ``name``'s schema."""
    s = schema(spark, name)
    data = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(data, s)
