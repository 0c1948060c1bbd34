"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.session import shared_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result has no lineage: a lost executor costs a re-read of files, never a
    repeat of the work before, and several readers share one computation.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
