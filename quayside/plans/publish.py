"""All-or-nothing, rerunnable publishing of a job's output tables.

A run writes each of its tables to ``<out>/<table>/run=<key>`` and then writes a
commit record to ``<out>/_commits/run=<key>``. Readers see only committed runs,
so tables written by one run appear together or not at all. The key is derived
from the run's parameters, so rerunning after a stop rewrites the same
uncommitted folders, and rerunning after a commit adds nothing. Commits are numbered, so
that ``latest_published`` can tell which of several rows about one record is the newest.

Jobs that run again and again publish by record: ``next_run_key`` names each run anew,
``not_published`` leaves out records that earlier runs wrote, and ``with_new_ids`` numbers
the rest above every id in use.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.numbering import number_within_groups


def run_key(*parts: object) -> str:
    """A stable key for a run from its parameters."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def committed_runs(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema("table string, rows bigint, number int, run string").parquet(os.path.join(out_dir, "_commits"))
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, out_dir: str, key: str) -> bool:
    commits = committed_runs(spark, out_dir)
    return commits is not None and commits.where(F.col("run") == key).limit(1).count() > 0


def publish(spark: SparkSession, out_dir: str, key: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> bool:
    """Write ``tables`` for run ``key`` and commit them; False if the run was already committed.

    ``partition_by`` names the partition columns of tables written in partitions.
    """
    if is_committed(spark, out_dir, key):
        return False
    commits = committed_runs(spark, out_dir)
    number = 0 if commits is None else (commits.agg(F.max("number")).first()[0] or 0) + 1
    counts = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name, f"run={key}")
        writer = df.write.mode("overwrite")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        # With its schema given, a partitioned table without rows, and so without files, reads as empty.
        counts[name] = spark.read.schema(df.schema).parquet(path).count()
    record = spark.createDataFrame([(name, n, number) for name, n in counts.items()], "table string, rows bigint, number int")
    record.write.mode("overwrite").parquet(os.path.join(out_dir, "_commits", f"run={key}"))
    return True


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Rows of table ``name`` from committed runs only (with their ``run`` key).

    Jobs that write the same table may add columns of their own; they are null elsewhere.
    """
    commits = committed_runs(spark, out_dir)
    if commits is None:
        return None
    try:
        rows = spark.read.option("mergeSchema", True).parquet(os.path.join(out_dir, name))
    except AnalysisException:
        return None
    return rows.join(commits.select("run").distinct(), "run", "left_semi")


def latest_published(spark: SparkSession, out_dir: str, name: str, on: list[str], step: str | None = None) -> DataFrame | None:
    """The newest committed row of table ``name`` for each value of ``on``.

    ``step`` names a column that orders the rows of one run.
    """
    rows = read_published(spark, out_dir, name)
    if rows is None:
        return None
    numbers = committed_runs(spark, out_dir).select("run", "number").distinct()
    order = F.struct("number", *([step] if step in rows.columns else []))
    rest = [c for c in rows.columns if c not in (*on, "run")]
    return (rows.join(numbers, "run").groupBy(*on).agg(F.max_by(F.struct("run", *rest), order).alias("_newest"))
            .select(*on, "_newest.*"))


def next_run_key(spark: SparkSession, out_dir: str, job: str) -> str:
    """A new key after each commit; a run that stopped before its commit gets its key again."""
    commits = committed_runs(spark, out_dir)
    return run_key(job, 0 if commits is None else commits.select("run").distinct().count())


def not_published(rows: DataFrame, out_dir: str, name: str, on: list[str]) -> DataFrame:
    """``rows`` whose ``on`` columns no committed run has written to table ``name``."""
    done = read_published(rows.sparkSession, out_dir, name)
    return rows if done is None else rows.join(done.select(*on).distinct(), on, "left_anti")


def highest_id(ids: DataFrame, out_dir: str, name: str, column: str = "id") -> int:
    """Highest id in the one column of ``ids`` and in all committed runs of table ``name``."""
    done = read_published(ids.sparkSession, out_dir, name)
    every = ids if done is None else ids.union(done.select(column))
    return every.agg(F.max(every.columns[0])).first()[0] or 0


def with_new_ids(rows: DataFrame, order: list[str], highest: int, column: str = "id") -> DataFrame:
    """``rows`` with ids from ``highest`` + 1 on without gaps, in an order that must be total."""
    numbered = number_within_groups(rows.withColumn("_all", F.lit(0)), ["_all"], order, "_number")
    return numbered.select((F.col("_number") + F.lit(highest).cast("long")).alias(column), *rows.columns)
