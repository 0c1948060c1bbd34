"""Published job outputs appear together and a rerun adds nothing.

Rows built here are made up for the test."""

import tempfile

from pyspark.sql import functions as F

from quayside.plans import work
from quayside.plans.publish import read_published


def _twice(spark, fn, base, table):
    out = tempfile.mkdtemp(prefix="publish-")
    first = fn(spark, base, out).count()
    fn(spark, base, out)
    return out, first, read_published(spark, out, table)


def test_stopped_run_stays_invisible_and_rerun_commits_once(spark):
    from quayside.plans.publish import publish, run_key
    out = tempfile.mkdtemp(prefix="publish-stop-")
    key = run_key("t", 1)
    rows = spark.range(5).withColumnRenamed("id", "v")
    # a run that stopped after writing its table but before committing
    rows.write.parquet(f"{out}/t/run={key}")
    assert read_published(spark, out, "t") is None
    assert publish(spark, out, key, {"t": rows}) is True
    assert publish(spark, out, key, {"t": rows}) is False
    assert read_published(spark, out, "t").count() == 5


def test_items_are_finished_once(spark, medium):
    out = tempfile.mkdtemp(prefix="finish-")
    first = work.publish_finished_items(spark, medium, out, "2025-01-01 08:00:00").count()
    assert first > 0 and work.publish_finished_items(spark, medium, out, "2025-01-02 08:00:00").count() == 0
    done = read_published(spark, out, "finished_work_order")
    assert done.count() == work.finish_all_items(spark, medium).agg(F.sum("finished")).first()[0]
