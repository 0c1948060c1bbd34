"""Work-order states tracked from the call stream, with each order's calls in Spark's state store.

A call can arrive late, so an order's calls are kept and replayed together. The state store
gives a batch the calls of just those orders that it touches. Once an order gets a call that
may close it, its calls move from the state to an archive in buckets, which is only read
where such an order gets yet another call.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quayside.operators import lifecycle as lc
from quayside.sources.call_log import read_call_stream
from quayside.streaming.calls import malformed_reason
from quayside.streaming.runner import batch_folder, read_stored, run_available, write_batch

#: Order calls after which an order is usually over.
CLOSING = ("action_close", "action_cancel")
_CALL = "at long, model string, res_id long, method string"
_HISTORY = f"order_id long, id long, {_CALL}, archived boolean"
_BUCKETS = 64
_ROWS = 10_000
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderCalls(StatefulProcessor):
    """Gives all calls held of each order that a batch touches; an archived order's new calls only."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._calls = handle.getMapState("calls", "id long", _CALL)
        self._archived = handle.getValueState("archived", "archived boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        if self._archived.exists():
            for new in rows:
                yield new.assign(archived=True)
            return
        closing = False
        for new in rows:
            closing |= bool(((new["model"] == "repair.order") & new["method"].isin(CLOSING)).any())
            for call in zip(*(new[c].tolist() for c in ("id", "at", "model", "res_id", "method"))):
                self._calls.updateValue(call[:1], call[1:])
        held = []
        for (call_id,), call in self._calls.iterator():
            held.append((key[0], call_id, *call, closing))
            if len(held) == _ROWS:
                yield self._frame(held)
                held = []
        yield self._frame(held)
        if closing:
            self._calls.clear()
            self._archived.update((True,))

    @staticmethod
    def _frame(held: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(held, columns=["order_id", "id", "at", "model", "res_id", "method", "archived"])

    def close(self) -> None:
        pass


def order_histories(calls: DataFrame, work_order: DataFrame) -> DataFrame:
    """The calls of every order that a batch of the stream ``calls`` touches, its work orders' included.

    Repeated deliveries count once. Calls of work orders that no order has are kept under
    the negated work-order id.
    """
    parents = work_order.select(F.col("id").alias("res_id"), F.lit("repair.work.order").alias("model"), "order_id")
    buttons = calls.where(malformed_reason().isNull() & F.col("model").isin("repair.order", "repair.work.order")
                          & F.col("method").startswith("action_"))
    own = F.when(F.col("model") == "repair.order", F.col("res_id")).otherwise(-F.col("res_id"))
    keyed = buttons.join(parents, ["model", "res_id"], "left").select(
        F.coalesce("order_id", own).alias("order_id"), "id", F.unix_micros("ts").alias("at"), "model", "res_id", "method")
    return keyed.groupBy("order_id").transformWithStateInPandas(OrderCalls(), _HISTORY, "Update", "None")


def _replay_batch(spark: SparkSession, sink: str, work_order: DataFrame) -> callable:
    """foreachBatch step: complete archived orders from the archive, then replay the touched orders."""
    touched_dir, archive_dir = os.path.join(sink, "touched"), os.path.join(sink, "archive")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that the state is read and updated once.
        write_batch(batch.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(_BUCKETS)).cast("int")),
                    touched_dir, batch_id)
        touched = spark.read.parquet(batch_folder(touched_dir, batch_id))
        closed = touched.where("archived")
        buckets = [r["bucket"] for r in closed.select("bucket").distinct().collect()]
        earlier = read_stored(spark, archive_dir, batch_id) if buckets else None
        calls = touched
        if earlier is not None:
            again = earlier.where(F.col("bucket").isin(buckets)).join(
                closed.select("order_id").distinct(), "order_id", "left_semi")
            calls = touched.unionByName(again.select(touched.columns))
        write_batch(closed, archive_dir, batch_id, ["bucket"])
        calls = calls.dropDuplicates(["id"]).withColumn("ts", F.timestamp_micros("at"))
        theirs = work_order.join(touched.select("order_id").distinct(), "order_id", "left_semi")
        write_batch(lc.work_order_status_tracking(calls, theirs), os.path.join(sink, "states"), batch_id)

    return process


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB, which keyed state needs, while a stream runs."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def work_order_status_stream(spark: SparkSession, source_dir: str, sink: str, work_order: DataFrame,
                             pattern: str = "call_log*.parquet") -> DataFrame:
    """Track work orders from the call stream; returns the latest state of each, as the batch job gives it."""
    histories = order_histories(read_call_stream(spark, source_dir, pattern), work_order)
    with _keyed_state(spark):
        run_available(histories, _replay_batch(spark, sink, work_order), os.path.join(sink, "_checkpoint"), "update")
    states = spark.read.parquet(os.path.join(sink, "states"))
    latest = F.max_by(F.struct(*(c for c in states.columns if c not in ("work_order_id", "batch_id"))), "batch_id")
    return states.groupBy("work_order_id").agg(latest.alias("state")).select("work_order_id", "state.*")
