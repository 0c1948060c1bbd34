"""Spreading records over shards through fixed virtual slots.

A record's slot depends on its key alone, so it never changes. Only the small
slot-to-shard map does: it is built from the bytes in each slot, stored by version, and
edited when shards are added or drift apart, moving as few slots as that needs. The map
has one row per slot however many records there are, so joins to it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``slot, bytes, rows`` for all slots, empty ones too; ``records`` has ``slot`` and ``size``."""
    used = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return (records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
            .join(used, "slot", "left").na.fill(0, ["bytes", "rows"]))


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None,
                 tolerance: float = 0.01) -> DataFrame:
    """``slot, shard`` with near-equal bytes per shard.

    Without ``current`` every slot is placed. With it, a slot stays on its shard while that
    shard is within ``tolerance`` above the mean; only the excess, and slots of shards that
    no longer exist, move. Slots to place go, largest first, to the lightest shard.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("slot", "shard"), "slot", "left")
    most = F.sum("bytes").over(Window.partitionBy()) * (1 + tolerance) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumns({"_filled": filled, "_most": most}).withColumn(
        "stays", F.coalesce((F.col("shard") < shards) & (F.col("_filled") <= F.col("_most")), F.lit(False)))
    # One row holds the whole map: its size is the number of slots, not of records.
    every = placed.agg(F.sort_array(F.collect_list(F.struct("bytes", "slot", "shard", "stays")), False).alias("all"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("all", lambda x: x["stays"] & (x["shard"] == s)), F.lit(0).cast("long"),
        lambda total, x: total + x["bytes"]))

    def place(state: Column, x: Column) -> Column:
        to = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        grown = F.transform(state["loads"], lambda load, i: F.when(i == to, load + x["bytes"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.concat(state["owners"], F.array(to)).alias("owners"))

    moving = every.select("all", F.filter("all", lambda x: ~x["stays"]).alias("moving"), loads.alias("loads"))
    folded = moving.select("all", "moving", F.aggregate(
        "moving", F.struct("loads", F.array().cast("array<int>").alias("owners")), place)["owners"].alias("owners"))
    new = folded.select(F.explode(F.arrays_zip("moving", "owners")).alias("x")).select("x.moving.slot", "x.owners")
    kept = folded.select(F.explode(F.filter("all", lambda x: x["stays"])).alias("x")).select("x.slot", "x.shard")
    return kept.unionByName(new.withColumnRenamed("owners", "shard"))


def store_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Keep a map as one version; a version that exists is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``slot, shard`` of one stored version."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder.rstrip('/')}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` with their ``shard`` and ``position``, gapless from 0 within each shard.

    ``records`` has ``slot`` and ``size``; ``order`` should order the rows of a slot totally.
    Rows are numbered within their slot and moved up by the rows in the shard's earlier
    slots, so no task ever holds a whole shard.
    """
    rows = records.groupBy("slot").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(F.broadcast(rows), "slot", "left")
              .select("slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order)).cast("long") - 1
    return (records.withColumn("_within", within).join(F.broadcast(starts), "slot")
            .withColumn("position", F.col("_start") + F.col("_within")).drop("_start", "_within"))
