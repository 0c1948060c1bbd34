"""Exact de-duplication by sorting documents on their content.

Sampled splitters range-partition the normalised texts, each partition is sorted with
Spark's external sort, and equal texts end up next to each other, where they are compared
in full. The sort key starts with a short piece of the text and its hash, so splitters
stay small and a common opening line does not fill one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

_PIECES = 64


def normalized_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their normalised forms are; of equal ones the smallest id stays.
    Null and empty texts are equal. If the smallest id itself is repeated, each of its rows
    counts in ``group_size`` and is marked kept. Null ids are larger than any other.

    A text that holds a noticeable share of all rows is sorted in up to 64 pieces, each
    giving one candidate; the candidates, at most 64 a text, are then compared again.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    text = docs.select(F.col(id_col).alias("id"), normalized_text(F.col(text_col)).alias("text"))
    text = text.withColumn("hash", F.xxhash64("text"))
    # Fewer than 4 x partitions texts can hold so many rows, so their list can be broadcast.
    many = max(docs.count() // (4 * parts), 16)
    hot = (text.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > many)
           .select("hash", F.lit(True).alias("hot")))
    piece = F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(_PIECES))).otherwise(F.lit(0))
    keyed = (text.join(F.broadcast(hot), "hash", "left")
             .select("id", "text", "hash", F.coalesce("hot", F.lit(False)).alias("hot"),
                     piece.alias("piece"), F.substring("text", 1, 16).alias("head")))
    equal = Window.partitionBy("head", "hash", "piece", "text")
    found = (keyed.repartitionByRange(parts, "head", "hash", "piece")
             .select("id", "hot", F.min("id").over(equal).alias("keep_id"),
                     F.count(F.lit(1)).over(equal).alias("group_size"),
                     F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("bytes")))
    rows = staged(found, "exact-duplicates")
    pieces = rows.where("hot").select("text_sha256", "bytes", "keep_id", "group_size", F.pmod(
        F.xxhash64("id"), F.lit(_PIECES)).alias("piece")).distinct()
    whole = (pieces.groupBy("text_sha256", "bytes")
             .agg(F.min("keep_id").alias("_keep"), F.sum("group_size").alias("_size")))
    keep = F.coalesce("_keep", "keep_id")
    return (rows.join(F.broadcast(whole), ["text_sha256", "bytes"], "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("_size", "group_size").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, also where rows or ids are repeated."""
    found = exact_duplicates(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha")).agg(
        F.bool_and("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    odd = staged(found.where("not _kept or _rows > 1"), "dropped-copies")
    keyed = docs.withColumn("_text", F.sha2(normalized_text(F.col(text_col)), 256))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_sha"))
    once = keyed.join(odd.where("_kept"), same, "left_semi").dropDuplicates([id_col, "_text"])
    return keyed.join(odd, same, "left_anti").unionByName(once).select(docs.columns)
