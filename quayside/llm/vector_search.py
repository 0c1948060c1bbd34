"""Nearest vectors by inner product, through a graph of neighbours built by NN-descent.

Every vector keeps a list of its nearest ones. First lists come from cutting the space at
random several times and comparing what falls into one cell, and from the longest vectors, which
are near to many by inner product. Then a vector's neighbours are introduced to each other, round
after round, since neighbours of neighbours tend to be near. A query starts from its own list and
greedily follows the most promising vectors.

Lists hold short codes of the vectors; what a search returns is measured on the originals. All
steps are joins and shuffles of rows of bounded size, so no task ever sees the whole graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

#: Vectors in a cell (and longest ones that all are compared with), times that the space is cut
#: into cells, and neighbours taken from one cell.
_CELL, _CUTS, _FROM_CELL = 4096, 8, 16
#: Planes that order the vectors of one cut.
_PLANES = 16
#: Neighbours that a list holds, those introduced to each other, and news that one meeting has for each.
_LISTED, _MET, _NEWS = 48, 20, 6
#: Vectors that a query keeps in sight, and those whose lists it opens at a time.
_IN_SIGHT, _OPENED = 64, 24


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Whole groups of rows that come ordered by ``key``, with each row's group and where groups begin."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield _numbered(table.slice(0, cut), keys[:cut])
        held = table.slice(cut)
    if held is not None and len(held):
        yield _numbered(held, held[key].to_numpy())


def _numbered(table: pa.Table, keys: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    new = np.append(True, keys[1:] != keys[:-1])
    return table.combine_chunks(), np.cumsum(new) - 1, np.flatnonzero(new)


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """One row of numbers per code."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _flat(table: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours listed in all rows: the group of each, its name and its score."""
    near, scores = table["near"].combine_chunks(), table["scores"].combine_chunks()
    sizes = near.value_lengths().to_numpy()
    return np.repeat(group, sizes), near.flatten().to_numpy(), scores.flatten().to_numpy()


def _best(group: np.ndarray, near: np.ndarray, scores: np.ndarray, groups: int, most: int
          ) -> tuple[pa.ListArray, pa.ListArray]:
    """Per group, its ``most`` distinct neighbours with the highest scores, best first."""
    order = np.lexsort((near, group))
    group, near, scores = group[order], near[order], scores[order]
    new = np.append(True, (group[1:] != group[:-1]) | (near[1:] != near[:-1]))[:len(group)]
    group, near, scores = group[new], near[new], scores[new]
    order = np.lexsort((-scores, group))
    group, near, scores = group[order], near[order], scores[order]
    kept = np.arange(len(group)) - np.searchsorted(group, np.arange(groups))[group] < most
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(group[kept], minlength=groups))), pa.int32())
    return (pa.ListArray.from_arrays(offsets, pa.array(near[kept], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(scores[kept], pa.float32())))


_LISTS = "near array<long>, scores array<float>"


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """One list per node from all of its rows ``node, code, near, scores``; one of them has the code."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group, begins in _groups(batches, "node"):
            near, scores = _best(*_flat(table, group), len(begins), most)
            # Rows with a code come first.
            yield pa.RecordBatch.from_arrays(
                [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
                 for x in (table["node"].take(pa.array(begins)), table["code"].take(pa.array(begins)), near, scores)],
                ["node", "code", "near", "scores"])

    ordered = lists.repartition("node").sortWithinPartitions("node", F.col("code").isNull())
    return ordered.mapInArrow(merge, f"node long, code binary, {_LISTS}")


def _encoded(vectors: DataFrame, size: int, largest: float) -> DataFrame:
    """``node, code`` of every distinct vector: its components as short floats, ``largest`` becoming 2 ** 15."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = (batch.column("vector").flatten().to_numpy() / largest * 2 ** 15).astype(np.float16).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(map(bytes, code), pa.binary())], ["node", "code"])

    return (vectors.groupBy("node").agg(F.first("vector").alias("vector"))
            .mapInArrow(encode, "node long, code binary"))


def _directions(codes: np.ndarray) -> np.ndarray:
    return codes / np.maximum(np.linalg.norm(codes, axis=1, keepdims=True), 1e-9)


def _nearest(names: np.ndarray, codes: np.ndarray, other_names: np.ndarray, others: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lists of the few best ``others`` for each of the named codes."""
    most = min(_FROM_CELL + 1, len(other_names))  # a vector may be among the others itself
    for low in range(0, len(names), 512):
        name, scores = names[low:low + 512], codes[low:low + 512] @ others.T
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        near, scores = other_names[best], np.take_along_axis(scores, best, 1)
        other = near != name[:, None]
        offsets = pa.array(np.append(0, np.cumsum(other.sum(axis=1))), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(name), pa.nulls(len(name), pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(near[other])),
             pa.ListArray.from_arrays(offsets, pa.array(scores[other]))], ["node", "code", "near", "scores"])


def _first_lists(nodes: DataFrame, count: int) -> DataFrame:
    """``node, code, near, scores`` from the longest vectors and those that share a cell in one of the cuts."""
    # Names are hashes, so the first ones are a random sample; it has the same size for all inputs.
    some = _codes(pa.chunked_array([[r["code"] for r in nodes.orderBy("node").limit(2 * _PLANES * _CUTS).collect()]], pa.binary()))
    some = np.resize(_directions(some), (2, _CUTS * _PLANES, some.shape[1]))
    planes = some[0] - some[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.linalg.norm(_codes(batch.column("code")), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length, pa.float32())], ["node", "code", "length"])

    longest = (nodes.mapInArrow(measure, "node long, code binary, length float")
               .orderBy(F.desc("length"), "node").limit(_CELL).toArrow())
    long_names, long_codes = longest["node"].to_numpy(), _codes(longest["code"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_directions(_codes(batch.column("code"))) @ planes.T > 0).reshape(len(batch), _CUTS, _PLANES)
            place = sides @ (1 << np.arange(_PLANES)[::-1])
            for i in range(_CUTS):
                yield pa.RecordBatch.from_arrays([pa.array(place[:, i] + (i << _PLANES), pa.int64()), *batch.columns],
                                                 ["place", "node", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for x in batches if len(x)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        cuts, names, codes = table["place"].to_numpy() >> _PLANES, table["node"].to_numpy(), _codes(table["code"])
        for number in np.unique(cuts):
            name, code = names[cuts == number], codes[cuts == number]
            yield from _nearest(name, code, name, code)

    def compare_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest(batch.column("node").to_numpy(), _codes(batch.column("code")), long_names, long_codes)

    lists = f"node long, code binary, {_LISTS}"
    cells = count * _CUTS // _CELL + 1
    found = (nodes.mapInArrow(cut, "place long, node long, code binary")
             .repartitionByRange(cells, "place", "node").mapInArrow(compare, lists))
    alone = nodes.withColumns({"near": F.array().cast("array<long>"), "scores": F.array().cast("array<float>")})
    return _merged(found.unionByName(nodes.mapInArrow(compare_longest, lists)).unionByName(alone), _LISTED)


def _introduced(graph: DataFrame, turn: int) -> DataFrame:
    """``node, code, near, scores``: better neighbours that a node found among its neighbours' neighbours."""
    by_chance = F.xxhash64("host", "guest", F.lit(turn))
    listed = graph.select(F.col("node").alias("host"), F.explode("near").alias("guest"))

    def some(rows: DataFrame, of: str) -> DataFrame:
        return (rows.withColumn("nth", F.row_number().over(Window.partitionBy(of).orderBy(by_chance)))
                .where(F.col("nth") <= _MET).drop("nth"))

    # Popular vectors are in many lists; both sides of a link are limited, so no meeting is large.
    links = staged(some(some(listed, "host"), "guest"), "neighbour-links")
    meetings = links.unionByName(links.select(F.col("guest").alias("host"), F.col("host").alias("guest"))).distinct()
    worst = F.when(F.size("scores") >= _LISTED, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")).cast("float"))
    guests = meetings.join(graph.select(F.col("node").alias("guest"), "code", worst.alias("worst")), "guest")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group, begins in _groups(batches, "host"):
            seat, most = np.arange(len(group)) - begins[group], int(np.bincount(group).max())
            code, guest, worst = _codes(table["code"]), table["guest"].to_numpy(), table["worst"].to_numpy()
            seated = np.zeros((len(begins), most, code.shape[1]), np.float32)
            seated[group, seat] = code
            row = np.full((len(begins), most), -1)
            row[group, seat] = np.arange(len(group))
            scores = seated @ seated.transpose(0, 2, 1)
            scores[np.broadcast_to(row[:, None, :] < 0, scores.shape)] = -np.inf
            scores[:, np.arange(most), np.arange(most)] = -np.inf
            scores = scores[group, seat]
            best = np.argpartition(-scores, min(_NEWS, most) - 1, axis=1)[:, :_NEWS]
            scores = np.take_along_axis(scores, best, 1)
            news = scores > worst[:, None]
            news &= np.isfinite(scores)
            told = news.any(axis=1)
            offsets = pa.array(np.append(0, np.cumsum(news.sum(axis=1)[told])), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(guest[told]), pa.nulls(int(told.sum()), pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(guest[row[group[:, None], best]][news])),
                 pa.ListArray.from_arrays(offsets, pa.array(scores[news]))], ["node", "code", "near", "scores"])

    return (guests.select("host", "guest", "code", "worst").repartition("host").sortWithinPartitions("host")
            .mapInArrow(meet, f"node long, code binary, {_LISTS}"))


def neighbour_graph(nodes: DataFrame, rounds: int = 2) -> DataFrame:
    """``node, code, near, scores``: the nearest nodes of each, best first, for ``node, code``."""
    graph = staged(_first_lists(nodes, nodes.count()), "neighbours")
    for turn in range(rounds):
        graph = staged(_merged(graph.unionByName(_introduced(graph, turn)), _LISTED), "neighbours")
    return graph


def _followed(graph: DataFrame, starts: DataFrame, steps: int) -> DataFrame:
    """``query, near``: the best nodes that each start node finds by following the graph."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group, begins in _groups(batches, "query"):
            code = _codes(table["code"])
            near = table["node"].to_numpy()
            # The query's own row comes first in its group.
            scores = np.einsum("ij,ij->i", code, code[begins][group])
            best, _ = _best(group, near, scores, len(begins), _IN_SIGHT)
            yield pa.RecordBatch.from_arrays([table["query"].combine_chunks().take(pa.array(begins)), best], ["query", "near"])

    codes = graph.select("node", "code")
    seen = starts.select(F.col("node").alias("query"), F.array("node").alias("near"), F.array().cast("array<long>").alias("opened"))
    for step in range(steps + 1):
        # The first step opens the query's own list alone.
        opened = F.slice(F.array_except("near", "opened"), 1, _OPENED)
        seen = seen.withColumn("next", opened)
        found = (seen.select("query", F.explode("next").alias("node")).join(graph.select("node", "near"), "node")
                 .select("query", F.explode("near").alias("node"))
                 .unionByName(seen.select("query", F.explode("near").alias("node")))
                 .unionByName(seen.select("query", F.col("query").alias("node"))).distinct())
        looked = (found.join(codes, "node").select("query", "node", "code").repartition("query")
                  .sortWithinPartitions("query", F.col("node") != F.col("query"))
                  .mapInArrow(look, "query long, near array<long>"))
        before = seen.select("query", F.array_union("opened", "next").alias("opened"))
        seen = staged(looked.join(before, "query"), "in-sight")
    return seen.select("query", "near")


def nearest_vectors(vectors: DataFrame, wanted: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    top: int = 20, rounds: int = 2, steps: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` rows with the highest inner product for each row
    that ``wanted`` chooses, without the row itself.

    ``score`` is measured on the original vectors in double precision; equal scores rank by id.
    Not every nearest vector is found, but most are. Rows whose id or vector is null, whose vector
    is zero, holds null, infinite or undefined numbers or has not the usual length take no part.
    Equal vectors are one node of the graph, however many; rows with the same id and vector count once.
    """
    spark = vectors.sparkSession
    number = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(wanted, F.lit(False)).alias("wanted")).where(F.col("id").isNotNull() & F.forall(
                              number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (rows.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
            .where("length > 0").withColumn("node", F.xxhash64("vector")))
    usual = (rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest"))
        .orderBy(F.desc("n"), "size").first())
    key = vectors.schema[id_col].dataType.simpleString()
    schema = f"query_id {key}, rank int, vec_id {key}, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = staged(rows.where(F.size("vector") == usual["size"]), "vectors")
    queries = rows.where("wanted")
    graph = neighbour_graph(staged(_encoded(rows, usual["size"], usual["largest"]), "codes"), rounds)
    asked = queries.groupBy(F.col("node").alias("query")).agg(F.first("vector").alias("asked"))
    found = _followed(graph, asked.select(F.col("query").alias("node")), steps)
    # Of equal vectors no more than these can be among a query's nearest.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    copies = (rows.select("node", "id", "vector").dropDuplicates(["node", "id"])
              .withColumn("copy", copy).where(F.col("copy") <= top + 1))
    product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = (asked.join(found, "query").select("query", "asked", F.explode("near").alias("node")).join(copies, "node")
              .select("query", "id", product.alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (scored.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= top + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, top)
    return (queries.select(F.col("node").alias("query"), F.col("id").alias("query_id")).distinct().join(best, "query")
            .select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.score").alias("score")))
