"""Token-id files with constant-time access by document key.

A shard is two files. ``<shard>.ids`` holds the ids of its documents back to back, as raw
little-endian numbers of 2 bytes (4 if the vocabulary needs them), so a trainer can map it
into memory. ``<shard>.index`` finds a document in it: a minimal perfect hash turns a key
into a number below the count of keys, where a stored fingerprint tells absent keys apart
and an ordinal leads to the document's place. Shards follow each other in key order.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.hashing import mixed
from quayside.llm.staging import staged
from quayside.llm.tokens import tokenizer_file, word_encoder
from quayside.session import shared_dir


class KeyIndex:
    """Minimal perfect hash over distinct integer keys, with fingerprints.

    Level by level, keys that hash to a bit of their own are settled there and the others
    pass on. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, ordinals: np.ndarray) -> None:
        self.levels, self.prints, self.ordinals = levels, prints, ordinals
        self._ranks, before = [], 0
        for bits in levels:
            self._ranks.append(before + np.cumsum(bits) - bits)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray, ordinals: np.ndarray) -> KeyIndex:
        left, levels = keys, []
        while len(left):
            size = 2 * len(left) + 1
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            bits = np.bincount(at, minlength=size) == 1
            levels.append(bits)
            left = left[~bits[at]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32))
        number = index._number(keys)
        index.prints[number], index.ordinals[number] = mixed(keys, 99) >> np.uint64(32), ordinals
        return index

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1, np.int64)
        for level, (bits, ranks) in enumerate(zip(self.levels, self._ranks)):
            open_ = np.flatnonzero(number < 0)
            at = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            number[open_[bits[at]]] = ranks[at[bits[at]]]
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ordinal of each key's document, -1 for keys that are not in the shard."""
        keys = np.asarray(keys, np.int64)
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        number = self._number(keys)
        same = (number >= 0) & (self.prints[number] == (mixed(keys, 99) >> np.uint64(32)))
        return np.where(same, self.ordinals[number].astype(np.int64), -1)


class ShardReader:
    """One shard, opened from any store that pyarrow reaches."""

    def __init__(self, folder: str, shard: int) -> None:
        self._store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{shard:05d}"
        with self._store.open_input_file(f"{name}.index") as f:
            saved = np.load(io.BytesIO(f.read()))
        self.keys, self.ends, width = saved["keys"], saved["ends"], int(saved["width"])
        levels, at = [], 0
        for size in saved["sizes"]:
            levels.append(np.unpackbits(saved["bits"][at:at + -(-int(size) // 8)], count=size).astype(bool))
            at += -(-int(size) // 8)
        self.index = KeyIndex(levels, saved["prints"], saved["ordinals"])
        self._type, self._file = np.dtype(f"<u{width}"), self._store.open_input_file(f"{name}.ids")

    def ids(self, ordinal: int) -> np.ndarray:
        begin, end = (int(self.ends[ordinal - 1]) if ordinal else 0), int(self.ends[ordinal])
        self._file.seek(begin * self._type.itemsize)
        return np.frombuffer(self._file.read((end - begin) * self._type.itemsize), self._type)

    def get(self, key: int) -> np.ndarray | None:
        """A document's ids by its key; None if the shard does not hold it."""
        ordinal = int(self.index.find(np.array([key]))[0])
        return None if ordinal < 0 else self.ids(ordinal)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Encode ``docs`` into shards below ``folder``; gives ``shard, documents, tokens`` per shard.

    Documents are ordered by key, repeated keys too (a lookup finds the first). Null and empty
    texts hold ``end_id`` alone. Rows without a key cannot be looked up and are left out. A task
    that runs again writes the same files anew and puts them in place whole.
    """
    path = tokenizer or tokenizer_file()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, (store, root) = TaskContext.get().partitionId(), fs.FileSystem.from_uri(folder)
        encoder, keys, sizes = word_encoder(path), [], []
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        kind = np.dtype(f"<u{width}")
        name, own = f"{root}/{shard:05d}", f"{root}/_{shard:05d}-{uuid4().hex}"
        with store.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                keys.append(batch["id"].to_numpy(np.int64))
                for ids in encoder.encode(batch["text"]):
                    out.write(np.append(ids, end_id).astype(kind).tobytes())
                    sizes.append(len(ids) + 1)
        if not sizes:
            store.delete_file(f"{own}.ids")
            return
        keys = np.concatenate(keys)
        distinct, first = np.unique(keys, return_index=True)
        index = KeyIndex.build(distinct, first)
        saved = io.BytesIO()
        np.savez(saved, keys=keys, ends=np.cumsum(sizes), width=width, prints=index.prints,
                 ordinals=index.ordinals, sizes=[len(x) for x in index.levels],
                 bits=np.concatenate([np.packbits(x) for x in index.levels]))
        with store.open_output_stream(f"{own}.index") as out:
            out.write(saved.getvalue())
        for end in ("ids", "index"):
            store.move(f"{own}.{end}", f"{name}.{end}")
        yield pd.DataFrame({"shard": [shard], "documents": [len(sizes)], "tokens": [sum(sizes)]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    return staged(ordered.mapInPandas(write, "shard int, documents long, tokens long"), "token-shards")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards as ``key, start, n_tokens, ids_crc32``, found by its key.

    ``start`` counts the ids of all documents before it, in all shards.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, start in zip(batch["shard"], batch["start"]):
                reader = ShardReader(folder, shard)
                found = reader.index.find(reader.keys)
                repeated = np.append(False, reader.keys[1:] == reader.keys[:-1])
                found[repeated] = np.flatnonzero(repeated)
                ends = reader.ends[found]
                begins = np.where(found > 0, reader.ends[found - 1], 0)
                yield pd.DataFrame({"key": reader.keys, "start": start + begins, "n_tokens": ends - begins,
                                    "ids_crc32": [zlib.crc32(reader.ids(i).astype("<u4").tobytes()) for i in found]})

    # One small row per shard: the running total is over shards, not documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    parts = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartition(parts, "shard")
            .mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long"))


def token_folder(spark: SparkSession) -> str:
    """A new folder in shared storage, as a URI."""
    path = shared_dir(spark, "token-files")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
