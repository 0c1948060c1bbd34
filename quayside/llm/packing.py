"""Packing documents into training sequences with bounded memory.

Each partition streams its documents past a fixed number of open windows. A document goes
into the window that it fills best; if none has room, the fullest window is emitted and a
new one opened. Only text longer than a window is cut. What is still open when a partition
ends, a bounded number of windows, is merged across partitions, cutting where needed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import staged
from quayside.llm.tokens import tokenizer_file, word_encoder

_PIECE = ("doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
#: Partitions whose open windows one task merges.
_MERGED_TOGETHER = 8


class OpenWindows:
    """A bounded set of partly filled windows, ordered by free room."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most, self.next = size, most, 0
        self.free: list[tuple[int, int]] = []

    def place(self, length: int) -> tuple[int, int, int | None]:
        """Window and offset for a piece, and the window that had to be emitted for it."""
        emitted = None
        at = bisect_left(self.free, (length, -1))
        if at == len(self.free):
            if len(self.free) == self.most:
                emitted = self.free.pop(0)[1]
            room, window = self.size, self.next
            self.next += 1
        else:
            room, window = self.free.pop(at)
        if room > length:
            insort(self.free, (room - length, window))
        return window, self.size - room, emitted


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 4096, end_id: int = 2,
                   open_windows: int = 64) -> DataFrame:
    """Where each piece of each document goes, one row per piece.

    A document is its text's ids and ``end_id``; null and empty texts are that id alone.
    ``start`` and ``length`` say which ids a piece holds, ``sequence_id`` and ``offset`` where
    it lies, ``ids_crc32`` is of its ids as little-endian 32-bit numbers. Every id of every row
    lies in exactly one piece, also for repeated rows and null ids. Pieces in a sequence are
    gapless from offset 0 and never exceed ``size``.
    """
    path = tokenizer or tokenizer_file()
    key = docs.schema[id_col].dataType.simpleString()
    schema = _PIECE.format(key=key)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        windows, waiting = OpenWindows(size, open_windows), {}
        encoder = word_encoder(path)

        def row(piece: tuple, window: int, offset: int) -> tuple:
            doc, start, ids, total = piece
            return doc, start, len(ids), _crc(ids), total, part << 32 | window, offset, None

        for batch in batches:
            out = []
            for doc, ids in zip(batch["id"], encoder.encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id))
                full = len(ids) // size * size
                for start in range(0, full, size):
                    out.append(row((doc, start, ids[start:start + size], len(ids)), windows.next, 0))
                    windows.next += 1
                if full == len(ids):
                    continue
                window, offset, emitted = windows.place(len(ids) - full)
                waiting.setdefault(window, []).append((doc, full, ids[full:], len(ids)))
                done = [window] if offset + len(ids) - full == size else []
                for closed in done + ([] if emitted is None else [emitted]):
                    offset = 0
                    for piece in waiting.pop(closed):
                        out.append(row(piece, closed, offset))
                        offset += len(piece[2])
            yield _frame(out)
        yield _frame([(doc, start, len(ids), None, total, part, None, ids.astype("<u4").tobytes())
                      for window in waiting.values() for doc, start, ids, total in window])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sequence_id", "start", "ids_crc32", "doc_id"], kind="stable")
        first = (1 << 62) + (int(group["sequence_id"].iloc[0]) // _MERGED_TOGETHER << 32)
        out, sequence, used = [], 0, 0
        for doc, start, total, raw in zip(group["doc_id"], group["start"], group["doc_tokens"], group["ids"]):
            ids = np.frombuffer(raw, "<u4")
            while len(ids):
                piece, ids = ids[:size - used], ids[size - used:]
                out.append((doc, start, len(piece), _crc(piece), total, first + sequence, used, None))
                start, used = start + len(piece), used + len(piece)
                if used == size:
                    sequence, used = sequence + 1, 0
        return _frame(out).drop(columns="ids")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = staged(rows.mapInPandas(pack, f"{schema}, ids binary"), "packed")
    merged = (packed.where("ids is not null")
              .groupBy((F.col("sequence_id") / _MERGED_TOGETHER).cast("long").alias("together"))
              .applyInPandas(merge, schema))
    return packed.where("ids is null").drop("ids").unionByName(merged).withColumnRenamed("doc_id", id_col)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pd.DataFrame(rows, columns=names, dtype=object)
