"""Packing documents into as few fixed-length sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.llm.tokens import word_encoder
from casestar.session import ensure_checkpoint_dir

END_OF_DOCUMENT = 1
GROUP_PIECES = 20_000  # pieces that one task packs at a time, on average
FULL_ENOUGH = 0.98  # sequences filled less than this are opened again
GROUP_SEQUENCES = 1 << 22  # more than a group can have


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every text.

    A text is its token ids and an end mark; only longer ones are cut, after
    every ``capacity`` ids. NULL texts count as empty and give the mark alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, mark = word_encoder(tokenizer).encode, np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + mark
                rows += [(doc, i, i * capacity, len(part) // 4, crc32(part)) for i, at in enumerate(range(0, len(ids), 4 * capacity))
                         if (part := ids[at: at + 4 * capacity])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: the fullest open one that still has room."""
    room: list[int] = []  # distinct free spaces, in order
    bins: dict[int, list[int]] = {}
    where, n = np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            b = bins[free].pop()
            if not bins[free]:
                del bins[free]
                room.pop(at)
        else:
            free, b, n = capacity, n, n + 1
        where[i], free = b, free - size
        if free:
            if free not in bins:
                bins[free] = []
                insort(room, free)
            bins[free].append(b)
    return where


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    Dual-feasible functions: for a limit e, lengths over capacity - e count as
    whole bins and those under e as nothing; the sum of what is left bounds
    the bins. The largest bound over several limits holds.
    """
    if not len(lengths):
        return 0
    bounds = [-(-int(lengths.sum()) // capacity)]
    ordered = np.sort(lengths)
    sums = np.concatenate(([0], np.cumsum(ordered)))
    for e in np.unique(np.linspace(1, capacity // 2, 64).astype(int)):
        low, high = np.searchsorted(ordered, e), np.searchsorted(ordered, capacity - e, "right")
        bounds.append(len(ordered) - high - (-int(sums[high] - sums[low]) // capacity))
    return max(bounds)


def _packed(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """Pack one group; sequences with much room are open to exchange if
        the group uses more of them than its bound."""
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        where = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(where, weights=lengths)
        gap = len(fill) - least_bins(lengths, capacity)
        rows["gap"] = gap
        order = np.argsort(where, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        rows = rows.iloc[order]
        first = np.concatenate(([True], np.diff(where[order]) > 0))
        rows["sequence"] = where[order]
        rows["offset"] = before - before[first][where[order]]
        least_full = fill.argmin()
        open_again = (fill < FULL_ENOUGH * capacity) if gap > 0 else (np.arange(len(fill)) == least_full) & (fill < capacity)
        rows["open"] = open_again[where[order]]
        return rows
    return pack


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``gap``.

    Offsets are gapless in each sequence. ``gap`` says how many sequences the
    piece's group has above its lower bound; 0 certifies that it cannot do with fewer.

    Pieces are dealt at random over groups of a bounded size and each group is
    packed best-fit decreasing. A lower bound from dual-feasible functions
    certifies the group's number of sequences. Groups above their bound hand
    over the pieces of all sequences that are not nearly full, the others those
    of their emptiest one; these are dealt over fewer groups and packed again,
    until one group holds all that is left or a round saves no sequence. An
    empty table gives no rows; repeated rows are pieces of their own.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, group long, sequence long, offset long, open boolean, gap long"
    left, done, first_group, opened = pieces.select(*columns).checkpoint(), None, 0, None
    for turn in count():
        groups = -(-left.count() // GROUP_PIECES)
        dealt = left.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32", F.rand(turn)), F.lit(max(groups, 1))))
        packed = dealt.groupBy("group").applyInPandas(_packed(capacity), schema).checkpoint()
        used, still_open = packed.where("offset = 0").agg(F.count("*"), F.count_if("open")).first()
        last = groups <= 1 or opened is not None and used >= opened
        kept = packed if last else packed.where("not open")
        kept = kept.select(*columns, ((F.col("group") + first_group) * GROUP_SEQUENCES + F.col("sequence")).alias("sequence_id"), "offset", "gap")
        done = kept if done is None else done.union(kept)
        if last:
            return done
        left, opened, first_group = packed.where("open").select(*columns), still_open, first_group + groups
