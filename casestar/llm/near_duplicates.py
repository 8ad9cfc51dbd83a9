"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact check."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.llm.components import connected_components
from casestar.llm.shingles import mix, shingle_sets
from casestar.llm.text import join_by_row
from casestar.operators.sizing import broadcast_if_small
from casestar.session import ensure_checkpoint_dir

BANDS, ROWS = 25, 4
BATCH = 25  # signature values compared before similarity is judged again
MISS = 1e-6  # chance that a pair at the threshold is pruned by one judgement
TILE_SHINGLES = 1 << 21  # shingles that one comparison tile may hold on average
_A = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = np.random.default_rng(12).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    low = np.full(len(_A), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(shingles), 4096):
        x = (shingles[i: i + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (x[:, None] * _A + _B).min(axis=0), out=low)
    return low


def _signed(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, bands and signature of each text."""
    weights = np.random.default_rng(13).integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in texts:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sizes, sets, bands, signatures = [], [], [], []
            for own in shingle_sets(part["text"].to_pylist()):
                low = signature(own)
                sizes.append(len(own))
                sets.append(int(mix(own + np.uint64(len(own))).sum().astype(np.int64)) if len(own) else None)
                key = mix((low.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                bands.append(key.astype(np.int64) if len(own) else [])
                signatures.append(low.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_hash", "bands", "signature"])


def least_matches(percent: int, miss: float = MISS) -> dict[int, int]:
    """After n compared values, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, the chance that it
    reaches the threshold t after m matches in n is that of at most m hits in
    n + 1 draws of chance t. Below ``miss`` the pair is dropped.
    """
    t, out = percent / 100, {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out[n] = m
    return out


def spanning_links(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same texts as all links among ``sets`` would.

    A search from each text goes only to texts not reached yet, so a group of
    copies costs one comparison for each text and not one for each pair.
    """
    need, size = least_matches(percent), np.array([len(s) for s in sets])
    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            x = front.pop()
            near = left[100 * np.minimum(size[left], size[x]) >= percent * np.maximum(size[left], size[x])]
            same = np.zeros(len(near), np.int64)
            for n, least in need.items():
                same += (signatures[near, n - BATCH: n] == signatures[x, n - BATCH: n]).sum(axis=1)
                keep = same >= least
                near, same = near[keep], same[keep]
            if not len(near):
                continue
            every = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[x], every), size[x] - 1)
            both = np.add.reduceat((sets[x][place] == every).astype(np.int64), np.cumsum(size[near]) - size[near])
            found = near[100 * both >= percent * (size[x] + size[near] - both)]
            links += [(int(x), int(i)) for i in found]
            front += list(found)
            left = np.setdiff1d(left, found, assume_unique=True)
    return links


def _tile_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(rows: list[tuple]) -> pa.RecordBatch:
            rows = list({r[0]: r for r in rows}.values())
            sets = [np.frombuffer(r[1], np.uint64) for r in rows]
            signatures = np.stack([np.frombuffer(r[2], np.uint32) for r in rows])
            links = spanning_links(sets, signatures, percent)
            return pa.RecordBatch.from_arrays([pa.array([rows[i][0] for i, _ in links], pa.int64()),
                                               pa.array([rows[j][0] for _, j in links], pa.int64())], names=["a", "b"])

        tile, rows = None, []
        for batch in batches:
            for key, *row in zip(*(batch[c].to_pylist() for c in ("tile", "set_hash", "shingles", "signature"))):
                if key != tile:
                    if len(rows) > 1:
                        yield closed(rows)
                    tile, rows = key, []
                rows.append(tuple(row))
        if len(rows) > 1:
            yield closed(rows)
    return run


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            yield pa.RecordBatch.from_arrays(
                [part["set_hash"], pa.array([s.tobytes() for s in shingle_sets(part["text"].to_pylist())], pa.binary()), part["signature"]],
                names=["set_hash", "shingles", "signature"])


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` for every row of ``docs``.

    Texts whose sets of five-word shingles overlap in ``percent`` of their
    union or more are linked; ``component_id`` is the smallest doc_id reachable.

    * Texts with equal sets form one class, and only classes are compared.
    * Classes that share a band of their MinHash signature meet in a bucket;
      buckets with the same members are kept once.
    * In a bucket, pairs are pruned batch by batch of signature values as soon
      as the threshold has become improbable, and the rest is checked on the
      full sets. A bucket beyond ``TILE_SHINGLES`` is cut into blocks, and each
      pair of blocks is a tile of its own, so no task holds it whole.

    A pair shares no band with a chance of 2e-6 at a similarity of 0.8, and less above. NULL texts
    and texts without words are linked with nothing. Rows with a NULL doc_id
    take part, but name a component only if it has no other id. Repeated rows
    are copies like others. Further columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    signed = keyed.mapInArrow(_signed, "doc_id long, text_hash long, n_shingles long, set_hash long, bands array<long>, signature binary").checkpoint()
    classes = signed.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_hash")).alias("row"),
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    members = classes.select("set_hash", "n", F.explode("bands").alias("bucket"))
    mixed = F.xxhash64("set_hash").cast("decimal(38,0)")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"), F.sum(mixed).alias("who")) \
        .where("size > 1").groupBy("size", "shingles", "who").agg(F.min("bucket").alias("bucket")) \
        .select("bucket", F.ceil(F.col("shingles") / TILE_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_hash", "bucket"), F.col("blocks")).cast("int")
    tiled = members.join(buckets, "bucket").withColumn("block", block).select(
        "set_hash", F.explode(F.expr(
            "transform(sequence(0, blocks - 1), j -> xxhash64(bucket, least(block, j), greatest(block, j)))")).alias("tile")).checkpoint()
    wanted = broadcast_if_small(tiled.select("set_hash").distinct().join(classes, "set_hash")
                                .select("set_hash", "row.doc_id", "row.text_hash", "signature"), 100_000)
    same_row = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_hash"] == wanted["text_hash"])
    # Rows that repeat in full all match, and one of them is enough.
    sets = keyed.join(wanted, same_row).select("set_hash", "text", "signature").mapInArrow(
        _with_shingles, "set_hash long, shingles binary, signature binary").dropDuplicates(["set_hash"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = tiled.join(sets, "set_hash").repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(
        _tile_links(percent), "a long, b long")
    roots = connected_components(links)
    firsts = classes.select("set_hash", "first_doc").join(roots.withColumnRenamed("node", "set_hash"), "set_hash")
    named = firsts.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    linked = firsts.join(named, "root").select("set_hash", "component_id")
    alone = classes.select("set_hash", "first_doc")
    ids = alone.join(linked, "set_hash", "left").select("set_hash", F.coalesce("component_id", "first_doc").alias("component_id"))
    return signed.select("doc_id", "text_hash", "n_shingles", "set_hash").join(ids, "set_hash", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one text of each group of near duplicates.

    The row with the smallest doc_id stays, also of rows that repeat in full.
    Rows without words are not compared, and repeated ones stay once.
    """
    rows = near_duplicate_groups(docs, percent).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    stay = rows.where("n_shingles > 0").groupBy("component_id").agg(first).select("first.doc_id", "first.text_hash")
    stay = stay.union(rows.where("n_shingles = 0").select("doc_id", "text_hash")).distinct()
    return join_by_row(docs, stay, ["doc_id"]).select(*docs.columns)
