"""Near-duplicate vectors by tiles of int8 products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.llm.components import connected_components
from casestar.session import ensure_checkpoint_dir

TILE = 2048  # vectors on each side of a tile, on average
ROUNDING = 1e-9  # more than double precision can be off in a cosine


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors with scale, length after coding and error."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    back = codes * scale[:, None]
    return codes, scale, np.linalg.norm(back, axis=1), np.linalg.norm(units - back, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors with a cosine of ``threshold`` or more.

    For codes x', y' of x, y with errors e, f the true product differs from
    that of the codes by at most |x'| f + |y'| e + e f. Code products are sums
    of integers below 2**24 for up to 1000 dimensions, so single precision
    holds them exactly. Only pairs that the bound cannot rule out are computed
    in double precision.
    """
    (a, sa, na, ea), (b, sb, nb, eb) = quantised(left), quantised(right)
    step = max(1, 1000)
    product = np.zeros((len(a), len(b)))
    for d in range(0, left.shape[1], step):
        product += a[:, d: d + step].astype(np.float32) @ b[:, d: d + step].astype(np.float32).T
    product *= sa[:, None]
    product *= sb
    product += np.outer(na + ea, eb) + np.outer(ea, nb)
    i, j = np.nonzero(product >= threshold - ROUNDING)
    sure = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 17):
        part = slice(at, at + (1 << 17))
        sure[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= threshold
    return i[sure], j[sure]


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n nodes and links i-j, the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def _tile(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Link counts of the tile's vectors, and the smallest one each reaches."""
        rows = rows.sort_values("vec", ignore_index=True)
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        i, j = close_pairs(vectors[one], vectors[other], threshold)
        i, j = one[i], other[j]
        if block.min() == block.max():
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        ids = rows["vec"].to_numpy()
        return pd.DataFrame({"vec": ids, "links": links.astype(np.int64), "root": ids[_forest(len(rows), i, j)]})[links > 0]
    return compare


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    Vectors with equal labels and a cosine of ``threshold`` or more are linked.
    Equal vectors of a label are compared once and counted as often as they
    occur. The vectors of a label are cut into blocks, and each pair of blocks
    is a tile that one task multiplies; no pair leaves its task. Rows with a
    NULL label, or a vector that is NULL, zero, or holds NULL or non-finite
    values, are linked with nothing. Vectors of other lengths than the label's
    others are compared among their like. Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                                                     & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", usable.alias("usable"))
    classes = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")) \
        .withColumn("vec", F.monotonically_increasing_id()).withColumn("group", F.xxhash64("label", F.size("embedding"))).checkpoint()
    blocks = classes.groupBy("group").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    tiled = classes.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, "group") \
        .withColumn("block", F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int"))
    tiled = tiled.select("vec", "embedding", "copies", "block", F.explode(F.expr(
        "transform(sequence(0, blocks - 1), j -> struct(group, least(block, j) as low, greatest(block, j) as high))")).alias("tile"))
    found = tiled.groupBy("tile").applyInPandas(_tile(threshold), "vec long, links long, root long").checkpoint()
    roots = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    named = classes.select("vec", "first_id").join(roots.withColumnRenamed("node", "vec"), "vec")
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("vec", "component_id")
    known = classes.join(found.groupBy("vec").agg(F.sum("links").alias("links")), "vec", "left").join(named, "vec", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    key = lambda df: df.withColumn("key", F.when(F.col("label").isNotNull(), F.struct("label", "embedding")))
    joined = key(rows.where("usable")).join(key(known).drop("label", "embedding"), "key")
    return joined.select("vec_id", "n_links", "component_id").union(
        rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))
