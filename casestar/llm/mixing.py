"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.llm.text import SPACE_RUN, SPACES, join_by_row
from casestar.session import ensure_checkpoint_dir

CYCLE = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BANDS = 12  # of document length; each reaches to four times the words of the one before
BAND_PRICE = 0.02  # how soon a band's share gives way to the sources' targets
CLOSE = 1e-5  # part of all words by which shares may be off
STARTS = 32  # starting points tried for a source's running total


def count_words(text):
    """Words of ``text`` without making a list of them; 0 for NULL."""
    inner = F.btrim(text, F.lit(SPACES))
    gaps = F.length(F.regexp_replace(F.regexp_replace(inner, SPACE_RUN, " "), "[^ ]++", ""))
    return F.coalesce(gaps + (inner != "").cast("int"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, most: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources weigh ``cycle`` in turn, in code-point order with NULL last, and
    share the sum of all sizes. A target stops at ``most`` times its source's
    size, and the excess goes to the others by weight. That is to say, all
    targets are ``least(most * size, weight * level)`` for one level; it
    follows from running sums over the sources in the order in which they
    reach their limit. The windows run over one row for each source.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, cycle)), ((n - 1) % len(cycle) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    # The level is the one at the first source that does not reach its limit.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    ranked = limited.withColumn("level", level).withColumn("rank", F.row_number().over(full))
    first = F.min(F.when(open_level.isNotNull(), F.struct("rank", "level"))).over(everything)["level"]
    return ranked.withColumn("first", first).select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("first") * F.col("weight"), F.col("limit"))).cast("double").alias("target"))


def _source_tilts(sizes: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> np.ndarray:
    """For each source the tilt that meets its target, given those of the bands.

    ``sizes`` has a row for each source. Taken words grow with the tilt, so it is
    found by halving an interval.
    """
    low, high = np.full(len(sizes), -80.0), np.full(len(sizes), 80.0)
    for _ in range(80):
        middle = (low + high) / 2
        enough = (sizes * np.minimum(most, np.exp(middle[:, None] + tilt))).sum(axis=1) >= target
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return high


def balance(sources: DataFrame, most: float = MAX_REPEATS) -> np.ndarray:
    """The tilts of the length bands, by Newton steps on the dual problem.

    ``sources`` has ``sizes``, its words in each of the ``BANDS``, and ``target``.
    Entropy balancing looks for the rates nearest to taking every word once, of
    all that give each source its target and each band the share of words that
    it has in the corpus. A document's rate is the exponential of its source's
    tilt plus its band's, and ``most`` at the utmost. Where both cannot be had,
    bands give way, at a price that grows with their tilt. Tasks solve for their
    own sources; what they hand on is as large as the number of bands squared.
    """
    tilt, names = np.zeros(BANDS), ["taken", "slope", "own", "wanted"]

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, slope, own, wanted = np.zeros(BANDS), np.zeros((BANDS, BANDS)), np.zeros(BANDS), 0.0
        for batch in batches:
            sizes, target = batch["sizes"].flatten().to_numpy().reshape(-1, BANDS).astype(float), batch["target"].to_numpy()
            rate = np.exp(_source_tilts(sizes, target, tilt, most)[:, None] + tilt)
            moving = sizes * np.where(rate < most, rate, 0.0)  # words by which a source's rows answer to a tilt
            taken += (sizes * np.minimum(most, rate)).sum(axis=0)
            slope += np.diag(moving.sum(axis=0)) - (moving / np.maximum(moving.sum(axis=1, keepdims=True), 1e-300)).T @ moving
            own, wanted = own + sizes.sum(axis=0), wanted + target.sum()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (taken.tolist(), slope.ravel().tolist(), own.tolist(), [wanted])], names=names)

    rows = sources.where("source_size > 0 and target > 0").select("sizes", "target")
    best, step = None, np.zeros(BANDS)
    while True:
        parts = rows.mapInArrow(slopes, ", ".join(f"{n} array<double>" for n in names)).collect()
        if not parts:
            return tilt
        taken, slope, own, wanted = (np.sum([r[n] for r in parts], axis=0) for n in names)
        words = np.maximum(own / max(1.0, own.sum()), 1e-9) * wanted[0]
        gap = np.where(own > 0, words - taken - BAND_PRICE * words * tilt, 0.0)
        missed = np.abs(gap).sum() / max(1.0, wanted[0])
        if best is None or missed < best[0]:
            best = missed, tilt
            step = np.clip(np.linalg.solve(slope.reshape(BANDS, BANDS) + np.diag(BAND_PRICE * words), gap), -3, 3) if wanted[0] else step
        else:  # too far, as happens where rates meet their limit
            step = step / 4
        if missed < CLOSE or np.abs(step).max() < CLOSE:
            return best[1]
        tilt = best[1] + step


def mix_sources(docs: DataFrame, most: int = MAX_REPEATS) -> DataFrame:
    """``doc_id, source, text_hash, size, source_size, target, rate, copies`` for each row.

    Documents of a source and of similar length have the same rate; ``balance``
    says which. Its whole part is copies for all; the fraction decides who gets
    one more. Documents are put in order of source and size, and a running total
    of the fractions gives a further copy each time it passes a whole number.
    Neighbours are about equally long, so a source's taken words come within
    about one document of its target; of several starting points for the total,
    the one that comes nearest is used. Equal input gives an equal mix. No
    document has more than ``most`` copies. NULL texts have size 0; NULL sources
    are one source; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), count_words(F.col("text").cast("string")).alias("size"))
    band = F.least(F.lit(BANDS - 1), F.floor(F.log2(F.greatest(F.col("size"), F.lit(1))) / 2)).cast("int")
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id"), F.col("text_hash")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("band", band).repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.array(*[
        F.sum(F.when(F.col("band") == i, F.col("size")).otherwise(0)).cast("double") for i in range(BANDS)]).alias("sizes"))
    sources = source_targets(sizes.drop("sizes")).withColumnRenamed("source", "_named").join(
        sizes.select("source", "sizes"), F.col("_named").eqNullSafe(F.col("source"))).drop("_named").checkpoint()
    tilt = balance(sources, most)

    @F.pandas_udf("array<double>")
    def rates(sizes: pd.Series, target: pd.Series) -> pd.Series:
        own = np.stack(sizes) if len(sizes) else np.zeros((0, BANDS))
        solved = np.minimum(most, np.exp(_source_tilts(own, target.to_numpy(), tilt, most)[:, None] + tilt))
        return pd.Series(list(np.where((own.sum(axis=1) > 0)[:, None] & (target.to_numpy() > 0)[:, None], solved, 0.0)))

    # A document's place in its cell, a source's band: rows of the cell in earlier
    # parts, and its distance from the cell's first row in its own part.
    rated = sources.select(F.col("source").alias("_source2"), "source_size", "target", rates("sizes", "target").alias("rates"))
    held = rows.groupBy("source", "band", part.alias("_part")).agg(F.count("*").alias("n"), F.min("_at").alias("_first")).join(
        rated, F.col("source").eqNullSafe(F.col("_source2")))
    rate = F.get("rates", F.col("band"))
    fraction = F.when(rate - F.floor(rate) > 1 - 1e-9, F.lit(1.0)).otherwise(rate - F.floor(rate))
    before = Window.partitionBy("source").orderBy("band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_fraction", fraction).select(
        F.col("source").alias("_source"), F.col("band").alias("_band"), "_part", "_first", "source_size", "target", rate.alias("rate"), F.floor(rate).alias("_whole"),
        "_fraction", F.coalesce(F.sum(F.col("n") * F.col("_fraction")).over(before), F.lit(0.0)).alias("_earlier"))
    placed = rows.join(held, rows["source"].eqNullSafe(held["_source"]) & (rows["band"] == held["_band"]) & (part == held["_part"])).select(
        "doc_id", "source", "text_hash", "size", "_source", "source_size", "target", "rate", "_whole", "_fraction", "_earlier", (F.col("_at") - F.col("_first")).alias("_place"))
    total = lambda place, start: F.floor(F.round(F.col("_earlier") + place * F.col("_fraction") + start, 9))
    copies = lambda start: F.least(F.lit(most), F.col("_whole") + total(F.col("_place") + 1, start) - total(F.col("_place"), start))
    starts = [(i + 0.5) / STARTS for i in range(STARTS)]
    tried = placed.groupBy("_source").agg(F.array(*[F.abs(F.sum(copies(F.lit(x)) * F.col("size")) - F.first("target")) for x in starts]).alias("misses"))
    best = tried.select(F.col("_source").alias("_source3"), F.element_at(
        F.array(*map(F.lit, starts)), F.array_position("misses", F.array_min("misses")).cast("int")).alias("_start"))
    return placed.join(best, F.col("_source").eqNullSafe(F.col("_source3"))).select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", "rate", copies(F.col("_start")).cast("int").alias("copies"))


def draw_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs).groupBy("doc_id", "source", "text_hash").agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    drawn = join_by_row(docs, copies, ["doc_id", "source"])
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[drawn[c] for c in docs.columns])
