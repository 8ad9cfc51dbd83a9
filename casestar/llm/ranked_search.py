"""Ranked search for many queries at once, by the lengths of impact vectors.

What a term adds to a document's score does not depend on the query. A document
is thus a vector of impacts, and its score the product with the query's vector
of term weights. By the Cauchy-Schwarz inequality a document cannot score more
than the product of the two lengths. So the longest vectors are searched first,
and the others only as far as they can still reach the best scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestar.session import ensure_checkpoint_dir

QUERY_TERMS = 1_000_000  # terms of the queries that are searched for in one go, about
FIRST_WAVE = 100_000  # documents searched before the first look at the best scores
GROWTH = 32  # how many times as many the next wave may have
BUCKET = 4096  # documents of similar length that a task looks at together
POSTINGS = 4_000_000  # terms of documents that a task holds at a time, about
SAFE = 1 + 1e-9  # covers the rounding of lengths
NO_ID = (1 << 63) - 1  # stands for NULL inside of tasks, where it sorts last

# Letters A-Z in lower case; any other ASCII character but digits separates terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def search_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_FOLD).split()


class Queries:
    """Some queries with their terms, which are numbered over all of them."""

    def __init__(self, ids: list, terms: list[set[bytes]]):
        self.ids = ids
        self.number: dict[bytes, int] = {}
        self.terms = [np.array([self.number.setdefault(t, len(self.number)) for t in sorted(own)], np.int64) for own in terms]


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """All queries in blocks of a bounded number of terms."""
    rows = queries.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).orderBy("item_id").toLocalIterator()
    ids, terms, size = [], [], 0
    for item, own in groupby(rows, key=lambda r: r["item_id"]):
        ids.append(item)
        terms.append({t for r in own for t in search_terms(r["text"].encode("utf-8", "surrogatepass"))})
        size += len(terms[-1])
        if size >= QUERY_TERMS:
            yield Queries(ids, terms)
            ids, terms, size = [], [], 0
    if ids:
        yield Queries(ids, terms)


def _list_column(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values, pa.int32()))


def count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` for every document with a term.

    ``n`` counts all its terms with repeats, the lists only those in ``number``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, sizes, terms, counts = [], [], [], [], []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = search_terms(text.as_py())
                if words:
                    found = [(i, c) for w, c in Counter(words).items() if (i := number.get(w)) is not None]
                    ids.append(doc.as_py())
                    n.append(len(words))
                    sizes.append(len(found))
                    terms += [i for i, _ in found]
                    counts += [c for _, c in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), _list_column(np.array(terms, np.int32), sizes),
                                              _list_column(np.array(counts, np.int32), sizes)], names=["doc_id", "n", "terms", "counts"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).where("text is not null").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


class Impacts:
    """Term weights and the corpus figures that impacts depend on."""

    def __init__(self, documents: int, terms: int, holding: np.ndarray):
        """``holding``: the documents that hold each term."""
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)

    def vectors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Ids and lengths of a batch's documents, terms in each, and for all
        of these the term and its impact.

        Lengths are those of the impacts times the root of the term's weight. The
        other root belongs to the query, so that both sides share the weight.
        """
        ids, sizes = batch["doc_id"].fill_null(NO_ID).to_numpy(), np.diff(batch["terms"].offsets.to_numpy())
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        size = 10 + 90 * batch["n"].to_numpy() * self.documents // self.terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, sizes))
        row = np.repeat(np.arange(len(ids)), sizes)
        return ids, np.sqrt(np.bincount(row, self.weights[terms] * impacts.astype(float) ** 2, len(ids))), sizes, terms, impacts


def _level(lengths: np.ndarray) -> np.ndarray:
    """Lengths in steps of the root of 2; 0 for vectors without impact."""
    return np.where(lengths >= 1, 2 * np.log2(np.maximum(lengths, 1)) + 1, 0).astype(np.int64)


class _Bucket:
    """Documents of similar length, the longest first, with their terms."""

    def __init__(self, ids, lengths, sizes, terms, impacts):
        self.ids, self.lengths, self.terms, self.impacts = ids, lengths, terms, impacts
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        row, order = np.repeat(np.arange(len(ids)), sizes), np.argsort(terms, kind="stable")
        self.by_term, self.row_by_term, self.impact_by_term = terms[order], row[order], impacts[order]

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, count: int) -> list[tuple[int, int]]:
        """``-score, place`` of up to ``count`` documents that score ``least`` or more.

        ``weights`` has an entry for every term number, 0 for those not in the
        query, whose ``terms`` are in descending order of weight.
        """
        own = weights[terms].astype(float)
        rest = np.sqrt(np.maximum(0.0, own.sum() - np.concatenate(([0.0], np.cumsum(own))))) * SAFE
        reach = int(np.searchsorted(-self.lengths, -least / rest[0], "right")) if rest[0] else 0
        if not reach:
            return []
        # Documents without any of the first terms cannot reach the least score.
        focus = terms[: int(np.argmax(rest * self.lengths[0] < least))]
        left, right = np.searchsorted(self.by_term, focus), np.searchsorted(self.by_term, focus, "right")
        places = np.concatenate([np.arange(a, b) for a, b in zip(left, right)])
        if not len(places):
            return []
        row, value = self.row_by_term[places], self.impact_by_term[places].astype(float)
        weight = np.repeat(weights[focus], right - left)
        partial, part = np.bincount(row, weight * value, len(self.ids)), np.bincount(row, weight * value ** 2, len(self.ids))
        bound = partial + rest[len(focus)] * np.sqrt(np.maximum(0.0, self.lengths ** 2 * SAFE - part))
        alive = np.flatnonzero((partial > 0) & (bound * SAFE >= least))
        alive = alive[alive < reach]
        if not len(alive):
            return []
        sizes = self.ends[alive] - self.starts[alive]
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1]) + np.repeat(self.starts[alive] - ends + sizes, sizes)
        scores = np.add.reduceat(weights[self.terms[taken]] * self.impacts[taken], ends - sizes)
        keep = scores >= least
        if keep.sum() > count:
            keep &= scores >= np.partition(scores, -count)[-count]
        return list(zip((-scores[keep]).tolist(), alive[keep].tolist()))


def _search(queries: Queries, impacts: Impacts, least: np.ndarray, levels: tuple[int, int], count: int):
    """Find the best documents of a task whose lengths lie within ``levels``."""
    ordered = [t[np.argsort(-impacts.weights[t], kind="stable")] for t in queries.terms]

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[_Bucket]:
        held, size = [], 0

        def cut() -> Iterator[_Bucket]:
            ids, lengths, sizes, terms, values = (np.concatenate(c) for c in zip(*held))
            order, starts = np.argsort(-lengths, kind="stable"), np.cumsum(sizes) - sizes
            for at in range(0, len(order), BUCKET):
                some = order[at: at + BUCKET]
                own = sizes[some]
                taken = np.arange(own.sum()) + np.repeat(starts[some] - np.cumsum(own) + own, own)
                yield _Bucket(ids[some], lengths[some], own, terms[taken], values[taken])
        for batch in batches:
            ids, lengths, sizes, terms, values = impacts.vectors(batch)
            level = _level(lengths)
            inside = (level >= levels[0]) & (level < levels[1])
            if inside.any():
                held.append((ids[inside], lengths[inside], sizes[inside], terms[np.repeat(inside, sizes)], values[np.repeat(inside, sizes)]))
                size += int(sizes[inside].sum())
            if size >= POSTINGS:
                yield from cut()
                held, size = [], 0
        if held:
            yield from cut()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in ordered]
        bar, weights = least.copy(), np.zeros(len(impacts.weights), np.int64)
        for bucket in buckets(batches):
            for q, terms in enumerate(ordered):
                weights[terms] = impacts.weights[terms]
                new = bucket.best(terms, weights, int(bar[q]), count) if len(terms) else []
                weights[terms] = 0
                if new:
                    found[q] = sorted(found[q] + [(s, int(bucket.ids[i])) for s, i in new])[:count]
                    if len(found[q]) == count:
                        bar[q] = max(bar[q], -found[q][-1][0])
        rows = [(q, None if doc == NO_ID else doc, -score) for q, own in enumerate(found) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], names=["query", "doc_id", "score"])
    return search


def _waves(levels: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Ranges of levels from the longest vectors down, ever larger."""
    top, size, limit = max(levels) + 1, 0, FIRST_WAVE
    for level in sorted(levels, reverse=True):
        size += levels[level]
        if size >= limit:
            yield level, top
            top, size, limit = level, 0, limit * GROWTH
    if size:
        yield 1, top


def _search_block(spark: SparkSession, docs: DataFrame, queries: Queries, count: int) -> DataFrame | None:
    """``query, rank, doc_id, score`` of one block, or None if nothing matches."""
    counted = count_terms(docs, queries.number).checkpoint()
    documents, terms = counted.agg(F.count("*"), F.sum("n")).first()
    if not documents or not queries.number:
        return None
    holding = np.zeros(len(queries.number), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        holding[term] = n
    impacts = Impacts(documents, terms, holding)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            total.update(_level(impacts.vectors(batch)[1]).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (total.keys(), total.values())], names=["level", "n"])

    sizes = {r["level"]: r["n"] for r in counted.mapInArrow(levels, "level long, n long").where("level > 0").groupBy("level").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return None
    least, found = np.ones(len(queries.terms), np.int64), None
    reach = np.array([math.sqrt(impacts.weights[t].sum()) for t in queries.terms]) * SAFE
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    for low, high in _waves(sizes):
        if (reach * 2.0 ** (high / 2) < least).all():
            break
        new = counted.mapInArrow(_search(queries, impacts, least, (low, high), count), "query long, doc_id long, score long")
        found = (new if found is None else found.unionByName(new)).withColumn("rank", ranked).where(F.col("rank") <= count).drop("rank").checkpoint()
        for r in found.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == count).collect():
            least[r["query"]] = r["least"]
    return found.withColumn("rank", ranked)


def ranked_documents(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` best documents of every query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. A term is a run of letters, digits and characters beyond ASCII,
    with A-Z in lower case. Scores are whole numbers: the weights of the query's
    terms, once each, times their impacts in the document, which saturate with
    the term's count and shrink with the document's size. Equal scores go by
    ``doc_id``, with NULL last. Only scores above 0 count.

    Rows that repeat an ``item_id`` are one query with the terms of all of them;
    a query without terms has no rows. Repeated documents are each their own.
    NULL texts have no terms. Queries are searched in blocks of about
    ``QUERY_TERMS`` terms, each block in all documents.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    item = queries.schema["item_id"].dataType
    result = spark.createDataFrame([], T.StructType([T.StructField("item_id", item), T.StructField("rank", T.IntegerType()),
                                                     T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for block in _query_blocks(queries):
        found = _search_block(spark, docs, block, count)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(block.ids)), T.StructType([T.StructField("_query", T.LongType()), T.StructField("item_id", item)]))
            result = result.unionByName(found.join(F.broadcast(names), F.col("query") == F.col("_query")).select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return result
