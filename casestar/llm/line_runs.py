"""Removal of lines that many documents share, by levelled runs of line hashes.

Everything here is built-in Spark functions over whole texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.text import ascii_lower, let, strip_spaces
from casestar.session import ensure_checkpoint_dir, new_run_folder

KEY = ["h1", "h2"]
RUN = "h1 long, h2 int, documents long, keeper long"
NO_ID = -(1 << 63)  # a NULL doc_id counts as smaller than any other


class LineRuns:
    """Which lines occur in how many documents, as sorted runs on levels.

    Batches must come in falling order of doc_id, so the first run that holds
    a line also knows its keeper. Each batch is merge-anti-joined with the
    lines already known to be common and adds the others as a run of its own.
    ``fanout`` runs of a level are merged into one of the next; lines that
    have reached the limit then go to the common ones. Runs are bucketed and
    sorted by hash, so the anti-join shuffles the batch alone.
    """

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = 2):
        self.spark, self.limit, self.fanout = spark, min_documents, fanout
        self.folder, self.name = new_run_folder(spark, "line-runs"), f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[str]] = []
        self.common: list[str] = []
        self.tables: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"{self.name}_{len(self.tables)}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.tables.append(name)
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        """One row for each line of the named runs, which are read as files: a
        union of bucketed tables may be grouped as if all had been scanned by
        bucket, which Spark does not hold to."""
        rows = self.spark.read.schema(RUN).parquet(*[f"{self.folder}/{name}" for name in names])
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``h1, h2, doc_id``, a row for each document and line."""
        run = lines.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        for name in self.common:
            run = run.join(self.spark.table(name).hint("merge"), KEY, "left_anti")
        new, level = self._write(run), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(new)
            if len(self.levels[level]) < self.fanout:
                return
            merged = self._merged(self.levels[level])
            self.common.append(self._write(merged.where(F.col("documents") >= self.limit)))
            new = self._write(merged.where(F.col("documents") < self.limit))
            self.levels[level] = []
            level += 1

    def finish(self) -> DataFrame:
        """The lines of at least the limit's number of documents, with the
        largest doc_id of each. The runs' names leave the catalog."""
        runs = self.common + [name for level in self.levels for name in level]
        rows = self._merged(runs).where(F.col("documents") >= self.limit).select(*KEY, "keeper").checkpoint()
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")
        return rows


def _long_lines(text: Column, min_chars: int) -> Column:
    """``h1, h2, at`` of the lines whose key has at least ``min_chars``."""
    def hashed(line: Column) -> Column:
        return let(strip_spaces(line), lambda k: F.when(F.length(k) >= min_chars, let(
            ascii_lower(k), lambda x: F.struct(F.xxhash64(x).alias("h1"), F.hash(x).alias("h2")))))
    keys = F.transform(F.split(text, "\n"), lambda line, i: F.struct(hashed(line).alias("key"), i.alias("at")))
    return F.filter(keys, lambda k: k["key"].isNotNull())


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that many documents share.

    A line's key is the line without outer white space and with A-Z in lower
    case. Keys of at least ``min_chars`` characters found in ``min_documents``
    documents or more lose all their lines except in the document with the
    largest doc_id. Other lines stay as they are and in order. The columns of
    ``docs`` come back with the new ``text`` (never NULL; a NULL text is one
    empty line), followed by ``n_lines`` before and ``n_dropped``, which replace
    columns of these names. Repeated
    rows count as documents of their own.
    """
    spark, docs = docs.sparkSession, docs.drop("n_lines", "n_dropped")
    ensure_checkpoint_dir(spark)
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.coalesce(F.col("text").cast("string"), F.lit(""))
    cuts = docs.select(doc.alias("doc")).approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    batch = sum([(doc <= F.lit(int(c))).cast("int") for c in sorted(set(cuts))], F.lit(0))
    lines = docs.select(doc.alias("doc"), F.xxhash64(text).alias("text_hash"), _long_lines(text, min_chars).alias("lines"), batch.alias("batch")) \
        .where(F.size("lines") > 0)
    folder = new_run_folder(spark, "lines")
    lines.write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    runs = LineRuns(spark, min_documents)
    for i in range(len(set(cuts)) + 1):
        own = lines.where(F.col("batch") == i)
        runs.add(own.select(F.col("doc").alias("doc_id"), F.explode(F.array_distinct(F.transform("lines", lambda x: x["key"]))).alias("key"))
                 .select("key.*", "doc_id"))
    common = runs.finish()
    dropped = lines.select("doc", "text_hash", F.explode("lines").alias("line")).select("doc", "text_hash", "line.key.*", "line.at") \
        .join(common, KEY).where("doc <> keeper").groupBy("doc", "text_hash").agg(F.collect_set("at").alias("dropped"))
    dropped = dropped.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"), F.col("dropped").alias("_dropped"))
    kept = let(F.split(text, "\n"), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "_dropped"), lambda i: F.get(x, i)), "\n"))
    return docs.join(dropped, (doc == F.col("_doc")) & (F.xxhash64(text) == F.col("_text_hash")), "left").select(
        *[docs[c] for c in docs.columns if c != "text"], F.when(F.col("_dropped").isNull(), text).otherwise(kept).alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped")).select(*docs.columns, "n_lines", "n_dropped")
