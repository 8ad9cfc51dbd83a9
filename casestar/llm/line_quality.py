"""Quality rules for texts: word statistics, and lines that a host repeats.

Everything here is built-in Spark functions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.llm.text import SPACE_RUN, join_by_row, let, strip_spaces, words
from casestar.session import ensure_checkpoint_dir

WINDOW = 5


def repeated_window_words(tokens: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    pay for the sort that finds its places.
    """
    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, j: F.coalesce(
            F.get(s, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))

    def covered(hashes: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places(hashes), start, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")))["n"]

    hashes = let(tokens, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))
    return F.when(F.size(tokens) > WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))).otherwise(F.lit(0).cast("long"))


def _line_hash(line: Column) -> Column:
    """What lines are compared by: their words, without case and spacing."""
    return F.xxhash64(F.regexp_replace(F.lower(strip_spaces(line)), SPACE_RUN, " "))


def _judged(docs: DataFrame, least_left: float, max_share: float, small_host: int) -> DataFrame:
    """The columns of ``judge_documents``, with ``source``, ``text_hash`` and
    ``gone``, the hashes of the row's lines that do not stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    text, w = F.col("text"), F.col("w")
    lines = F.filter(F.split(text, "\n"), lambda line: strip_spaces(line) != "")
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = read.select("row", "doc_id", "source", "text_hash", "text", words(text).alias("w"), lines.alias("lines"))
    measured = read.select(
        "row", "doc_id", "source", "text_hash", F.xxhash64("source").alias("host"), F.xxhash64(F.col("doc_id").isNull(), F.coalesce("doc_id", "row")).alias("document"),
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars"))).alias("lines")).checkpoint()
    found = measured.select("row", "host", "document", F.explode("lines").alias("l")).select("row", "host", "document", "l.*")
    common = found.select("host", "line", "document").distinct().groupBy("host", "line").agg(
        F.count("*").alias("documents"), F.min("document").alias("keeper")).where(F.col("documents") > small_host)
    hosts = measured.groupBy("host").agg(F.countDistinct("document").alias("host_documents"))
    common = common.join(hosts, "host").where(F.col("documents") > max_share * F.col("host_documents")).select("host", "line", "keeper")
    removed = found.join(common, ["host", "line"]).where("document <> keeper").groupBy("row").agg(
        F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("gone"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda s, x: s + x["chars"])
    gone = F.coalesce("removed_chars", F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        gone.cast("long").alias("removed_chars"), (~failed & (total - gone >= least_left * total)).alias("kept"), "source", "text_hash", "gone")


def judge_documents(docs: DataFrame, least_left: float = 0.5, max_share: float = 0.1, small_host: int = 3) -> DataFrame:
    """Word statistics and a verdict for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the host. Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, removed_chars, kept``.

    Lines are compared without case and spacing. A line found in more than
    ``max_share`` of a host's documents, and in more than ``small_host`` of them,
    is removed from all of them but one. A document is rejected if it fails the
    word rules or if less than ``least_left`` of its line characters would be
    left. A page that a host serves under many ids is as many documents, so one
    of them stays. Rows that repeat a ``doc_id`` are one document, rows without
    one are each their own. NULL texts have no words and so fail; a NULL host is
    a host of its own. An empty table gives no rows.
    """
    return _judged(docs, least_left, max_share, small_host).drop("source", "text_hash", "gone")


def clean_documents(docs: DataFrame, least_left: float = 0.5, max_share: float = 0.1, small_host: int = 3) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, without the lines
    that their host repeats."""
    verdicts = _judged(docs, least_left, max_share, small_host).where("kept").select("doc_id", "source", "text_hash", F.col("gone").alias("_gone"))
    joined = join_by_row(docs, verdicts, ["doc_id", "source"])
    stays = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_gone", _line_hash(line))), "\n")
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(stays)).select(*docs.columns)
