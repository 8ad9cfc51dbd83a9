"""Personal data in texts: fixed forms, and forms learned from their contexts.

Everything here is built-in Spark functions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.llm.text import SPACE_RUN, let
from casestar.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# The forms, written so that a run of characters is never tried twice: a match
# starts where the one before ended or where no character of the run precedes.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word of digit groups, such as "(555)" or "010-1234", without the punctuation
# after it. Four groups between dots are left to the form of addresses.
NUMBER = (r"(?![0-9]++(?:\.[0-9]++){3})\(?[0-9]++(?:[().-]{1,2}[0-9]++)*+\)?"
          r"(?=[.,;:!?)\]\"'>]*+(?![^\x20\x09-\x0D]))")
# What may identify someone without having one of the forms: such words in a row
# with four digits together, or any word that holds an "@" or four digits. A
# first word of nine digits is long enough for a number of its own.
IDENTIFIER = (r"(?<![^\x20\x09-\x0D])(?:(?=(?:[().-]*+[0-9]){9})" + NUMBER
              + r"|(?=(?:[\x20().-]{0,3}+[0-9]){4})" + NUMBER + r"(?:\x20" + NUMBER + ")*+"
              r"|(?:[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]|(?:[^\x20\x09-\x0D0-9]*+[0-9]){4})[^\x20\x09-\x0D]*+)")
CONTEXT_CHARS = 64
BLOCK = 512  # matches whose places are summed up together
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
MIN_INSTANCES = 5  # different identifiers that a pattern must have been seen with
CONFIDENCE = 0.8


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a digit string is a multiple of ten."""
    def term(i: Column, d: Column) -> Column:
        n = F.substr(d, F.length(d) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, n * 2 - F.when(n > 4, 9).otherwise(0)).otherwise(n)
    return let(digits, lambda d: F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), lambda s, i: s + term(i, d)) % 10 == 0)


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(12, 19), _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str, kind: str | None) -> Column:
    """``kind, start, end, value, before`` of all matches, in code points.

    The text between two matches and the matches themselves, in turn, make up
    the whole text, so their lengths give the places. Places are summed up in
    blocks, so that a text of very many matches does not copy its list for each.
    ``before`` ends where the match starts and reaches back ``CONTEXT_CHARS``,
    but not beyond the match before it.
    """
    def running(steps: Column, length, item) -> Column:
        """``item(place, step)`` of each step, and the place after the last."""
        start = F.struct(F.lit(0).alias("at"), F.filter(F.array(item(F.lit(0), F.get(steps, 0))), lambda _: F.lit(False)).alias("out"))
        return F.aggregate(steps, start, lambda s, x: F.struct(
            (s["at"] + length(x)).alias("at"), F.concat(s["out"], F.array(item(s["at"], x))).alias("out")))

    def placed(between: Column, found: Column) -> Column:
        steps = F.zip_with(F.slice(between, 1, F.size(found)), F.concat(F.array(F.lit("")), found), lambda b, last: F.struct(
            F.length(b).alias("gap"), F.right(F.concat(last, b), F.lit(CONTEXT_CHARS)).alias("before")))
        steps = F.zip_with(F.slice(steps, 1, F.size(found)), found, lambda x, m: F.struct(
            x["gap"].alias("gap"), F.length(m).alias("chars"), m.alias("value"), x["before"].alias("before")))
        blocks = let(steps, lambda all_steps: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")), lambda i: running(
                F.slice(all_steps, i * BLOCK + 1, BLOCK), lambda x: x["gap"] + x["chars"], lambda at, x: F.struct(
                    F.lit(kind).cast("string").alias("kind"), (at + x["gap"]).alias("start"), (at + x["gap"] + x["chars"]).alias("end"),
                    x["value"].alias("value"), x["before"].alias("before")))))
        return let(blocks, lambda parts: F.flatten(F.zip_with(parts, running(parts, lambda p: p["at"], lambda at, p: at)["out"], lambda p, at: F.transform(
            p["out"], lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end"),
                                         s["value"].alias("value"), s["before"].alias("before"))))))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(F.split(text, pattern), found)).otherwise(F.array().cast(SPANS)))


def base_spans(text: Column, kind: str) -> Column:
    """Spans of one of the ``KINDS``: leftmost matches that do not overlap and
    pass the kind's test. ``text`` must not be NULL."""
    may_hold = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
                "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")}[kind]
    return F.when(may_hold, F.filter(_spans(text, PATTERNS[kind], kind), lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPANS))


def email_spans(text: Column) -> Column:
    return base_spans(text, "email")


def _context(before: Column) -> Column:
    """The patterns of a span: the last word before it, and the last two, with
    letters lower-cased and digits as 0."""
    last = F.filter(F.split(F.regexp_replace(F.lower(before), "[0-9]", "0"), SPACE_RUN), lambda w: w != "")
    return let(last, lambda w: F.filter(F.array(F.try_element_at(w, F.lit(-1)), F.when(F.size(w) > 1, F.array_join(F.slice(w, -2, 2), " "))), lambda p: p.isNotNull()))


def _pattern_scores(links: DataFrame) -> DataFrame:
    """Patterns with their share of each kind, from ``pattern, instance, kind``.

    Instances with a fixed form are known to be of their kind. In each round a
    pattern scores the share of its instances that are known to be of a kind.
    One that has seen ``MIN_INSTANCES`` of them and scores ``CONFIDENCE`` makes
    its other instances known as well, which can lead to further patterns. The
    rounds end when nothing new becomes known.
    """
    of_kind = [F.coalesce(F.max(F.col("kind") == k), F.lit(False)).alias(k) for k in KINDS]
    links, before = links.groupBy("pattern", "instance").agg(*of_kind).checkpoint(), -1
    while True:
        known = links.agg(*[F.count_if(k) for k in KINDS]).first()
        patterns = links.groupBy("pattern").agg(*[F.avg(F.col(k).cast("double")).alias(f"{k}_share") for k in KINDS], F.count_if(F.greatest(*KINDS)).alias("known")) \
            .where(F.col("known") >= MIN_INSTANCES)
        if sum(known) == before:
            return patterns
        before = sum(known)
        marked = links.join(patterns, "pattern").groupBy("instance").agg(*[F.max(F.col(f"{k}_share") >= CONFIDENCE).alias(f"{k}_marked") for k in KINDS])
        links = links.join(marked, "instance", "left").select(
            "pattern", "instance", *[(F.col(k) | F.coalesce(f"{k}_marked", F.lit(False))).alias(k) for k in KINDS]).checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, found`` for every row: spans ``start, rank, end, kind``.

    ``base`` has the fixed forms, ``found`` further identifiers. Spans of fixed
    forms are the seeds: the one or two words before them become patterns,
    which are scored over the whole corpus together with all words and spaced numbers that
    look like identifiers. Patterns whose instances are nearly all of one kind
    then mark these as that kind. Both are sorted by start, then kind as in
    ``KINDS``. NULL texts count as empty. Repeated rows are treated alike, and
    further columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = read.select("*", F.concat(*[base_spans(text, k) for k in KINDS]).alias("forms"))
    overlap = lambda s: F.exists("forms", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    likely = F.when(text.rlike("[0-9@]"), F.filter(_spans(text, IDENTIFIER, None), lambda s: s["value"].rlike("@|(?:[^0-9]*+[0-9]){4}") & ~overlap(s))) \
        .otherwise(F.array().cast(SPANS))
    seen = F.transform(F.concat("forms", likely), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("instance"), _context(s["before"]).alias("patterns")))
    read = read.select("row", "doc_id", seen.alias("seen")).checkpoint()
    words = read.select("row", F.explode("seen").alias("s")).select("row", "s.*").withColumn("pattern", F.explode("patterns"))
    scores = _pattern_scores(words.select("pattern", "instance", "kind"))
    kind = F.coalesce(*[F.when(F.col(f"{k}_share") >= CONFIDENCE, F.lit(k)) for k in KINDS])
    trusted = scores.select("pattern", kind.alias("as_kind")).where("as_kind is not null")
    found = words.where("kind is null").join(trusted, "pattern").groupBy("row", "start", "end").agg(F.min("as_kind").alias("kind")) \
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))

    def ordered(spans: Column) -> Column:
        return F.sort_array(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return read.join(found, "row", "left").select(
        "doc_id", ordered(F.filter("seen", lambda s: s["kind"].isNotNull())).alias("base"),
        ordered(F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>"))).alias("found"))
