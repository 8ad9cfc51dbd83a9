"""Text helpers that several corpus operators share.

A word is a run of characters other than the space and U+0009..U+000D.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.coalesce(F.filter(F.split(text, SPACE_RUN), lambda w: w != ""), F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.

    Plain ASCII text takes the fast built-in; ``lower`` would also change
    letters beyond A-Z, so other text is translated letter by letter.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def strip_spaces(text: Column) -> Column:
    """``text`` without spaces and U+0009..U+000D at both ends."""
    return F.btrim(text, F.lit(SPACES))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Spark may copy a column's expression to every place that uses it; inside a
    lambda that would repeat the work for each element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def join_by_row(docs: DataFrame, values: DataFrame, key: Sequence[str]) -> DataFrame:
    """``docs`` with the columns of ``values``, one row for each row of ``values``.

    ``values`` has the columns ``key`` and ``text_hash``, which name a row by
    its content, once each. Rows of ``docs`` that repeat such a name are
    interchangeable and joined once; only tables that hold some pay for
    finding them. Added columns start with an underscore.
    """
    named = docs.withColumn("_text_hash", F.xxhash64("text"))
    repeated = named.groupBy(*key, "_text_hash").count().where("count > 1").limit(1).count()
    if repeated:
        named = named.dropDuplicates([*key, "_text_hash"])
    values = values.toDF(*[f"_other_{c}" if c in key or c == "text_hash" else c for c in values.columns])
    same = F.col("_text_hash") == F.col("_other_text_hash")
    for c in key:
        same = same & named[c].eqNullSafe(values[f"_other_{c}"])
    return named.join(values, same)
