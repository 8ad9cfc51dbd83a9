"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep the whole newest row of every key.

    The greatest ``version`` wins and a NULL version loses to any other; ties
    go to the smallest ``tie_break`` values in order, NULLs last. NULL keys form
    one group. Spark plans the ``row_number() == 1`` filter as a group limit on
    both sides of the shuffle, so a key holding a large share of the rows is cut
    to one row per input partition before it is shuffled.
    """
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
