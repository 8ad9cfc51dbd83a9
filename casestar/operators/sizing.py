"""Size checks that decide between a broadcast and a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side of a join, in bytes of its rows, that is shipped whole to every executor.
BROADCAST_BYTES = 256 * 1024 * 1024
# Rows take more memory than the compressed files that Spark's own estimate goes by.
UNPACKED = 16
UNKNOWN_BYTES = 1 << 62


def planned_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``, made without running anything.

    It is no less than the files that are read, since Spark takes all texts for
    short, and ``UNKNOWN_BYTES`` where rows do not come from files.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    if any(leaf.nodeName() == "LogicalRDD" for leaf in leaves):
        return UNKNOWN_BYTES
    return max(int(plan.stats().sizeInBytes()), sum(int(leaf.stats().sizeInBytes()) for leaf in leaves))


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes in memory."""
    size = F.lit(16 + 8 * len(df.columns))
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(f.name), F.lit(0))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
    return size.cast("long")


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df`` take ``max_bytes`` at most.

    Where Spark's estimate does not settle it, the rows are measured.
    """
    if planned_bytes(df) <= max_bytes // UNPACKED:
        return True
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` takes at most ``max_bytes``; above that the
    join is left to a shuffle and adaptive execution."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
