"""Version-gated Type-1 merge (upsert) of a source batch into a target table.

Decision per key, with matching by equality (NULL never matches unless
``null_safe``):

=========  ==============  ======================  ===============================
key in     source version  target version          result
=========  ==============  ======================  ===============================
source     any, even NULL  none                    insert, both audit times = run
target     none            any                     keep (there is no delete)
both       NULL            any                     keep
both       non-NULL        NULL or strictly older  update the listed columns, the
                                                   modified time = run
both       non-NULL        equal or newer          keep, even when content differs
=========  ==============  ======================  ===============================

Rows with NULL keys are split off before the join, so they never pile up in
the one shuffle partition that NULL hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions import is_newer, ts_literal
from casestar.operators.sizing import broadcast_if_small

INSERT = "insert"
UPDATE = "update"
SKIP_NULL_VERSION = "skip_null_version"
SKIP_NOT_NEWER = "skip_not_newer"


class MergeConflictError(RuntimeError):
    """Several source rows would update the same stored row."""


def _decision(in_target: Column, source_version: Column, target_version: Column) -> Column:
    return (
        F.when(in_target.isNull(), F.lit(INSERT))
        .when(source_version.isNull(), F.lit(SKIP_NULL_VERSION))
        .when(is_newer(source_version, target_version), F.lit(UPDATE))
        .otherwise(F.lit(SKIP_NOT_NEWER))
    )


def merge_pairs(target: DataFrame, source: DataFrame, *, key: str, version: str,
                carry: Sequence[str] = (), null_safe: bool = False) -> DataFrame:
    """Classify every source row against the stored rows it matches.

    Returns the source columns plus ``_target_version``, the target columns
    named in ``carry`` as ``_old_<name>``, and ``_decision``: insert, update,
    skip_null_version or skip_not_newer. A source row matching several stored
    rows appears once per pair. Only a narrow projection of the target is read.
    """
    narrow = target.select(
        F.col(key).alias("_t_key"),
        F.col(version).alias("_target_version"),
        *[F.col(c).alias(f"_old_{c}") for c in carry],
        F.lit(True).alias("_in_target"),
    )
    keyed = source.filter(F.col(key).isNotNull())
    pairs = keyed.join(narrow, keyed[key] == narrow["_t_key"], "left")
    unkeyed = source.filter(F.col(key).isNull())
    if null_safe:
        # A de-duplicated source has one NULL-key row at most. It goes to the
        # stored ones, which stay where they are.
        stored_null = narrow.filter(F.col("_t_key").isNull())
        same = lambda stored: unkeyed[key].eqNullSafe(stored["_t_key"])
        matched = stored_null.join(F.broadcast(unkeyed), same(stored_null)).select(*pairs.columns)
        one = stored_null.limit(1)
        null_pairs = matched.unionByName(_with_missing(unkeyed.join(F.broadcast(one), same(one), "left_anti"), narrow))
    else:
        null_pairs = _with_missing(unkeyed, narrow)
    both = pairs.unionByName(null_pairs)
    decided = both.withColumn(
        "_decision", _decision(F.col("_in_target"), F.col(version), F.col("_target_version"))
    )
    return decided.drop("_t_key", "_in_target")


def check_single_source_row(target: DataFrame, source: DataFrame, *, key: str,
                            null_safe: bool = False) -> None:
    """Raise ``MergeConflictError`` when a stored key occurs in several source rows."""
    repeated = source.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if not null_safe:
        repeated = repeated.filter(F.col(key).isNotNull())
    stored = target.select(key).filter(F.col(key).isNotNull() | F.lit(null_safe)).distinct()
    hit = repeated.join(stored, repeated[key].eqNullSafe(stored[key]), "left_semi")
    if not hit.isEmpty():
        sample = [r[0] for r in hit.limit(5).collect()]
        raise MergeConflictError(
            f"several source rows match one stored row for {key} in {sample!r}"
        )


def apply_changes(stored: DataFrame, updates: DataFrame, inserts: DataFrame, *, key: str, version: str,
                  update_columns: Sequence[str], run_ts: datetime, created: str = "created_ts", modified: str = "modified_ts",
                  small: bool | None = None) -> DataFrame:
    """``stored`` with newer versions taken from ``updates``, followed by ``inserts``.

    ``updates`` has one row at most for each key; a NULL key matches stored NULL
    keys. Stored rows meet a small set of updates where they lie, without a
    shuffle; ``small`` says whether the updates are such a set, where that is
    known. NULL keys have a join of their own, so that they never pile up in one
    task of a shuffled one.
    """
    run = ts_literal(run_ts)
    taken = [c for c in stored.columns if c in update_columns and c != modified]
    new = updates.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in taken])

    def updated(rows: DataFrame, new: DataFrame, same: Column) -> DataFrame:
        newer = is_newer(F.col(f"_new_{version}"), F.col(version))
        values = {c: F.col(f"_new_{c}") for c in taken} | {modified: run}
        return rows.join(new, same, "left").select(*[
            F.when(newer, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in stored.columns])

    keyed, unkeyed = stored.filter(F.col(key).isNotNull()), stored.filter(F.col(key).isNull())
    new_keyed, new_unkeyed = new.filter("_key is not null"), F.broadcast(new.filter("_key is null"))
    new_keyed = broadcast_if_small(new_keyed) if small is None else F.broadcast(new_keyed) if small else new_keyed
    return updated(keyed, new_keyed, keyed[key] == new_keyed["_key"]) \
        .unionByName(updated(unkeyed, new_unkeyed, unkeyed[key].eqNullSafe(new_unkeyed["_key"]))) \
        .unionByName(inserts.withColumns({created: run, modified: run}).select(*stored.columns))


def written_by_merge(pairs: DataFrame, *, key: str, version: str, columns: Sequence[str], source_columns: Sequence[str],
                     kept: Sequence[str], run_ts: datetime, created: str = "created_ts", modified: str = "modified_ts") -> DataFrame:
    """The rows, as they stand afterwards, that a merge inserts or updates, from its
    decision pairs alone; ``_replaces`` marks updated ones.

    Each stored row takes the newest source row of its key, which ``_line`` tells
    from others like it. ``kept`` columns keep the stored value, found as
    ``_old_<name>``.
    """
    run = ts_literal(run_ts)
    ties = [F.col(c).asc_nulls_last() for c in source_columns if c not in (key, version)]
    newest = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(), *ties, "_line")
    updates = pairs.filter(F.col("_decision") == UPDATE).withColumn("_rank", F.dense_rank().over(newest)).filter("_rank = 1")
    old = {c: F.col(f"_old_{c}") for c in kept} | {modified: run}
    return updates.select(*[old.get(c, F.col(c)).alias(c) for c in columns], F.lit(True).alias("_replaces")).unionByName(
        pairs.filter(F.col("_decision") == INSERT).withColumns({created: run, modified: run}).select(*columns, F.lit(False).alias("_replaces")))


def without_replaced(rows: DataFrame, updates: DataFrame, *, key: str, version: str) -> DataFrame:
    """``rows`` without those that an update replaced.

    An update takes every older row of its key, and only newer versions are taken.
    So what stands is no older than the newest of ``updates``. NULL keys are never
    updated.
    """
    newest = updates.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_newest"))
    keyed = rows.filter(F.col(key).isNotNull())
    stands = F.col("_newest").isNull() | (F.col(version) >= F.col("_newest"))
    return keyed.join(newest, keyed[key] == newest["_key"], "left").filter(stands).select(*rows.columns) \
        .unionByName(rows.filter(F.col(key).isNull()))


def upsert_newer(target: DataFrame, source: DataFrame, *, key: str, version: str,
                 update_columns: Sequence[str], run_ts: datetime,
                 created: str = "created_ts", modified: str = "modified_ts",
                 null_safe: bool = False) -> DataFrame:
    """All target rows after merging ``source`` by the version rule.

    ``source`` has one row for each key. ``target`` has its columns plus the
    audit columns ``created`` and ``modified``. Columns not in
    ``update_columns`` keep their stored value on an update.
    """
    stored = target.select(F.col(key).alias("_stored_key")).distinct()
    same = source[key].eqNullSafe(stored["_stored_key"]) if null_safe else source[key] == stored["_stored_key"]
    updates = source if null_safe else source.filter(F.col(key).isNotNull())
    return apply_changes(target, updates, source.join(stored, same, "left_anti"), key=key, version=version,
                         update_columns=update_columns, run_ts=run_ts, created=created, modified=modified)


def _with_missing(side: DataFrame, other: DataFrame) -> DataFrame:
    """Add the other side's columns as NULLs, as an outer join leaves them."""
    return side.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields])
