"""Persisting a version-gated merge into a partitioned table.

Only the partitions that the merge changes are rewritten: the partitions of
inserted rows, and the old and new partitions of updated rows (a revised case
can change month). A case may sit in any partition, so the decisions read a
narrow key, version and partition projection of the whole table, which a small
delivery cuts to its own keys before anything is shuffled. The rewrite reads
only the affected partitions.

Where merges follow one another, even that writes most of the table each time,
as a small delivery has rows of nearly every partition. Such merges can keep
what they change apart, and partitions are rewritten once that has grown.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.functions import ts_literal
from casestar.operators.latest import latest_per_key
from casestar.operators.merge import INSERT, UPDATE, apply_changes, merge_pairs, written_by_merge
from casestar.operators.sizing import BROADCAST_BYTES, fits_broadcast, row_bytes
from casestar.sources.store import PartitionedTable, PartitionValues, partition_filter


@dataclass
class MergeOutcome:
    """What one merge did; ``run_ts`` is the modified time of all it wrote."""

    run_ts: datetime
    decisions: dict[str, int] = field(default_factory=dict)
    affected: list[PartitionValues] = field(default_factory=list)
    emptied: list[PartitionValues] = field(default_factory=list)
    apart: str | None = None  # name of the changes, if they are kept apart

    def written_rows(self, table: PartitionedTable, modified: str = "modified_ts") -> DataFrame:
        """The rows that this merge inserted or updated, read from the partitions
        it changed. Rows that carried its run time before are among them, unless the
        changes are kept apart."""
        if self.apart:
            return table.read_changes(self.apart)
        return table.read().filter(partition_filter(table.partition_by, self.affected)).filter(F.col(modified) == ts_literal(self.run_ts))

    @property
    def inserted(self) -> int:
        return self.decisions.get(INSERT, 0)

    @property
    def updated(self) -> int:
        return self.decisions.get(UPDATE, 0)


def merge_into_table(table: PartitionedTable, source: DataFrame, *, key: str, version: str,
                     update_columns: Sequence[str], run_ts: datetime, null_safe: bool = False,
                     carry: Sequence[str] = (), label: str = "",
                     on_swapped: Callable[[PartitionValues], None] | None = None,
                     on_pairs: Callable[[DataFrame], None] | None = None, apart: bool = False,
                     source_stored: bool = False) -> MergeOutcome:
    """Merge ``source`` into ``table`` by the version rule and persist it.

    Every stored row appears once afterwards. When several source rows share
    a stored key, the newest of them (ties broken on the other columns)
    decides the update; unmatched source rows are all inserted.
    A swap that an earlier run left half done is finished first.

    ``carry`` names extra stored columns to keep on the decision pairs (as
    ``_old_<name>``) for ``on_pairs``, which sees the classified pairs before
    anything is written.

    With ``apart``, for merges by plain equality, the changes may be kept beside
    the partitions while they are few; no partition is emptied then.

    ``source_stored`` says that ``source`` comes from files as it is, so that reading
    it again costs less than keeping it in memory.
    """
    pcols = table.partition_by
    table.finish_pending()
    columns, stored = source.columns, table.schema.fieldNames()
    apart = apart and not null_safe
    # What an update leaves as it is, so that the pairs tell the whole new row.
    kept = [c for c in stored if c not in (key, "modified_ts", *update_columns)] if apart else []
    if apart:
        source = source.withColumn("_line", F.monotonically_increasing_id())
    if not source_stored:
        source = source.cache()
    found = f"{table.path}/_staging/pairs-{uuid.uuid4().hex[:12]}"
    try:
        try:
            delivered = source.select(F.col(key).alias("_delivered")).distinct()
            same = F.col(key).eqNullSafe(F.col("_delivered")) if null_safe else F.col(key) == F.col("_delivered")
            # Few keys cut the stored rows where they lie. Many would take a shuffle
            # of their own, and the join with the source does that work anyway.
            few = fits_broadcast(delivered)
            stored_rows = table.read(lambda rows: rows.join(F.broadcast(delivered), same, "left_semi")) if few else table.read()
            # One row per source row and stored row it meets. They are stored, packed by
            # column, and each later step reads the columns that it needs.
            pairs = merge_pairs(stored_rows, source, key=key, version=version,
                                carry=list(dict.fromkeys([*pcols, *carry, *kept])), null_safe=null_safe)
            pairs.write.parquet(found)
        finally:
            if not source_stored:
                source.unpersist()
        pairs = table.spark.read.schema(pairs.schema).parquet(found)
        if on_pairs is not None:
            on_pairs(pairs)
        # One small aggregate gives both the decision counts and the affected
        # partitions: new partitions of written rows, old ones of updated rows.
        new, old = (F.struct(*[F.col(prefix + p).alias(p) for p in pcols]) for prefix in ("", "_old_"))
        places = F.when(F.col("_decision") == UPDATE, F.array(new, old)).otherwise(F.array(new))
        decisions: dict[str, int] = {}
        affected: dict[PartitionValues, None] = {}
        update_bytes = new_bytes = 0
        sized = pairs.select("_decision", row_bytes(pairs).alias("bytes"), F.posexplode(places).alias("i", "place"))
        for r in sized.groupBy("_decision", "i", "place").agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).collect():
            if r["i"] == 0:
                decisions[r["_decision"]] = decisions.get(r["_decision"], 0) + r["rows"]
                update_bytes += r["bytes"] if r["_decision"] == UPDATE else 0
                new_bytes += r["bytes"] if r["_decision"] in (INSERT, UPDATE) else 0
            if r["_decision"] in (INSERT, UPDATE):
                affected[tuple(r["place"])] = None
        outcome = MergeOutcome(run_ts=run_ts, decisions=decisions, affected=list(affected))
        if not affected:
            table.record_commit(label)
            return outcome
        if apart and table.keeps_apart(new_bytes):
            rows = written_by_merge(pairs, key=key, version=version, columns=stored, source_columns=columns, kept=kept, run_ts=run_ts)
            outcome.apart = table.add_changes(rows, outcome.affected, label=label)
            return outcome
        # The partitions that are rewritten take in what was kept apart before.
        folded = table.change_sets()
        outcome.affected = list(dict.fromkeys([*outcome.affected, *table.changed_places()]))
        # Inserts are taken once each (repeats kept); of the updates of one key the
        # newest, so a stored row is rewritten once however many share its key.
        changed = pairs.select("_decision", *columns)
        ties = [c for c in columns if c not in (key, version)]
        updates = latest_per_key(changed.filter(F.col("_decision") == UPDATE), [key], version, ties)
        rows = apply_changes(table.read().filter(partition_filter(pcols, outcome.affected)), updates, changed.filter(F.col("_decision") == INSERT),
                             key=key, version=version, update_columns=update_columns, run_ts=run_ts, small=update_bytes <= BROADCAST_BYTES)
        outcome.emptied = table.replace_partitions(rows, outcome.affected, label=label, on_swapped=on_swapped, new_bytes=new_bytes,
                                                   folded=folded)
        return outcome
    finally:
        if table.fs.exists(found):
            table.fs.delete(found)
