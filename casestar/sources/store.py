"""Partitioned Parquet tables that are changed one partition at a time.

Plain Parquet has no transaction log, so a merge persists by rewriting only the
partitions it touches:

1. the new content of every affected partition is written to
   ``<table>/_staging/<run>/``;
2. a manifest listing those partitions, and which of them end up empty, is
   written to ``<table>/_pending/<run>.json``;
3. each affected partition directory is swapped: the old one moves to
   ``<table>/_trash/<run>/``, the staged one takes its place, and a partition
   left without rows is simply moved out;
4. staging, trash and manifest are removed.

Every step of the swap can be repeated, so a run that stopped part-way is
finished by :meth:`PartitionedTable.finish_pending` on the next start. Spark
ignores folders starting with ``_`` when it reads the table, and untouched
partitions keep their files. The swap of one partition is two renames; a
reader that lists the folder between them misses that partition. Readers of a
table in the catalog do not: the partition's entry points to a folder with all
of its rows at every step, the new ones or, for a moment, the old ones.

A small merge whose rows belong to many partitions would write nearly the whole
table again. A table with a key and a version can keep such changes apart, each
merge's rows in a folder of ``<table>/_changes/``. :meth:`PartitionedTable.read`
leaves out the rows that they replace, and the next rewrite, at the latest
:meth:`PartitionedTable.fold_changes`, takes them into the partitions.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestar.operators.merge import without_replaced
from casestar.operators.sizing import planned_bytes
from casestar.sources.files import FileSystem

SMALL_WRITE = 64 * 1024 * 1024  # bytes that one task can write whole, should a single partition have them all
PACKED = 8  # times less room that rows take in files than in memory
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PartitionValues = tuple


def partition_path(names: Sequence[str], values: PartitionValues) -> str:
    parts = []
    for n, v in zip(names, values):
        parts.append(f"{n}={NULL_PARTITION if v is None else v}")
    return "/".join(parts)


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_filter(names: Sequence[str], values: Sequence[PartitionValues]) -> Column:
    """A filter matching the given partitions, NULL equal to NULL.

    It is a plain predicate on partition columns, so the scan prunes every
    other partition. It is written as one SQL expression, which keeps a list
    of many partitions cheap to build.
    """
    terms = []
    for vals in values:
        parts = [f"`{n}` IS NULL" if v is None else f"`{n}` = {_sql_literal(v)}" for n, v in zip(names, vals)]
        terms.append("(" + " AND ".join(parts) + ")")
    return F.expr(" OR ".join(terms) if terms else "false")


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_by``.

    With ``key`` and ``version`` columns it can keep the changes of merges apart.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str],
                 key: str | None = None, version: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.key, self.version = key, version
        self.fs = FileSystem(spark, self.path)
        self.name: str | None = None  # of its entry in the catalog, if it has one

    # -- reading ---------------------------------------------------------
    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def _partition_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def read(self, cut: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """All rows, columns in schema order (partition values parsed by the schema).

        ``cut`` may drop rows by their key. It is applied before rows are compared
        with the changes kept apart, so that few keys cost little.
        """
        sets = self.change_sets()
        if not sets:
            return cut(self._partition_rows())
        changes = self._changes(sets)
        rows = self._partition_rows().unionByName(changes.drop("_replaces"))
        return without_replaced(cut(rows), cut(changes.filter("_replaces")), key=self.key, version=self.version)

    def change_sets(self) -> list[str]:
        """Names of the merges whose changes are kept apart from the partitions."""
        return self.fs.list_dirs(f"{self.path}/_changes")

    def _changes(self, sets: Sequence[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("_replaces", T.BooleanType(), True)])
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/_changes/{s}" for s in sets])

    def read_changes(self, name: str) -> DataFrame:
        """The rows that one merge wrote apart."""
        return self._changes([name]).drop("_replaces")

    def changed_places(self) -> list[PartitionValues]:
        """The partitions that changes kept apart enter or leave."""
        found = [json.loads(self.fs.read_text(f"{self.path}/_changes/{s}/_places.json")) for s in self.change_sets()]
        return list(dict.fromkeys(tuple(p) for places in found for p in places))

    def _changes_bytes(self) -> int:
        return sum(size for s in self.change_sets() for _, size in self.fs.list_files(f"{self.path}/_changes/{s}"))

    def keeps_apart(self, new_bytes: int) -> bool:
        """Whether changes that take ``new_bytes`` in memory are better kept apart:
        with those before, they come to less than half of the partitions. Readers
        of the catalog's entry see partitions only, so such a table keeps none."""
        if self.key is None or self.name is not None:
            return False
        return self._changes_bytes() + new_bytes // PACKED <= planned_bytes(self._partition_rows()) // 2

    def partitions(self) -> list[PartitionValues]:
        """Partition values present on storage (directories holding data)."""
        out: list[PartitionValues] = []

        def walk(prefix: str, depth: int, acc: tuple) -> None:
            if depth == len(self.partition_by):
                if self.fs.list_files(prefix):
                    out.append(acc)
                return
            name = self.partition_by[depth]
            for d in self.fs.list_dirs(prefix):
                if not d.startswith(name + "="):
                    continue
                raw = d.split("=", 1)[1]
                walk(f"{prefix}/{d}", depth + 1, acc + (self._parse(depth, raw),))

        walk(self.path, 0, ())
        return out

    def _stored_bytes(self, partitions: Sequence[PartitionValues]) -> int:
        """Bytes of the data files in ``partitions``."""
        return sum(size for p in partitions for _, size in self.fs.list_files(f"{self.path}/{partition_path(self.partition_by, p)}"))

    def _parse(self, depth: int, raw: str):
        if raw == NULL_PARTITION:
            return None
        dtype = self.schema[self.partition_by[depth]].dataType
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
            return int(raw)
        return raw

    # -- writing ---------------------------------------------------------
    def _write(self, df: DataFrame, path: str, mode: str = "overwrite", presorted: bool = False,
               bytes_known: int | None = None) -> None:
        # Rebalance keeps each partition's rows together in few tasks while
        # adaptive execution splits a partition that holds a large share.
        # Few rows in many partitions are many small files, which tasks share.
        rows = df.select(*self.schema.fieldNames())
        if not presorted and bytes_known is not None and bytes_known <= SMALL_WRITE:
            rows = rows.repartition(self.spark.sparkContext.defaultParallelism, *self.partition_by)
        elif not presorted:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode(mode).partitionBy(*self.partition_by).parquet(path)

    def create(self, df: DataFrame) -> None:
        """Write the whole table (first load): all rows, partitioned.

        The rows are written beside the table's folder, which then appears in
        one rename; a stopped first load leaves no table behind.
        """
        if self.fs.exists(self.path) and (self.fs.list_dirs(self.path) or self.fs.list_files(self.path)):
            raise FileExistsError(f"{self.path} already holds a table")
        parent, name = self.path.rsplit("/", 1)
        staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
        self._write(df, staging, bytes_known=planned_bytes(df))
        if self.fs.exists(self.path):
            self.fs.delete_empty(self.path)
        self.fs.rename(staging, self.path)

    def create_empty(self) -> None:
        """An empty table, so that later merges have a target."""
        self.fs.mkdirs(self.path)

    def append(self, df: DataFrame) -> None:
        self._write(df, self.path, mode="append")

    def add_changes(self, rows: DataFrame, places: Sequence[PartitionValues], label: str = "") -> str:
        """Keep ``rows`` apart from the partitions and return the name they go by.

        ``_replaces`` tells which of them stand for older rows of their key. ``places``
        are the partitions that rows enter or leave.
        """
        run = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_staging/{run}"
        rows.select(*self.schema.fieldNames(), "_replaces").hint("rebalance").write.parquet(staging)
        self.fs.write_text(f"{staging}/_places.json", json.dumps([list(p) for p in places]))
        manifest = {"run": run, "label": label, "partitions": [], "apart": True}
        self.fs.write_text(f"{self.path}/_pending/{run}.json", json.dumps(manifest))
        self._swap(manifest)
        return run

    def fold_changes(self) -> None:
        """Write the changes kept apart into their partitions."""
        self.finish_pending()
        places, sets = self.changed_places(), self.change_sets()
        if sets:
            self.replace_partitions(self.read().filter(partition_filter(self.partition_by, places)), places, label=None,
                                    new_bytes=self._changes_bytes(), folded=sets)

    def replace_partitions(self, rows: DataFrame, affected: Sequence[PartitionValues], label: str | None = "",
                           on_swapped: Callable[[PartitionValues], None] | None = None,
                           presorted: bool = False, new_bytes: int = 0, folded: Sequence[str] = ()) -> list[PartitionValues]:
        """Make ``rows`` the whole content of the ``affected`` partitions.

        ``new_bytes`` is about what they take beyond the partitions' present files.

        ``rows`` must hold only rows of those partitions; an affected partition
        without rows is removed. Returns the partitions left empty. ``folded`` names
        the changes kept apart that ``rows`` now contain. No label, no commit note.
        """
        run = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_staging/{run}"
        affected = list(dict.fromkeys(tuple(a) for a in affected))
        self._write(rows, staging, presorted=presorted, bytes_known=self._stored_bytes(affected) + new_bytes)
        staged = {p for p in PartitionedTable(self.spark, staging, self.schema, self.partition_by).partitions()}
        manifest = {
            "run": run,
            "label": label,
            "partitions": [{"values": list(p), "staged": p in staged} for p in affected],
            "folded": list(folded),
        }
        self.fs.write_text(f"{self.path}/_pending/{run}.json", json.dumps(manifest))
        self._swap(manifest, on_swapped)
        return [p for p in affected if p not in staged]

    def _swap(self, manifest: dict, on_swapped: Callable[[PartitionValues], None] | None = None) -> None:
        run = manifest["run"]
        for entry in manifest["partitions"]:
            values = tuple(entry["values"])
            rel = partition_path(self.partition_by, values)
            target = f"{self.path}/{rel}"
            staged = f"{self.path}/_staging/{run}/{rel}"
            trash = f"{self.path}/_trash/{run}/{rel}"
            if entry["staged"]:
                if self.fs.exists(staged):
                    if self.fs.exists(target):
                        self._point(values, staged)
                        self.fs.rename(target, trash)
                    if self.fs.exists(trash):
                        self._point(values, trash)
                    self.fs.rename(staged, target)
                self._point(values, target)
            else:
                self._point(values, None)
                if self.fs.exists(target):
                    self.fs.rename(target, trash)
            if on_swapped is not None:
                on_swapped(values)
        if manifest.get("apart") and self.fs.exists(f"{self.path}/_staging/{run}"):
            self.fs.rename(f"{self.path}/_staging/{run}", f"{self.path}/_changes/{run}")
        for name in manifest.get("folded", []):
            if self.fs.exists(f"{self.path}/_changes/{name}"):
                self.fs.rename(f"{self.path}/_changes/{name}", f"{self.path}/_trash/{run}/_changes/{name}")
        self._prune_empty_parents()
        if manifest.get("label", "") is not None:
            self.record_commit(manifest.get("label", ""), run)
        for folder in (f"{self.path}/_trash/{run}", f"{self.path}/_staging/{run}"):
            if self.fs.exists(folder):
                self.fs.delete(folder)
        self.fs.delete(f"{self.path}/_pending/{run}.json")

    def _point(self, values: PartitionValues, folder: str | None) -> None:
        """Let the catalog's entry of a partition name ``folder``, or drop it."""
        if self.name is None:
            return
        which = "PARTITION (" + ", ".join(f"`{n}` = {'null' if v is None else _sql_literal(v)}" for n, v in zip(self.partition_by, values)) + ")"
        if folder is None:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {which}")
        else:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {which} LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {self.name} {which} SET LOCATION '{folder}'")

    def _prune_empty_parents(self) -> None:
        """Remove partition folders of the outer columns that lost every child."""
        if len(self.partition_by) < 2:
            return
        name = self.partition_by[0]
        for d in self.fs.list_dirs(self.path):
            if d.startswith(name + "=") and not self.fs.list_dirs(f"{self.path}/{d}") \
                    and not self.fs.list_files(f"{self.path}/{d}"):
                self.fs.delete(f"{self.path}/{d}")

    def record_commit(self, label: str, run: str | None = None) -> None:
        """Note that the run named ``label`` has taken full effect.

        Written before a swap's manifest is removed, so a run is either still
        pending or committed; a replay uses the notes to resume.
        """
        run = run or uuid.uuid4().hex[:12]
        folder = f"{self.path}/_commits"
        existing = [n for n, _ in self.fs.list_files(folder) if n.endswith(f"-{run}.json")]
        name = existing[0] if existing else f"{time.time_ns():020d}-{run}.json"
        self.fs.write_text(f"{folder}/{name}", json.dumps({"run": run, "label": label}))

    def commits(self) -> list[str]:
        """Labels of the runs that took full effect, oldest first."""
        folder = f"{self.path}/_commits"
        return [json.loads(self.fs.read_text(f"{folder}/{n}"))["label"]
                for n, _ in self.fs.list_files(folder) if n.endswith(".json")]

    def pending(self) -> list[dict]:
        """Manifests of swaps that started and did not finish."""
        folder = f"{self.path}/_pending"
        out = []
        for name, _ in self.fs.list_files(folder):
            if name.endswith(".json"):
                out.append(json.loads(self.fs.read_text(f"{folder}/{name}")))
        return out

    def finish_pending(self) -> list[str]:
        """Complete every interrupted swap; returns their labels."""
        labels = []
        for manifest in self.pending():
            self._swap(manifest)
            labels.append(manifest.get("label") or "")
        return labels
