"""Registering stored tables in the session catalog under a namespace."""

from __future__ import annotations

from pyspark.sql import SparkSession

from casestar.sources.store import PartitionedTable


def table_location(spark: SparkSession, full_name: str) -> str:
    """Where the catalog's table keeps its data."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").filter("col_name = 'Location'").collect()
    return rows[-1]["data_type"]


def register_table(spark: SparkSession, namespace: str, name: str, table: PartitionedTable) -> str:
    """Create ``namespace`` when missing, and ``namespace.name`` for the stored table.

    The entry is external, so dropping it never deletes files. A table of that
    name that keeps its data anywhere else is left alone, and ValueError raised.
    From now on ``table`` keeps the entry's partitions in step with its changes,
    so that readers by name see each partition whole at any time.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    full = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        held = table_location(spark, full)
        if table.fs.qualified(held) != table.fs.qualified(table.path):
            raise ValueError(f"{namespace}.{name} is another table, with its data in {held}")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        parts = ", ".join(f"`{p}`" for p in table.partition_by)
        partitioned = f" PARTITIONED BY ({parts})" if parts else ""
        spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet{partitioned} LOCATION '{table.path}'")
    if table.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full} SYNC PARTITIONS")
    table.name = full
    return f"{namespace}.{name}"
