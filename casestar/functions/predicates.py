"""The version test shared by the silver and gold merges."""

from __future__ import annotations

from pyspark.sql import Column


def is_newer(source_version: Column, target_version: Column) -> Column:
    """True when the source has a version and the target has none or an older one."""
    return source_version.isNotNull() & (target_version.isNull() | (source_version > target_version))
