"""Snapshot publishing: the only sink of the inventory.

Parquet has no in-place update or delete, so every merge, rollback or export writes a
new snapshot folder ``<root>/<table>/<version>`` and never touches its input. Spark's
commit protocol moves task output into place only when the whole job commits and then
writes ``_SUCCESS``; a folder without that marker is not a published snapshot and is
ignored by readers.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_published(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def new_version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, table: str, version: str | None = None,
            partition_by: list[str] | None = None, sort_by: list | None = None) -> str:
    """Write ``df`` as a new complete snapshot and return its folder.

    The target must not exist: an existing snapshot is never overwritten.
    """
    path = f"{root.rstrip('/')}/{table}/{version or new_version()}"
    writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    if not is_published(spark, path):
        raise FileNotFoundError(f"{path} is not a complete snapshot")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def latest_snapshot(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest complete snapshot folder of ``table`` under ``root``, or None."""
    fs, hpath = _fs_and_path(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(hpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True)
    for name in names:
        candidate = f"{root.rstrip('/')}/{table}/{name}"
        if is_published(spark, candidate):
            return candidate
    return None


COMPLETE_MARKER = "_INVENTORY_COMPLETE"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Say that every table of an inventory folder has been written."""
    fs, marker = _fs_and_path(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker, False).close()


def write_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """A short text in a new file of an inventory folder."""
    fs, path = _fs_and_path(spark, f"{folder}/{name}")
    out = fs.create(path, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_note(spark: SparkSession, folder: str, name: str) -> str | None:
    """The text that ``write_note`` left, or None."""
    fs, path = _fs_and_path(spark, f"{folder.rstrip('/')}/{name}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_inventory(tables: dict[str, DataFrame], root: str, version: str | None = None) -> str:
    """Write a whole inventory (one ``<name>.parquet`` folder per table) as one snapshot.

    Tables are written one by one into a new version folder; a marker file is created
    only after every table has committed, so a stopped run leaves a folder that readers
    reject rather than a half-updated inventory.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    folder = f"{root.rstrip('/')}/inventory/{version or new_version()}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    mark_complete(spark, folder)
    return folder


def is_complete_inventory(spark: SparkSession, folder: str) -> bool:
    fs, marker = _fs_and_path(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    return bool(fs.exists(marker))


# A file in an increment folder naming the inventory folder it extends.
BASE_FILE = "_BASE"


def publish_increment(new_rows: dict[str, DataFrame], base: str, root: str, version: str | None = None) -> str:
    """Publish a merge as an increment: only the new rows of each table, plus a pointer to
    the inventory folder they extend.

    A merge adds rows and never changes stored ones, so nothing stored is copied: the
    cost follows the batch, not the inventory. Readers see a table as the union of its
    rows along the chain of increments (``inventory_parts``). The completeness marker is
    written last, so a stopped merge leaves a folder readers reject; recovering from it
    means ignoring it and merging again on the same base.
    """
    if not new_rows:
        raise ValueError("nothing to publish")
    spark = next(iter(new_rows.values())).sparkSession
    folder = f"{root.rstrip('/')}/inventory/{version or new_version()}"
    for name, df in new_rows.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    write_note(spark, folder, BASE_FILE, base.rstrip("/"))
    mark_complete(spark, folder)
    return folder


def inventory_parts(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Every folder holding rows of table ``name`` for the inventory at ``folder``: its own
    and those of the folders it extends, newest first."""
    parts, current, seen = [], folder.rstrip("/"), set()
    while current and current not in seen:
        seen.add(current)
        base = read_note(spark, current, BASE_FILE)
        if base is not None and not is_complete_inventory(spark, current):
            raise FileNotFoundError(f"{current} is an incomplete increment")
        fs, path = _fs_and_path(spark, f"{current}/{name}.parquet")
        if fs.exists(path):
            parts.append(f"{current}/{name}.parquet")
        current = base
    return parts
