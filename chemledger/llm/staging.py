"""Tables written once to the shared folder, so later steps re-read instead of recomputing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chemledger.session import checkpoint_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """Name of a new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def stage(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Lost executors re-read the files, and every reader sees the same rows.
    """
    folder = new_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
