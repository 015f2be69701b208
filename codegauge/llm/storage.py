"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from codegauge.session import checkpoint_root, ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it from there.

    For results that several later steps read: a lost executor costs a reread,
    not the work before it.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in the shared folder; Spark may delete the files once nothing refers to them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
