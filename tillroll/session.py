"""Where jobs keep their working tables, and reading the input tables.

Work that must outlive a task (staging, the warehouse of a run, progress
logs, stream checkpoints) goes under the shared folder the cluster names in
spark.checkpoint.dir, which every executor can reach. Only when that setting is
absent, and everything runs on this machine (a local session, as in tests), is
a fresh local folder used; a cluster without a shared folder is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local folder
    only when a session on one machine has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once as a table in the shared checkpoint folder
    and read back. Later steps restart from there when executors are lost, and
    Spark knows its size, so a join sends a small table to all tasks."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as <tables_dir>/<name>.parquet."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

