"""Session-level helpers: where jobs keep their intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Jobs write their stored tables, streaming checkpoints and lineage cuts
    below it, so every executor must be able to read it; a session without the
    setting (or a folder given to ``SparkContext.setCheckpointDir``) is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share; "
                           "stored tables and checkpoints are written there")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder below the checkpoint root for job ``name``.

    With ``fresh=True`` a new unique sub-folder is returned, so separate runs
    never share state.
    """
    base = f"{checkpoint_root(spark)}/offerlytics/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate table in several branches
    (ranks, quantiles, joins back to the rows): the table is computed once
    instead of once per branch, and a lost executor re-reads the copy rather
    than recomputing its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
