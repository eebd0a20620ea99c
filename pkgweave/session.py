"""Session helpers: shared scratch folders and lineage cuts.

Iterative jobs (include resolution, graph closure, level-wise mining) cut their lineage every
round. They do so with reliable ``DataFrame.checkpoint`` or with tables written under the
shared folder the cluster names in ``spark.checkpoint.dir``, so a lost executor never loses
a round's state. A cluster session without that setting is an error; only a local-mode
session, whose executors share one machine, gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs on one machine, so a fresh local folder is shared by all
        # its executors; cluster sessions must name shared storage instead.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pkgweave-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative and streaming jobs need a shared "
            "folder for their state; set it on the session or with SparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/pkgweave-{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    Unlike a checkpoint, whose size estimate is that of its plan, the table has its real size. Loops
    that join their own results should use it: estimates of joins multiply from round to round.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
