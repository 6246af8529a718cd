"""Session helpers: the shared checkpoint folder and a session for command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor shares. Only a
    local session without the setting gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="digestry-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where several outputs of one job reuse an expensive intermediate:
    a lost executor then re-reads the checkpoint instead of recomputing it.
    """
    if getattr(df, "_is_checkpoint", False):
        return df
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    saved._is_checkpoint = True
    return saved


def local_session(app: str = "digestry", cores: str = "*") -> SparkSession:
    """A local session for command-line runs and notebooks."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())
