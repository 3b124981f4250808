"""Session helpers: the shared checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in `spark.checkpoint.dir`.

    On a cluster, a session that names none gets an error: checkpoints must live on storage every
    executor can reach. Only a local-mode session (one machine, as in development and tests) that
    names none gets a fresh folder of its own in the machine's temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="run-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows even if executors are lost and stages
    are recomputed (for example after a sampled range partitioning).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
