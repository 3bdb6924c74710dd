"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and switches joins to
# broadcast once runtime sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state and stored tables go below it. The setting is
    read from the session; a job fails rather than fall back to a folder on
    one machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/cinerank/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def dataset_store(spark: SparkSession, tables_root: str) -> str:
    """A stable folder of stored state for one input dataset.

    Jobs that append or stream keep their state here, so a rerun on the same
    input finds what earlier runs wrote and adds nothing twice.
    """
    import hashlib

    key = hashlib.sha1(tables_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cinerank/store/{key}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return the stored copy.

    Cuts the lineage, so a lost executor recomputes from the stored copy, and
    later steps that read the result several times compute it once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
