"""Where jobs write the tables they produce.

Jobs that store data (collections, conformed tables, quarantine tables, commit
logs, stream checkpoints) need a folder every executor can reach.  On a cluster
that is the shared folder named by ``spark.checkpoint.dir``.  The library never
picks a folder itself: jobs fail with a clear message when none is named.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that store tables need a shared folder"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tripdrift/{job}/{uuid.uuid4().hex}"
