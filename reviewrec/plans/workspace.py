"""Where jobs write the tables they stage.

Written tables and checkpoints go under the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor can reach them and a lost
executor's work can be re-read rather than recomputed from the start. Each
run takes a new sub-folder and never removes anything.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("reviewrec")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output table ``name``; its path is logged."""
    folder = f"{shared_folder(spark)}/reviewrec/{name}-{uuid.uuid4().hex}"
    log.info("%s: %s", name, folder)
    return folder
