"""Where jobs keep the tables, checkpoints and sinks they write.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint`` uses), so that streaming
checkpoints and written tables survive the loss of any executor or of the
driver host.  Only a local session may lack the setting; it gets a private
temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comanda-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_area(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; each run gets its own."""
    return f"{shared_root(spark)}/comanda/{job}-{uuid.uuid4().hex[:12]}"
