"""Session defaults and the shared working folder.

Jobs that must leave durable state behind (streaming checkpoints, counter
tables, per-batch deltas, archives) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so state
survives the loss of any one of them.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, named by ``spark.checkpoint.dir``.

    A session on one machine (master ``local``) that names none gets a fresh temporary
    folder. On a cluster the setting is required, as executors share no other folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/logflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a result that several branches of a
    job read: a reliable checkpoint in the shared folder, which outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
