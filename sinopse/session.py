"""Spark session helpers: a session tuned for the indicator workload, and the
shared folder where jobs write tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic, UTC wall-clock timestamps,
# adaptive execution (coalescing, skew splitting, runtime broadcast choice).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "sinopse", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the defaults above; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sinopse-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for a job's own tables.

    With ``fresh`` the path ends in a new unique name, so runs never share
    or clean up each other's output.
    """
    path = os.path.join(checkpoint_root(spark), "sinopse", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used where one frame feeds several branches of a plan (or is counted and
    then joined): every branch reads the written rows, so the lineage behind
    them (typically a merge of the whole history) runs once, and a lost
    executor re-reads files instead of recomputing that lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
