"""Where jobs write: a shared folder named by the cluster, never a machine-local one."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.boxoffice.outputDir"

# The reporting clock of the scheduled jobs: the first instant after the exported activity
# window (activity in the exports runs to the end of 2026-09-30 UTC).
REPORT_CLOCK = "2026-10-01 00:00:00"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.boxoffice.outputDir`` if set, else the folder
    named by ``spark.checkpoint.dir``. A session without executors of its own may do without and
    then writes to Spark's warehouse folder."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    named = spark.sparkContext.getCheckpointDir()
    if not named and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"name a folder that all executors reach in {OUTPUT_DIR_CONF} or spark.checkpoint.dir")
    return named or spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A deterministic output folder for ``job`` under the shared folder; a rerun with the
    same parts replaces what the previous run wrote there."""
    return os.path.join(shared_dir(spark), "boxoffice", job, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint directory at the shared folder when it has none,
    so ``DataFrame.checkpoint`` cuts lineage into reliable storage."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = os.path.join(shared_dir(spark), "boxoffice", "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and return a frame reading it:
    later stages reuse the result instead of re-running its plan, a lost executor does not
    send recomputation back to the sources, and the plans built on it stay small."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
