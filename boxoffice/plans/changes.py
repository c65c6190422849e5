"""Running a bulk change: write its outcomes and changed tables, never over an input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators.changes import Change
from boxoffice.plans.runtime import job_dir


def run_change(spark: SparkSession, job: str, change: Change, location: str | None = None) -> DataFrame:
    """Write ``outcomes``, the new state of each changed table and the appended rows under
    ``location`` (default: the job's folder in the shared work area; a rerun replaces it) and
    return the outcomes read back from what was written."""
    out = location or job_dir(spark, job, "latest")
    path = os.path.join(out, "outcomes")
    change.outcomes.write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    for name, df in change.tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, "tables", name))
    for name, df in change.appended.items():
        df.write.mode("overwrite").parquet(os.path.join(out, "appended", name))
    return outcomes
