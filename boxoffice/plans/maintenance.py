"""Scheduled maintenance jobs: ingest, integrity, reconciliation, table snapshots, exports
and the nightly dashboard refresh. Each writes under the cluster's shared folder and returns
a small DataFrame describing what it did (read back from what was written)."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import dashboards as dash
from boxoffice.operators import integrity
from boxoffice.plans.runtime import REPORT_CLOCK, job_dir
from boxoffice.sources import io
from boxoffice.sources.schemas import SCHEMAS, STATE_TABLES
from boxoffice.sources.tables import Tables


def _clock_tag(as_of: str) -> str:
    return "as_of=" + as_of.replace(" ", "T").replace(":", "")


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ingest of all twelve exports into one Parquet table each; a rerun replaces."""
    return io.load_tables(spark, folder, job_dir(spark, "load_tables"))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column rule violations of the ten state tables, written as a violations table."""
    findings = integrity.check_columns(Tables(spark, folder))
    path = job_dir(spark, "check_columns", "violations")
    findings.write.mode("overwrite").parquet(path)
    return spark.read.schema(findings.schema).parquet(path)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique(Tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(Tables(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly integrity job: writes the detailed findings, then each table split into
    ``<table>/quarantined=true`` (rows involved in any finding) and ``quarantined=false`` (the
    clean remainder) in one pass, and returns counts per (table, rule)."""
    t = Tables(spark, folder)
    base = job_dir(spark, "integrity_report")
    findings = integrity.integrity_findings(t)
    findings_path = os.path.join(base, "violations")
    findings.write.mode("overwrite").parquet(findings_path)
    written = spark.read.schema(findings.schema).parquet(findings_path)
    for name in STATE_TABLES:
        (integrity.flag_quarantined(t[name], name, written)
         .write.mode("overwrite").partitionBy("quarantined").parquet(os.path.join(base, "tables", name)))
    return integrity.summarize_findings(written)


def counter_drift(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.counter_drift(Tables(spark, folder))


def booking_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.booking_consistency(Tables(spark, folder))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the ten state tables, dated facts split by creation month."""
    return io.write_tables(Tables(spark, folder), job_dir(spark, "write_tables", "snapshot"))


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """The organizer dashboard as one JSON document per organizer, nulls kept."""
    board = dash.organizer_dashboard(Tables(spark, folder), REPORT_CLOCK)
    location = job_dir(spark, "export_json", _clock_tag(REPORT_CLOCK))
    return io.export_json(board, "organizer_id", location)


def refresh_dashboards(spark: SparkSession, folder: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Nightly refresh: compute the admin, organizer and attendee dashboards and write each as
    a table for the clock; a rerun for the same clock replaces them. Returns rows written."""
    t = Tables(spark, folder)
    base = job_dir(spark, "refresh_dashboards", _clock_tag(as_of))
    boards = {
        "admin": dash.admin_dashboard(t, as_of),
        "organizer": dash.organizer_dashboard(t, as_of),
        "attendee": dash.attendee_dashboard(t, as_of),
    }
    counts = []
    for name, df in boards.items():
        path = os.path.join(base, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("dashboard"), "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def complete_tables(spark: SparkSession, exports: dict[str, DataFrame], as_of: str = REPORT_CLOCK) -> DataFrame:
    """Load sparse exports: write each table with its full schema, absent columns filled with the
    database's defaults. Returns each absent column with its default as text and the rows filled."""
    filled = []
    for name, rows in exports.items():
        path = job_dir(spark, "complete_tables", name)
        integrity.apply_defaults(rows, name, as_of).write.mode("overwrite").parquet(path)
        absent = [c for c in SCHEMAS[name].names if c not in rows.columns]
        if absent:
            values = F.array(*[F.struct(F.lit(c).alias("column_name"), integrity.default_value(name, c, as_of).cast("string")
                                        .alias("value")) for c in absent])
            filled.append(spark.read.schema(SCHEMAS[name]).parquet(path).agg(F.count(F.lit(1)).alias("rows_filled"))
                          .select(F.lit(name).alias("table_name"), F.inline(values), "rows_filled"))
    return reduce(DataFrame.unionByName, filled).select("table_name", "column_name", "value", "rows_filled")
