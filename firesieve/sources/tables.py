"""Parquet tables of the firewall and alerting data model.

``read_table`` is the single entry used by the jobs: it reads one table from a
folder holding ``<name>.parquet`` and leaves projection and filters to Catalyst,
which pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fw_lines", "fw_devices", "state_rows", "alert_events", "forward_requests",
    "alert_mail", "unread_polls", "alert_recipients",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
