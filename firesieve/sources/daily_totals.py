"""Stored daily totals of log lines, updated load by load.

A load is what arrived on one UTC day.  The table folder holds ``lines``, a digest of
every line counted so far by its own day, and ``totals``, one row per load and day that
it added to.  Days that a load doesn't touch are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.session import scratch_path
from firesieve.sources.sinks import has_files

LINES = "digest string, denied boolean, day date"


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written there."""
    return spark.read.schema(schema).parquet(path) if has_files(spark, path) else spark.createDataFrame([], schema)


def add_loads(lines: DataFrame, table: str) -> None:
    """Add all loads in ``lines(recv_ts, ts, status, line)`` to ``table``, in order of arrival."""
    spark = lines.sparkSession
    path = scratch_path(spark, "loads")
    (lines.groupBy(F.to_date("recv_ts").alias("load_day"), F.to_date("ts").alias("day"), F.sha2("line", 256).alias("digest"))
     .agg(F.bool_or(F.coalesce(F.col("status") == "deny", F.lit(False))).alias("denied"))
     .write.partitionBy("load_day").parquet(path))
    loads = stored(spark, path, f"{LINES}, load_day date")
    # One row per load, with the few days that its lines are from.
    for row in loads.groupBy("load_day").agg(F.collect_set("day").alias("days")).orderBy("load_day").collect():
        add_load(loads.filter(F.col("load_day") == F.lit(row["load_day"])), row["load_day"], row["days"], table)


def add_load(load: DataFrame, load_day: dt.date, days: list[dt.date], table: str) -> None:
    """Count the lines of one load, distinct ``(day, digest, denied)``, that ``table`` doesn't have yet.

    The lines are stored before the totals.  A load that broke off in between is
    counted again in full, since its own lines don't count as known; a complete
    one changes nothing.
    """
    spark = load.sparkSession
    if has_files(spark, f"{table}/totals/load_day={load_day}"):
        return
    known = stored(spark, f"{table}/lines", f"{LINES}, load_day date").filter(
        F.col("day").isin(days) & (F.col("load_day") != F.lit(load_day)))
    target = f"{table}/lines/load_day={load_day}"
    (load.select("day", "digest", "denied").join(known, ["day", "digest"], "left_anti")
     .write.mode("overwrite").partitionBy("day").parquet(target))
    new = stored(spark, target, LINES).groupBy("day").agg(F.count("*").alias("added"), F.count_if("denied").alias("new_denied"))
    last = read_totals(spark, table).groupBy("day").agg(F.max_by(F.struct("lines", "denied"), "load_day").alias("last"))
    (new.join(last, "day", "left").select(
        "day", "added", (F.col("added") + F.coalesce("last.lines", F.lit(0))).alias("lines"),
        (F.col("new_denied") + F.coalesce("last.denied", F.lit(0))).alias("denied"))
     .coalesce(1).write.mode("overwrite").parquet(f"{table}/totals/load_day={load_day}"))


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Every published total: ``load_day, day, added, lines, denied``."""
    return stored(spark, f"{table}/totals", "day date, added bigint, lines bigint, denied bigint, load_day date").select(
        "load_day", "day", "added", "lines", "denied")
