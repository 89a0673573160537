"""Loading folders of plain-text log files, each file once.

A table folder holds ``lines`` (the typed log table), ``quarantine`` (lines that
failed a parse check, with file and reason) and ``files``, the ledger with one row
per loaded file.  A load writes the ledger last; lines of a load that the ledger
doesn't name, left by a job that broke off, are never read.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.operators import parse
from firesieve.session import use_utc
from firesieve.sources.lines import scan_log_lines
from firesieve.sources.sinks import read_if_exists

STATISTICS = ("lines", "bad", "first_ts", "last_ts")


def new_files(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The files below ``folder`` that the ledger doesn't have, as URLs; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    # The rows of a local file name it with one slash, the list with three.
    files = [re.sub("^file:/+", "file:/", file) for file in files]
    ledger = read_if_exists(spark, f"{table}/files")
    if ledger is None:
        return files
    return [row["file"] for row in spark.createDataFrame([(f,) for f in files], "file string").join(
        ledger.select("file"), "file", "left_anti").collect()]


def load_log_files(spark: SparkSession, folder: str, table: str) -> int:
    """Add the lines of all new files below ``folder`` to ``table``; returns the number of new files.

    The ledger gets each file's lines, the ``bad`` ones among them, and the first
    and last time on the others.  An empty file has no lines, and is loaded too.
    """
    use_utc(spark)
    found = new_files(spark, folder, table)
    if not found:
        return 0
    load = uuid.uuid4().hex
    typed = parse.parse_logs(scan_log_lines(spark, [unquote(f) for f in found]), also=("file",))
    (typed.select("file", *parse.LOG_COLUMNS, F.to_date("ts").alias("event_date"))
     .write.partitionBy("event_date").parquet(f"{table}/lines/load={load}"))
    stored = spark.read.parquet(f"{table}/lines/load={load}")
    is_bad = F.col("parse_error").isNotNull()
    (stored.filter(is_bad).select("file", "line", F.col("parse_error").alias("reason"))
     .write.parquet(f"{table}/quarantine/load={load}"))
    read = stored.groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(is_bad).alias("bad"),
        F.min(F.when(~is_bad, F.col("ts"))).alias("first_ts"), F.max(F.when(~is_bad, F.col("ts"))).alias("last_ts"))
    ledger = spark.createDataFrame([(f,) for f in found], "file string").join(read, "file", "left").fillna(
        0, ["lines", "bad"])
    # One file, so that all of a load's entries appear at once.
    (ledger.select("file", *STATISTICS, F.lit(load).alias("load")).repartition(1)
     .write.mode("append").parquet(f"{table}/files"))
    return len(found)


def read_loaded(spark: SparkSession, table: str, part: str = "lines") -> DataFrame:
    """The typed log table, or the ``quarantine``, of all complete loads."""
    loads = spark.read.parquet(f"{table}/files").select("load").distinct()
    return spark.read.parquet(f"{table}/{part}").join(loads, "load", "left_semi").drop("load")
