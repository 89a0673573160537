"""Loading log files once, state dumps across restarts, and counts for a caller's own table.

All log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from firesieve.functions import fields
from firesieve.operators import alerts, counters
from firesieve.sources import log_files
from tests.test_cases import at, line


def ledger(spark, table):
    return {os.path.basename(r["file"]): (r["lines"], r["bad"]) for r in spark.read.parquet(f"{table}/files").collect()}


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(f"{text}\n" for text in lines))


def test_each_log_file_is_loaded_once(spark, scratch):
    logs, table = f"{scratch}/logs", f"{scratch}/table"
    write(f"{logs}/a b/one.log", line(at(1)), "", line(at(2)), "no fields")
    write(f"{logs}/empty.log")
    assert log_files.load_log_files(spark, logs, table) == 2
    assert log_files.load_log_files(spark, logs, table) == 0
    write(f"{logs}/two.log", line(at(90_000)), line(at(90_000)))
    # Lines of a load that broke off before it wrote the ledger.
    spark.read.parquet(f"{table}/lines").filter("event_date is not null").drop("load").write.partitionBy("event_date").parquet(
        f"{table}/lines/load=broken")
    assert log_files.load_log_files(spark, logs, table) == 1
    assert ledger(spark, table) == {"one.log": (4, 2), "empty.log": (0, 0), "two.log": (2, 0)}
    assert log_files.read_loaded(spark, table).count() == 6
    bad = log_files.read_loaded(spark, table, "quarantine").collect()
    assert {(os.path.basename(r["file"]), r["reason"]) for r in bad} == {("one.log", "empty"), ("one.log", "bad_time")}


def arrivals(spark, *rows):
    """Lines that arrive at the given seconds, whatever times they name."""
    return spark.createDataFrame([(at(s), None, line(at(5), src=src, dst=dst)) for s, src, dst in rows],
                                 "recv_ts timestamp, device_id string, line string")


def test_counts_for_a_callers_table_cover_every_interval(spark):
    start = dt.datetime(2026, 3, 2)
    counts = spark.createDataFrame([(start + dt.timedelta(seconds=1500), "type", "utm", 7)],
                                   "window_start timestamp, field string, value string, n long")
    table = spark.createDataFrame([("type", "utm"), ("type", "utm"), ("pri", "alert")], "field string, value string")
    found = counters.catalogued_counts(counts, table, start, start + dt.timedelta(seconds=2500), 1_000_000)
    totals = {(r["field"], r["value"]): tuple(r)[2:] for r in found.groupBy("field", "value").agg(
        F.count("*"), F.sum("n"), F.count_distinct("window_start")).collect()}
    assert totals == {("type", "utm"): (2500, 7, 2500), ("pri", "alert"): (2500, 0, 2500)}


def test_values_are_read_to_their_end(spark):
    row = spark.range(1).select(
        fields.positional_field(F.lit("a=1 b=x=y c=2"), 2).alias("inner"),
        fields.positional_field(F.lit("a=1 b=x=y"), 3).alias("last"),
        fields.positional_field(F.lit("a=1"), 2).alias("missing"),
        fields.digits_to(F.lit("21\r"), "int").alias("digits"),
        *alerts.decoded_fields(F.lit("(a/b,one\ntwo)"))).first()
    assert tuple(row) == ("x=y", "y", None, None, True, "a", "b", "one\ntwo")
