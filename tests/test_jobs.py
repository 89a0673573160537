"""Jobs that write: partitioned outputs, quarantine tables, idempotent appends."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from firesieve.plans import counters, detection, ingest
from tests.test_cases import at, line

UTC = dt.timezone.utc


def folder(root, name="sf0.001"):
    return os.path.join(root, name)


def test_ingest_job_partitions_by_event_date_and_quarantines(spark, root, scratch):
    src = folder(root, "odd")
    typed = ingest.run_ingest_job(spark, src, scratch)
    logs = spark.read.parquet(f"{scratch}/logs")
    assert logs.count() == typed.count() == spark.read.parquet(f"{src}/fw_lines.parquet").count()
    assert any(p.startswith("event_date=") for p in os.listdir(f"{scratch}/logs"))
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == logs.filter(F.col("parse_error").isNotNull()).count() > 0
    assert set(bad.columns) == {"recv_ts", "device_id", "line", "reason"}


def test_counter_job_writes_eight_series_in_interval_order(spark, root, scratch):
    start = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    end = start + dt.timedelta(minutes=10)
    counters.run_traffic_counter_job(spark, folder(root), scratch, start, end)
    series = sorted(p for p in os.listdir(scratch) if p.startswith("series="))
    assert len(series) == 8
    widths = {"type": 4, "subtype": 2, "status": 3, "service": 5, "proto": 3, "pri": 6, "log_id": 3, "danger": 5}
    for s in series:
        name = s.split("=", 1)[1]
        files = sorted(glob.glob(f"{scratch}/{s}/part-*"))
        rows = [r for f in files for r in open(f).read().splitlines()]
        assert len(rows) == 600
        assert all(len(r.split(",")) == widths[name] for r in rows)


def test_state_dump_replaces_previous_dump(spark, root, scratch):
    detection.run_alarm_state_dump_job(spark, folder(root), scratch)
    detection.run_alarm_state_dump_job(spark, folder(root), scratch)
    rows1 = spark.read.text(f"{scratch}/result1").count()
    rows2 = spark.read.text(f"{scratch}/result2").count()
    dump = detection.alarm_state_dump_job(spark, folder(root))
    assert rows1 == dump.filter("pattern = 1").count()
    assert rows2 == dump.filter("pattern = 2").count()


def test_hit_log_rerun_repeats_nothing(spark, root, scratch):
    out = os.path.join(scratch, "hits")
    detection.run_signature_hit_log_job(spark, folder(root, "sf0.01"), out)
    n = spark.read.parquet(out).count()
    detection.run_signature_hit_log_job(spark, folder(root, "sf0.01"), out)
    assert spark.read.parquet(out).count() == n == detection.signature_hit_log_job(spark, folder(root, "sf0.01")).count()
