"""Ingest and line-quality reports over ``fw_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.operators import parse
from firesieve.plans.common import fw_lines, logs, spread, table


def ingest_fw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log table: one row per stored line, parsed by field name."""
    return parse.typed_log_table(logs(spark, data_dir))


def run_ingest_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the lines under ``source`` and write the typed table to
    ``output/logs`` partitioned by event date, bad lines to ``output/quarantine``."""
    parsed = logs(spark, source)
    typed = parse.typed_log_table(parsed).withColumn("event_date", F.to_date("ts"))
    typed.write.mode("overwrite").partitionBy("event_date").parquet(f"{output.rstrip('/')}/logs")
    parse.quarantine(parsed).write.mode("overwrite").parquet(f"{output.rstrip('/')}/quarantine")
    return typed


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.quarantine(logs(spark, data_dir))


def dedup_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.dedup_resent(fw_lines(spark, data_dir))


def drop_icmp(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.drop_icmp(fw_lines(spark, data_dir))


def kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.kv_pairs(spread(fw_lines(spark, data_dir)))


def positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.positional_fields(fw_lines(spark, data_dir))


def log_id_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.log_id_classes(spread(fw_lines(spark, data_dir)))


def counted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.counted_pairs(spread(fw_lines(spark, data_dir)))


def device_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per parsed device id checked against the firewall inventory.

    The inventory has a fixed, small size and is broadcast after a size check.
    """
    lg = logs(spark, data_dir).filter(F.col("ts").isNotNull())
    inv = table(spark, data_dir, "fw_devices").select(
        F.col("device_id").alias("inv_id"), F.col("devname").alias("inv_name"), "retired_ts")
    j = lg.join(inv, lg["fw_device"] == inv["inv_id"], "left")
    known = F.col("inv_id").isNotNull()
    return (j.groupBy(F.col("fw_device").alias("device_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.max(known).alias("known"),
                 F.count(F.when(known & ~F.col("devname").eqNullSafe(F.col("inv_name")), 1)).alias("name_mismatch"),
                 F.count(F.when(F.col("ts") >= F.col("retired_ts"), 1)).alias("after_retired"),
                 F.count(F.when(F.col("device_id").isNull(), 1)).alias("untagged"),
                 F.count(F.when(F.col("device_id").isNotNull() & ~F.col("device_id").eqNullSafe(F.col("fw_device")), 1))
                 .alias("tag_mismatch")))


def position_vs_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, how often positional reading disagrees with reading by name."""
    lg = logs(spark, data_dir).filter(F.col("parse_error").isNull())
    from firesieve.functions import fields as fx
    pos = {name: fx.positional_field(F.col("line"), n) for name, n in (("s", 10), ("d", 13), ("k", 24))}

    def diff(a, b):
        return F.count(F.when(~a.eqNullSafe(b), 1))
    return (lg.groupBy(F.col("fw_device").alias("device_id"))
            .agg(F.count(F.lit(1)).alias("lines"), diff(pos["s"], F.col("src")).alias("src_diff"),
                 diff(pos["d"], F.col("dst")).alias("dst_diff"), diff(pos["k"], F.col("proto")).alias("key_diff")))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_s: float = 600.0) -> DataFrame:
    """Per collector tag and event day: lines, late lines and delay extremes."""
    lg = logs(spark, data_dir).filter(F.col("ts").isNotNull())
    delay = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1e6)
    return (lg.select("device_id", F.to_date("ts").alias("day"), delay.alias("delay"))
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late"),
                 F.max("delay").alias("max_delay_s"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("negative")))


def hourly_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed device id and hour: volume, denials, danger lines, sources, icmp."""
    lg = logs(spark, data_dir).filter(F.col("parse_error").isNull())
    danger = ((F.col("type") == "virus") | (F.col("status") == "deny")
              | F.col("pri").isin("critical", "error", "warning"))
    return (lg.groupBy(F.col("fw_device").alias("device_id"),
                       F.date_trunc("hour", "ts").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("status") == "deny", 1)).alias("denied"),
                 F.count(F.when(danger, 1)).alias("danger"),
                 F.count_distinct("src").alias("sources"),
                 F.count(F.when(F.col("proto") == "1", 1)).alias("icmp")))


PARSE_ERRORS = ("empty", "bad_time", "no_src", "no_dst", "bad_log_id")


def parse_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector tag and day, the share of lines that fail each parse check.

    A line without a readable time belongs to the day on which it arrived.
    """
    lines = logs(spark, data_dir)
    shares = [(F.count(F.when(F.col("parse_error") == e, 1)) / F.count("*")).alias(e) for e in PARSE_ERRORS]
    return lines.groupBy("device_id", F.to_date(F.coalesce("ts", "recv_ts")).alias("day")).agg(
        F.count("*").alias("lines"), *shares)
