"""Reports on the health of the log feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import fields as fx
from firesieve.operators import monitoring
from firesieve.plans.common import logs, table
from firesieve.plans.counters import RANGE_END, RANGE_START, zero_filled_counts
from firesieve.session import scratch_path
from firesieve.sources import daily_totals


def device_silence_job(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                       end: dt.datetime = RANGE_END, idle: str = "120 minutes") -> DataFrame:
    """When an installed firewall sent no lines for longer than ``idle``."""
    services = table(spark, data_dir, "fw_devices").select(
        "device_id", "site", F.greatest("installed_ts", F.lit(start)).alias("start"),
        F.least("retired_ts", F.lit(end)).alias("end"))
    signs = logs(spark, data_dir).filter(F.col("ts").isNotNull()).select(F.col("fw_device").alias("device_id"), "ts")
    return monitoring.silences(signs, services, fx.interval_us(idle))


def counter_spike_job(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                      end: dt.datetime = RANGE_END) -> DataFrame:
    """Hours in which a traffic category runs far above the same hour of the past week."""
    return monitoring.spikes(zero_filled_counts(spark, data_dir, start, end), start + dt.timedelta(days=7))


def daily_totals_refresh_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily line totals, brought up to date with each day's arrivals in turn; every published value stays.

    ``output`` is the folder of the stored totals; by default a new one.
    """
    output = output or scratch_path(spark, "daily-totals")
    daily_totals.add_loads(logs(spark, data_dir).filter(F.col("parse_error").isNull()), output)
    return daily_totals.read_totals(spark, output)
