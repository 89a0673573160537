"""Watching the feed itself: silent firewalls and unusual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firesieve.functions import fields as fx


def silences(signs: DataFrame, services: DataFrame, idle_us: int) -> DataFrame:
    """Times longer than ``idle_us`` in which a device in service gave no sign of life.

    ``services`` has ``device_id, site, start, end``, one row per device; ``signs`` has
    ``device_id, ts``.  Signs are first reduced to the first and last of each
    bucket half as long as a silence, so that a device's window holds few rows.
    """
    inside = signs.join(services, "device_id").filter((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")))
    seen = inside.groupBy("device_id", fx.floor_to(F.col("ts"), idle_us // 2).alias("bucket")).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    ends = services.filter(F.col("start") < F.col("end")).select("device_id", F.lit(None).cast("long").alias("bucket"),
                                                                F.col("end").alias("lo"), F.lit(None).cast("timestamp").alias("hi"))
    order = Window.partitionBy("device_id").orderBy(F.col("bucket").asc_nulls_last())
    gaps = seen.unionByName(ends).withColumn("last", F.lag("hi").over(order)).join(services, "device_id")
    return gaps.select("device_id", "site", F.coalesce("last", "start").alias("from_ts"), F.col("lo").alias("to_ts"),
                       F.col("bucket").isNotNull().alias("ended")).filter(
        F.unix_micros("to_ts") - F.unix_micros("from_ts") > idle_us)


def spikes(hourly: DataFrame, judged_from: dt.datetime, days: int = 7, deviations: int = 3) -> DataFrame:
    """Hours whose count is more than ``deviations`` above the mean of the same hour on the ``days`` before.

    ``hourly`` has ``window_start, field, value, n`` for every hour, zeros included.
    The test uses whole numbers only, so no rounding decides it.
    """
    before = (Window.partitionBy("field", "value", F.hour("window_start")).orderBy("window_start")
              .rowsBetween(-days, -1))
    n = F.col("n").cast("decimal(18,0)")
    total, squares = F.sum(n).over(before), F.sum((n * n).cast("decimal(28,0)")).over(before)
    base = hourly.withColumns({"total": total.cast("decimal(18,0)"), "squares": squares.cast("decimal(30,0)")}).filter(
        F.col("window_start") >= F.lit(judged_from))
    above = (n * days - F.col("total")).cast("decimal(19,0)")
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    return base.filter((above > 0) & (above * above > spread * deviations ** 2)).select(
        "window_start", "field", "value", "n", (F.col("total").cast("double") / days).alias("mean"),
        (F.sqrt(spread.cast("double")) / days).alias("deviation"))
