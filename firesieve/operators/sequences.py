"""Ordered per-key computations that stay balanced when one key is hot.

A running sum or a "previous value" over one key's rows in time order would
normally be a window partitioned by the key, which puts every row of a hot key
(a busy mailbox, a scanner, an always-on phone) into one task.  Here the rows
are first split into time buckets: a window over ``(key, bucket)`` does the
work inside each bucket, and a second window over the per-bucket summaries --
one row per key and bucket, bounded by the time span -- carries the state
across bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firesieve.functions import fields as fx

DAY_US = 86_400 * 1_000_000


def running_sum(df: DataFrame, keys: list[str], ts: str, value: str, out: str,
                bucket_us: int = DAY_US, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including
    this one, in ``(ts, *tiebreak)`` order."""
    order = [ts] + (tiebreak or [])
    b = df.withColumn("_b", fx.floor_to(F.col(ts), bucket_us))
    totals = b.groupBy(*keys, "_b").agg(F.sum(value).alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(wb), F.lit(0))).drop("_bt")
    wi = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_in", F.sum(value).over(wi))
    from firesieve.operators.state import join_keys
    joined = join_keys(inner, offsets, keys + ["_b"])
    return joined.withColumn(out, F.col("_off") + F.col("_in")).drop("_b", "_off", "_in")


def previous_value(df: DataFrame, keys: list[str], ts: str, value: str, out: str,
                   default=None, bucket_us: int = DAY_US, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``(ts, *tiebreak)``
    order, or ``default`` for its first row."""
    order = [ts] + (tiebreak or [])
    b = df.withColumn("_b", fx.floor_to(F.col(ts), bucket_us))
    last = (b.groupBy(*keys, "_b")
            .agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carried = last.withColumn("_carry", F.lag(F.col("_last._v")).over(wb)).drop("_last")
    wi = Window.partitionBy(*keys, "_b").orderBy(*order)
    inner = b.withColumn("_lag", F.lag(value).over(wi)).withColumn("_first", F.row_number().over(wi) == 1)
    from firesieve.operators.state import join_keys
    joined = join_keys(inner, carried, keys + ["_b"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    if default is not None:
        prev = F.coalesce(prev, F.lit(default))
    return joined.withColumn(out, prev).drop("_b", "_carry", "_lag", "_first")
