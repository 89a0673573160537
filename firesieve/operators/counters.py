"""Traffic counters: per-interval counts of catalogued categories, zero-filled.

Counting happens once per line in a single hash aggregate that produces one
count column per catalogued category (a sparse table: only intervals that have
lines).  Zero filling joins that table to a time spine built with
``spark.range`` -- distributed, one row per interval, never materialised on the
driver -- so the join runs at interval granularity, and only afterwards is the
wide row exploded into one row per category (a narrow step).  The spine size
depends on the covered time range and step, not on the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import catalogs, fields as fx

# Series written by the counter job: the seven category fields, then danger.
SERIES = [field for field, _ in catalogs.CATEGORIES] + ["danger"]


def field_value(field: str) -> Column:
    """The value a line contributes to ``field`` (log ids reduced to their class)."""
    if field == "log_id":
        return fx.log_id_class(F.col("log_id"))
    return F.col(field)


def category_specs(with_danger: bool = True) -> list[tuple[str, str, str]]:
    """(series, field, value) for every counted category, in catalogue order."""
    specs = [(field, field, value) for field, values in catalogs.CATEGORIES for value in values]
    if with_danger:
        specs += [("danger", field, value) for field, value in catalogs.DANGER]
    return specs


def _col_name(i: int) -> str:
    return f"c{i}"


def sparse_vectors(logs: DataFrame, ts_col: str, step_us: int, slide_us: int | None,
                   specs: list[tuple[str, str, str]], start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    """Per interval (``iv``, epoch us of its start) one count column per spec.

    ``slide_us`` set gives overlapping windows of ``step_us`` every ``slide_us``
    (each line counts in every window holding it).
    """
    ts = F.col(ts_col)
    df = logs.filter(ts.isNotNull())
    # Lines that can fall in a window starting in [start, end); windows outside
    # the range are dropped by the join with the spine.
    reach = dt.timedelta(microseconds=step_us)
    if start is not None:
        df = df.filter(ts >= F.lit(start - reach))
    if end is not None:
        df = df.filter(ts < F.lit(end + reach))
    fields = sorted({f for _, f, _ in specs})
    if slide_us is None:
        iv = fx.floor_to(ts, step_us)
    else:
        from firesieve.operators.detect import window_starts
        iv = F.explode(window_starts(ts, step_us, slide_us))
    narrow = df.select(iv.alias("iv"), *[field_value(f).alias(f) for f in fields])
    aggs = [F.count(F.when(F.col(f) == F.lit(v), 1)).alias(_col_name(i))
            for i, (_, f, v) in enumerate(specs)]
    return narrow.groupBy("iv").agg(*aggs)


def time_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, step_us: int) -> DataFrame:
    """One row per interval start (``iv``, epoch us) in ``[start, end)``."""
    s = epoch_us(start)
    e = epoch_us(end)
    first = -(-s // step_us)
    last = -(-e // step_us)
    n = max(0, last - first)
    parts = max(spark.sparkContext.defaultParallelism, n // 2_000_000 + 1)
    return spark.range(first, last, 1, parts).select((F.col("id") * F.lit(step_us)).alias("iv"))


def epoch_us(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def epoch_time(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def filled_vectors(logs: DataFrame, ts_col: str, start: dt.datetime, end: dt.datetime,
                   step_us: int, slide_us: int | None = None,
                   specs: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Zero-filled wide counts: ``window_start`` and one column ``c<i>`` per spec,
    for every interval (or window start every ``slide_us``) in ``[start, end)``."""
    specs = specs or category_specs()
    sparse = sparse_vectors(logs, ts_col, step_us, slide_us, specs, start, end)
    return fill_vectors(sparse, start, end, slide_us or step_us, len(specs))


def fill_vectors(sparse: DataFrame, start: dt.datetime, end: dt.datetime, step_us: int, size: int) -> DataFrame:
    """``window_start`` and the ``size`` count columns of ``sparse`` for every interval in ``[start, end)``."""
    joined = time_spine(sparse.sparkSession, start, end, step_us).join(sparse, "iv", "left")
    cols = [F.coalesce(F.col(_col_name(i)), F.lit(0)).cast("long").alias(_col_name(i)) for i in range(size)]
    return joined.select(fx.micros_ts(F.col("iv")).alias("window_start"), *cols)


def to_long(filled: DataFrame, specs: list[tuple[str, str, str]], series_name: str = "series") -> DataFrame:
    """Explode wide counts into ``window_start, <series_name>, value, n`` rows."""
    items = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(v).alias("v"), F.col(_col_name(i)).alias("n"))
                      for i, (s, _, v) in enumerate(specs)])
    return filled.select("window_start", F.inline(items)).select(
        "window_start", F.col("s").alias(series_name), F.col("v").alias("value"), "n")


def category_counts(logs: DataFrame, step_us: int = 1_000_000) -> DataFrame:
    """Sparse counts of every tracked value seen per interval (no catalogue):
    ``window_start, field, value, n``."""
    df = logs.filter(F.col("ts").isNotNull())
    fields = [f for f, _ in catalogs.CATEGORIES]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), field_value(f).alias("value")) for f in fields])
    exploded = df.select(fx.floor_to(F.col("ts"), step_us).alias("iv"), F.inline(pairs))
    return (exploded.filter(F.col("value").isNotNull())
            .groupBy("iv", "field", "value").agg(F.count(F.lit(1)).alias("n"))
            .select(fx.micros_ts(F.col("iv")).alias("window_start"), "field", "value", "n"))


def catalogued_counts(counts: DataFrame, catalog: DataFrame, start: dt.datetime, end: dt.datetime,
                      step_us: int) -> DataFrame:
    """Zero-filled counts for a table ``(field, value)`` of any size.

    ``counts`` comes from ``category_counts`` with the same step.  Every interval
    in ``[start, end)`` and row of the table gives ``window_start, field, value, n``.
    """
    first, last = -(-epoch_us(start) // step_us), -(-epoch_us(end) // step_us) - 1
    # In two steps, since the intervals of a long range don't fit in one array.
    blocks = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"), F.lit(1000).cast("long"))
    wanted = (catalog.select("field", "value").distinct().withColumn("_block", F.explode(blocks))
              .withColumn("_iv", F.explode(F.sequence("_block", F.least(F.col("_block") + 999, F.lit(last)))))
              .select(fx.micros_ts(F.col("_iv") * step_us).alias("window_start"), "field", "value"))
    return wanted.join(counts, ["window_start", "field", "value"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))


def wide_names(specs: list[tuple[str, str, str]]) -> list[str]:
    return [f"{s}_{v}".lower() for s, _, v in specs]


def counter_series_wide(filled: DataFrame, specs: list[tuple[str, str, str]]) -> DataFrame:
    names = wide_names(specs)
    return filled.select("window_start", *[F.col(_col_name(i)).alias(n) for i, n in enumerate(names)])


def series_csv(filled: DataFrame, specs: list[tuple[str, str, str]]) -> DataFrame:
    """One ``(series, window_start, csv)`` row per series and interval."""
    groups: dict[str, list[int]] = {}
    for i, (s, _, _) in enumerate(specs):
        groups.setdefault(s, []).append(i)
    rows = F.array(*[F.struct(F.lit(s).alias("series"),
                              F.concat_ws(",", *[F.col(_col_name(i)).cast("string") for i in idx]).alias("csv"))
                     for s, idx in groups.items()])
    return filled.select("window_start", F.inline(rows)).select("series", "window_start", "csv")
