"""Counter reports and the traffic counter job.

Counters read the parsed log table: every line with a parsed event time counts,
ICMP lines and lines with other parse errors included.  Ranges are half-open
and intervals are aligned to the epoch in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import catalogs, fields as fx
from firesieve.operators import counters as C
from firesieve.operators import parse
from firesieve.plans.common import logs, materialize

UTC = dt.timezone.utc
RANGE_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 3, 31, tzinfo=UTC)
ARRIVAL_END = dt.datetime(2026, 4, 5, tzinfo=UTC)
SECOND = 1_000_000
HOUR = 3600 * SECOND

# Order of the danger values inside the per-interval text report: the order in
# which they appear in the 26-count vector.
CONSOLE_DANGER = [("type", "virus"), ("status", "deny"), ("pri", "warning"),
                  ("pri", "critical"), ("pri", "error")]


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs(spark, data_dir).filter(F.col("ts").isNotNull())


def category_counts(spark: SparkSession, data_dir: str, interval: str = "1 second") -> DataFrame:
    """Sparse per-interval counts of every tracked value seen."""
    return C.category_counts(_counted(spark, data_dir), fx.interval_us(interval))


def traffic_counter_job(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                        end: dt.datetime = RANGE_END, interval: str = "1 second") -> DataFrame:
    """Zero-filled counts of the 26 categories and 5 danger values per interval,
    long form: ``window_start, series, value, n`` (31 rows per interval)."""
    specs = C.category_specs()
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, fx.interval_us(interval),
                              specs=specs)
    return C.to_long(filled, specs)


def run_traffic_counter_job(spark: SparkSession, source: str, output: str,
                            start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END) -> DataFrame:
    """Write the eight series as headerless CSV, one folder per series, rows in
    interval order."""
    csv = counter_series_csv(spark, source, start, end)
    write_series(csv, output)
    return csv


def write_series(csv: DataFrame, output: str) -> None:
    parts = max(1, csv.sparkSession.sparkContext.defaultParallelism)
    (csv.repartitionByRange(parts, "series", "window_start")
     .sortWithinPartitions("series", "window_start")
     .select("series", "csv")
     .write.mode("overwrite").partitionBy("series").text(output))


def arrival_time_counters(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                          end: dt.datetime = ARRIVAL_END) -> DataFrame:
    """The counters by arrival time (``recv_ts``), every stored row counting."""
    specs = C.category_specs()
    parsed = logs(spark, data_dir)
    filled = C.filled_vectors(parsed, "recv_ts", start, end, SECOND, specs=specs)
    return C.to_long(filled, specs)


def zero_filled_counts(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                       end: dt.datetime = RANGE_END, interval: str = "1 hour") -> DataFrame:
    """Counts of the 26 categories per interval, zeros included."""
    specs = C.category_specs(with_danger=False)
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, fx.interval_us(interval),
                              specs=specs)
    return C.to_long(filled, specs, "field")


def danger_counts(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                  end: dt.datetime = RANGE_END, interval: str = "1 hour") -> DataFrame:
    """Counts of the five danger values per interval, zeros included."""
    specs = [(field, field, value) for field, value in catalogs.DANGER]
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, fx.interval_us(interval),
                              specs=specs)
    return C.to_long(filled, specs, "field")


def counter_series_wide(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                        end: dt.datetime = RANGE_END) -> DataFrame:
    """One wide row of 26 named counts per second, silent seconds included."""
    specs = C.category_specs(with_danger=False)
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, SECOND, specs=specs)
    return C.counter_series_wide(filled, specs)


def danger_series(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                  end: dt.datetime = RANGE_END) -> DataFrame:
    """One wide row of the five danger counts per second."""
    specs = [("danger", field, value) for field, value in catalogs.DANGER]
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, SECOND, specs=specs)
    return filled.select("window_start", *[F.col(f"c{i}").alias(v) for i, (_, _, v) in enumerate(specs)])


def counter_vector(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                   end: dt.datetime = RANGE_END) -> DataFrame:
    """Per second, the 26 counts as one array (fields by name descending,
    values in catalogue order)."""
    specs = _vector_specs()
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, SECOND, specs=specs)
    return filled.select("window_start", F.array(*[F.col(f"c{i}") for i in range(len(specs))]).alias("counts"))


def _vector_specs() -> list[tuple[str, str, str]]:
    order = sorted((f for f, _ in catalogs.CATEGORIES), reverse=True)
    by_field = dict(catalogs.CATEGORIES)
    return [(f, f, v) for f in order for v in by_field[f]]


def console_report(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                   end: dt.datetime = RANGE_END) -> DataFrame:
    """The counter job's text line per second: 26 counts, ``/``, 5 danger counts."""
    specs = _vector_specs()
    danger_idx = [specs.index((f, f, v)) for f, v in CONSOLE_DANGER]
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, SECOND, specs=specs)
    counts = F.concat_ws(",", *[F.col(f"c{i}").cast("string") for i in range(len(specs))])
    danger = F.concat_ws(",", *[F.col(f"c{i}").cast("string") for i in danger_idx])
    return filled.select("window_start", F.concat(counts, F.lit("/"), danger).alias("report"))


def counter_series_csv(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                       end: dt.datetime = RANGE_END) -> DataFrame:
    """The eight series as headerless CSV rows, one per series and second."""
    specs = C.category_specs()
    filled = C.filled_vectors(_counted(spark, data_dir), "ts", start, end, SECOND, specs=specs)
    return C.series_csv(filled, specs)


def sliding_category_counts(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                            end: dt.datetime = RANGE_END, window: str = "1 second",
                            slide: str = "500 milliseconds") -> DataFrame:
    """Zero-filled category counts over overlapping windows on the ICMP-free lines."""
    specs = C.category_specs(with_danger=False)
    lines = parse.drop_icmp(_counted(spark, data_dir))
    filled = C.filled_vectors(lines, "ts", start, end, fx.interval_us(window), fx.interval_us(slide),
                              specs=specs)
    return C.to_long(filled, specs, "field")


def uncatalogued_value_counts(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 3, 1),
                              end: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    """Daily counts, zeros included, of every field value that the 26 categories leave out."""
    day_us = fx.interval_us("1 day")
    lines = _counted(spark, data_dir).filter(F.unix_micros("ts").between(
        C.epoch_us(start), C.epoch_us(end) - 1))
    counts = materialize(C.category_counts(lines, day_us))
    known = F.array(*[F.array(F.lit(f), F.lit(v)) for f, vs in catalogs.CATEGORIES for v in vs])
    left_out = counts.filter(~F.array_contains(known, F.array("field", "value")))
    found = C.catalogued_counts(counts, left_out, start, end, day_us)
    return found.select(F.to_date("window_start").alias("day"), "field", "value", "n")
