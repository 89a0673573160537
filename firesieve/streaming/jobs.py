"""Streaming jobs: ingest, counters, rule-engine scoring and the alarm job.

Each ``run_*`` function takes a streaming source DataFrame plus checkpoint and
output locations and starts a query; restarting it with the same checkpoint
resumes where it stopped.  File sinks and keyed ``foreachBatch`` sinks make
every output exactly-once across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.operators import alerts as A
from firesieve.operators import counters as C
from firesieve.operators import parse
from firesieve.plans.counters import write_series
from firesieve.streaming import detectors as D

LATENESS = D.LATENESS


# ---------------------------------------------------------------- ingest

def run_stream_ingest(lines: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Parse arriving lines into the typed log table, partitioned by event date
    (file sink: exactly-once across restarts)."""
    typed = parse.typed_log_table(parse.parse_logs(lines)).withColumn("event_date", F.to_date("ts"))
    writer = (typed.writeStream.format("parquet").partitionBy("event_date")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start(output)


# ---------------------------------------------------------------- counters

def stream_counter_vectors(lines: DataFrame, interval: str = "1 second",
                           lateness: str = LATENESS) -> DataFrame:
    """Closed intervals of the arriving lines with one count column per counted
    category (``c0``..``c30``), emitted once when the watermark passes them."""
    logs = parse.parse_logs(lines).filter(F.col("ts").isNotNull()).withWatermark("ts", lateness)
    specs = C.category_specs()
    fields = sorted({f for _, f, _ in specs})
    narrow = logs.select("ts", *[C.field_value(f).alias(f) for f in fields])
    aggs = [F.count(F.when(F.col(f) == F.lit(v), 1)).alias(f"c{i}") for i, (_, f, v) in enumerate(specs)]
    return (narrow.groupBy(F.window("ts", interval)).agg(*aggs)
            .select(F.unix_micros(F.col("window.start")).alias("iv"), *[f"c{i}" for i in range(len(specs))]))


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in as many partitions as there are cores.

    The counters' state holds one row per second that is still open, however many
    lines there are, and each partition costs several files per micro-batch.  A
    stream that restarts keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_stream_counters(lines: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Append closed per-interval count vectors to ``output`` (one row per
    interval with lines).  :func:`counter_series_from_store` zero-fills them."""
    writer = (stream_counter_vectors(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    with one_state_partition_per_core(lines.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start(output)


def counter_series_from_store(spark: SparkSession, store: str, start: dt.datetime, end: dt.datetime,
                              step_us: int = 1_000_000) -> DataFrame:
    """The counter job's long output from the stored vectors, zero-filled over
    ``[start, end)``: ``window_start, series, value, n``."""
    specs = C.category_specs()
    return C.to_long(C.fill_vectors(spark.read.parquet(store), start, end, step_us, len(specs)), specs)


def series_sink(checkpoint: str, output: str, start: dt.datetime | None = None, step_us: int = 1_000_000):
    """A ``foreachBatch`` function that writes closed intervals as the eight CSV series.

    Each micro-batch writes its own folder ``batch=<id>``, from the interval after
    the last one written up to the newest closed one, silent ones as zeros.  No
    later micro-batch holds an interval before that.  ``checkpoint`` keeps where
    each micro-batch ended, so that a repeated one writes the same rows again.
    """
    specs = C.category_specs()

    def ended(batch_id: int) -> str:
        return f"{checkpoint.rstrip('/')}/ended/batch={batch_id:09d}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        first, last = batch.agg(F.min("iv"), F.max("iv")).first()
        begin = spark.read.parquet(ended(batch_id - 1)).first()["iv"] if batch_id else start and C.epoch_us(start)
        begin = first if begin is None else begin
        end = begin if last is None else max(begin, last + step_us)
        if begin is not None and end > begin:
            filled = C.fill_vectors(batch, C.epoch_time(begin), C.epoch_time(end), step_us, len(specs))
            write_series(C.series_csv(filled, specs), f"{output.rstrip('/')}/batch={batch_id:09d}")
        spark.createDataFrame([(end,)], "iv long").coalesce(1).write.mode("overwrite").parquet(ended(batch_id))
        batch.unpersist()

    return sink


def run_stream_series(lines: DataFrame, checkpoint: str, output: str, start: dt.datetime | None = None,
                      lateness: str = LATENESS, trigger: dict | None = None):
    """Write the eight counter series while lines arrive, one CSV row per second and series.

    They begin at ``start``, or else at the first second that has lines.
    """
    with one_state_partition_per_core(lines.sparkSession):
        return D.start_stream(stream_counter_vectors(lines, lateness=lateness), series_sink(checkpoint, output, start),
                              f"{checkpoint.rstrip('/')}/query", trigger)


# ---------------------------------------------------------------- rule engine

CEP_KEY = ["pattern", "src", "key2", "evidence_text"]


def stream_cep_scores(rows: DataFrame) -> DataFrame:
    """Running first dump time and dump count per distinct qualifying row.

    No watermark: a row counts however late it arrives, and the state holds one
    entry per distinct qualifying row text.  Run in update mode.
    """
    dec = A.decode_state_rows(rows).filter(F.col("decoded"))
    scored = dec.withColumn("score", A.cep_score(F.col("pattern"), F.col("evidence_text")))
    q = (((F.col("pattern").isin(1, 2)) & (F.col("score") >= 5))
         | ((F.col("pattern") == 3) & (F.col("score") >= 1)))
    return (scored.filter(q).groupBy(*CEP_KEY, "score")
            .agg(F.min("dump_ts").alias("first_dump_ts"), F.count(F.lit(1)).alias("dumps")))


def run_stream_cep_scoring(rows: DataFrame, checkpoint: str, output: str, trigger: dict | None = None):
    """Write each micro-batch's updated scores under ``output/batch=<id>``
    (overwritten when a batch is replayed); :func:`cep_scores_from_store` gives
    the current table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output.rstrip('/')}/batch={batch_id}")
    writer = (stream_cep_scores(rows).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def cep_scores_from_store(spark: SparkSession, output: str) -> DataFrame:
    """Latest value per qualifying row across the stored updates."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy(*CEP_KEY).agg(F.max(F.struct("batch", "score", "first_dump_ts", "dumps")).alias("v"))
    return latest.select("pattern", "src", "key2", "evidence_text", F.col("v.score").alias("score"),
                         F.col("v.first_dump_ts").alias("first_dump_ts"), F.col("v.dumps").alias("dumps"))


# ---------------------------------------------------------------- alarm job

def alarm_rows(pattern: int, batch: DataFrame) -> DataFrame:
    """One micro-batch of a detector in the shape of the alert table, with the key that makes an alert unique.

    A signature hit lies in overlapping windows that may close in different
    micro-batches; its key is the hit itself, so only the first window counts.
    """
    from firesieve.plans.detection import alert_id

    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    if pattern == 3:
        rows = D.signature_hits_of_windows(batch).select(
            "alert_ts", F.lit(3).alias("pattern"), "src", "dst", null_s.alias("proto"), "evidence", "score", "signature_id",
            F.sha2(F.to_json(F.struct("src", "dst", "signature_id", F.unix_micros("first_ts").alias("t"))), 256).alias("hit"))
    else:
        rows = batch.select(
            "alert_ts", F.lit(pattern).alias("pattern"), "src", (null_s if pattern == 1 else F.col("dst")).alias("dst"),
            (F.col("proto") if pattern == 1 else null_s).alias("proto"), "evidence", "score", null_i.alias("signature_id"),
            null_s.alias("hit"))
    return (rows.select(alert_id(), "*").withColumn("alert_key", F.coalesce("hit", "alert_id")).drop("hit")
            .withColumn("alert_date", F.to_date("alert_ts")))


def run_stream_alarm_job(lines_factory, checkpoint: str, output: str, trigger: dict | None = None) -> list:
    """The streaming alarm job: the three detectors appending into one alert table
    partitioned by detector and date, keyed by a content-derived ``alert_id``.

    One query parses the lines of ``lines_factory()`` once for all detectors.
    Each detector writes its own ``detector=<name>`` folder.  Returns the started
    queries; read the table with :func:`alerts_from_store`.
    """
    from firesieve.sources.sinks import append_new

    base = checkpoint.rstrip("/")
    out = output.rstrip("/")

    def sink_for(pattern: int, name: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            append_new(batch.sparkSession, alarm_rows(pattern, batch), f"{out}/detector={name}", "alert_key",
                       partition_by=["alert_date"])
        return sink

    detectors = [
        (D.sweep_windows, D.episode_sink(f"{base}/sweep-episodes", D.SWEEP, sink_for(1, "sweep"))),
        (D.enumeration_windows, D.episode_sink(f"{base}/enumeration-episodes", D.ENUMERATION, sink_for(2, "enumeration"))),
        (D.signature_windows, sink_for(3, "signature")),
    ]
    return [D.start_stream(lines_factory(), D.line_sink(f"{base}/lines", detectors), f"{base}/query", trigger)]


def alerts_from_store(spark: SparkSession, output: str) -> DataFrame:
    """The alert table written by :func:`run_stream_alarm_job`."""
    return (spark.read.parquet(output)
            .select("alert_id", "alert_ts", "pattern", "src", "dst", "proto", "evidence",
                    "score", "signature_id"))
