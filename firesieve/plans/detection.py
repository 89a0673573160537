"""Detection reports and jobs over ``fw_lines``.

All of them start from the detector input (lines parsed without error whose
text lacks lower-case ``icmp``) unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import catalogs, fields as fx
from firesieve.operators import detect, parse, state
from firesieve.plans.common import DETECTOR_COLUMNS, detector_input, kept, logs, materialize
from firesieve.session import scratch_path

UTC = dt.timezone.utc


def _ts(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


# ------------------------------------------------------------- set detectors

def sweep_alerts(spark: SparkSession, data_dir: str, threshold: int = 5,
                 window: str = "20 seconds", ttl: str | None = "120 minutes") -> DataFrame:
    """Host sweeps: one alert per (src, proto) and episode reaching ``threshold``
    distinct destinations, at the end of the window where it does."""
    return detect.sweep_alerts(kept(spark, data_dir), threshold, "proto",
                               fx.interval_us(window), ttl and fx.interval_us(ttl), reuse=materialize)


def sweep_alerts_by_dst_port(spark: SparkSession, data_dir: str, threshold: int = 5,
                             window: str = "20 seconds", ttl: str | None = "120 minutes") -> DataFrame:
    """Host sweeps keyed by (src, dst_port), the other reading of the key field."""
    return detect.sweep_alerts(kept(spark, data_dir), threshold, "dst_port",
                               fx.interval_us(window), ttl and fx.interval_us(ttl), reuse=materialize)


def enumeration_alerts(spark: SparkSession, data_dir: str, threshold: int = 5,
                       window: str = "20 seconds", ttl: str | None = "120 minutes",
                       match: str = "exact") -> DataFrame:
    """Service enumeration: one alert per (src, dst) and episode touching
    ``threshold`` watched services."""
    return detect.enumeration_alerts(kept(spark, data_dir), threshold, fx.interval_us(window),
                                     ttl and fx.interval_us(ttl), match, reuse=materialize)


def enumeration_alerts_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service enumeration that counts a watched service when its text occurs inside a label."""
    return enumeration_alerts(spark, data_dir, match="substring")


def signature_alerts(spark: SparkSession, data_dir: str, window: str = "1 second",
                     slide: str = "500 milliseconds") -> DataFrame:
    """Exploit signatures: a pair's ports in a sliding window equal a signature."""
    return detect.signature_alerts(kept(spark, data_dir), fx.interval_us(window), fx.interval_us(slide))


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three detectors in one alert table with a content-derived ``alert_id``."""
    return all_alerts(detector_input(spark, data_dir), reuse=materialize)


def all_alerts(k: DataFrame, reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The alerts of all three detectors over the detector input ``k``."""
    return union_alerts(detect.sweep_alerts(k, reuse=reuse), detect.enumeration_alerts(k, reuse=reuse),
                        detect.signature_alerts(k))


def union_alerts(sweeps: DataFrame, enumerations: DataFrame, signatures: DataFrame) -> DataFrame:
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    p1 = sweeps.select("alert_ts", F.lit(1).alias("pattern"), "src", null_s.alias("dst"),
                       "proto", "evidence", "score", null_i.alias("signature_id"))
    p2 = enumerations.select("alert_ts", F.lit(2).alias("pattern"), "src", "dst",
                             null_s.alias("proto"), "evidence", "score", null_i.alias("signature_id"))
    p3 = signatures.select("alert_ts", F.lit(3).alias("pattern"), "src", "dst",
                           null_s.alias("proto"), "evidence", "score", "signature_id")
    alerts = p1.unionByName(p2).unionByName(p3)
    return alerts.select(alert_id(), "alert_ts", "pattern", "src", "dst", "proto",
                         "evidence", "score", "signature_id")


def alert_id() -> F.Column:
    """Deterministic id from the alert's fixed content, so reruns give the same ids."""
    content = F.concat_ws("\u0001", F.col("pattern").cast("string"), F.coalesce("src", F.lit("\u0000")),
                          F.coalesce("dst", F.lit("\u0000")), F.coalesce("proto", F.lit("\u0000")),
                          F.coalesce(F.col("signature_id").cast("string"), F.lit("\u0000")),
                          F.unix_micros("alert_ts").cast("string"))
    return F.sha2(content, 256).substr(1, 32).alias("alert_id")


def alarm_detect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep, enumeration and signature alerts over the stored lines as one table."""
    return alert_table(spark, data_dir)


def run_alarm_detect_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Batch form of the detection job: read lines from ``source`` (a folder
    holding ``fw_lines.parquet``), append new alerts to ``output`` partitioned
    by date.  Alerts already present (same ``alert_id``) are not written again."""
    from firesieve.sources.sinks import append_new
    alerts = alert_table(spark, source).withColumn("alert_date", F.to_date("alert_ts"))
    append_new(spark, alerts, output, "alert_id", partition_by=["alert_date"])
    return alerts


def alert_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alert of the three detectors, the raw lines that raised it."""
    k = materialize(kept(spark, data_dir).select(*DETECTOR_COLUMNS, "line"))
    none = F.lit(None).cast("string")
    found = [detect.sweep_alerts(k, reuse=materialize).withColumns({"dst": none, "since": F.col("episode_start")}),
             detect.enumeration_alerts(k, reuse=materialize).withColumns(
                 {"proto": none, "since": F.col("episode_start")}),
             detect.signature_alerts(k).withColumns({"proto": none, "since": F.col("first_ts")})]
    alerts = [a.select(F.lit(p).alias("pattern"), "src", "dst", "proto",
                       (F.col("signature_id") if p == 3 else F.lit(None).cast("int")).alias("signature_id"),
                       "alert_ts", "since", "evidence") for p, a in enumerate(found, 1)]
    every = materialize(alerts[0].unionByName(alerts[1]).unionByName(alerts[2]))
    return detect.alert_lines(every, k).select("pattern", "src", "dst", "proto", "signature_id", "alert_ts", "ts",
                                               "line", "copies")


def threshold_backtest_job(spark: SparkSession, data_dir: str, highest: int = 16) -> DataFrame:
    """How many alerts and sources the two set detectors would raise at each threshold from 1 to ``highest``."""
    k = detector_input(spark, data_dir)
    thresholds = list(range(1, highest + 1))
    found = []
    for obs, keys, member, watched in (
            (detect.sweep_observations(k), ["src", "proto"], "dst", None),
            (detect.service_observations(k), ["src", "dst"], "label", detect.watchlist_filter(F.col("member")))):
        buckets = materialize(state.member_buckets(obs, keys, member))
        members = state.episode_members(obs, keys, member, member_filter=watched, members=buckets)
        found.append(detect.threshold_counts(members, keys, thresholds).select(
            F.lit(len(found) + 1).alias("pattern"), "threshold", "alerts", "sources"))
    return found[0].unionByName(found[1])


# ------------------------------------------------------------- whole-log state

def sweep_candidates(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """(src, proto) keys with at least ``threshold`` distinct destinations overall."""
    k = kept(spark, data_dir)
    return (k.select("src", "proto", "dst").distinct().groupBy("src", "proto")
            .agg(F.count(F.lit(1)).alias("destinations"))
            .filter(F.col("destinations") >= threshold))


def flow_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flow_triples(kept(spark, data_dir))


def running_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination set per (src, proto) over the whole log, without expiry."""
    return _running_destinations(kept(spark, data_dir), reuse=materialize)


def _running_destinations(k: DataFrame, reuse=None) -> DataFrame:
    sets = state.running_sets(k, ["src", "proto"], "dst", reuse=reuse)
    return sets.select("src", "proto", F.col("members").alias("destinations"),
                       F.size("members").cast("long").alias("n"), "first_ts", "last_ts")


def running_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-label set per (src, dst) over the whole log, without expiry."""
    obs = detect.service_observations(kept(spark, data_dir))
    sets = state.running_sets(obs, ["src", "dst"], "label", reuse=materialize)
    watched = F.size(F.filter("members", lambda x: x.isin(*catalogs.WATCHLIST)))
    return sets.select("src", "dst", F.col("members").alias("labels"),
                       F.size("members").cast("long").alias("n"), watched.cast("long").alias("watched"),
                       "first_ts", "last_ts")


def watchlist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.watchlist_match(kept(spark, data_dir))


def watchlist_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.watchlist_score(kept(spark, data_dir))


def service_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.service_observations(kept(spark, data_dir))


def port_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.port_observations(kept(spark, data_dir))


def window_destinations(spark: SparkSession, data_dir: str, window: str = "20 seconds") -> DataFrame:
    ws = state.window_sets(kept(spark, data_dir), ["src", "proto"], "dst", fx.interval_us(window))
    return ws.select("window_start", "src", "proto", F.col("members").alias("destinations"), "n")


def window_services(spark: SparkSession, data_dir: str, window: str = "20 seconds") -> DataFrame:
    """Service labels per pair and window; a window whose lines all lack a label has an empty list."""
    obs = detect.service_observations(kept(spark, data_dir))
    ws = state.window_sets(obs, ["src", "dst"], "label", fx.interval_us(window))
    return ws.select("window_start", "src", "dst", F.col("members").alias("labels"), "n")


def state_episodes(spark: SparkSession, data_dir: str, ttl: str = "120 minutes") -> DataFrame:
    """Per (src, proto), activity split into episodes by idle gaps above ``ttl``."""
    k = kept(spark, data_dir)
    keys = ["src", "proto"]
    ttl_us = fx.interval_us(ttl)
    mb = materialize(state.member_buckets(k, keys, "dst", ttl_us))
    eps = state.episodes(k, keys, ttl_us, members=mb)
    mem = state.episode_members(k, keys, "dst", ttl_us, members=mb)
    sets = (mem.groupBy(*keys, "episode_start")
            .agg(F.array_sort(F.collect_list("member")).alias("destinations")))
    out = state.join_keys(eps, sets, keys + ["episode_start"])
    return out.select("src", "proto", "episode_start", "episode_end", "destinations",
                      F.size("destinations").cast("long").alias("n"), "lines")


SNAPSHOT_INSTANTS = [_ts(2026, 3, 10, 0, 0, 20), _ts(2026, 3, 20, 0, 0, 20), _ts(2026, 3, 30, 0, 0, 20)]


def state_snapshots(spark: SparkSession, data_dir: str, as_of: list | None = None,
                    ttl: str = "120 minutes") -> DataFrame:
    """Every (src, proto) alive at each instant with its current episode's set."""
    live = state.live_states(detector_input(spark, data_dir), ["src", "proto"], "dst",
                             as_of or SNAPSHOT_INSTANTS, fx.interval_us(ttl))
    return live.select("as_of", "src", "proto", F.col("members").alias("destinations"), "n")


DUMP_AS_OF = _ts(2026, 3, 31)


def alarm_state_dump_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DUMP_AS_OF,
                         ttl: str = "120 minutes") -> DataFrame:
    """Live detector sets at ``as_of`` as the text rows the rule engine reads:
    pattern 1 ``(src/proto,dst+dst)``, pattern 2 ``(src/dst,label+label)``."""
    k = detector_input(spark, data_dir)
    ttl_us = fx.interval_us(ttl)
    sweep = state.live_states(k, ["src", "proto"], "dst", [as_of], ttl_us)
    labels = detect.service_observations(k)
    enum = state.live_states(labels, ["src", "dst"], "label", [as_of], ttl_us)
    p1 = sweep.select(F.lit(1).alias("pattern"), "src", F.col("proto").alias("key2"), "members")
    p2 = enum.select(F.lit(2).alias("pattern"), "src", F.col("dst").alias("key2"), "members")
    both = p1.unionByName(p2)
    row = F.concat(F.lit("("), F.col("src"), F.lit("/"), F.coalesce("key2", F.lit("")), F.lit(","),
                   F.array_join("members", "+"), F.lit(")"))
    return both.withColumn("row", row)


def run_alarm_state_dump_job(spark: SparkSession, source: str, output: str,
                             as_of: dt.datetime = DUMP_AS_OF) -> DataFrame:
    """Write the dump as one text file per pattern, replacing the previous dump."""
    dump = materialize(alarm_state_dump_job(spark, source, as_of))
    for pattern in (1, 2):
        (dump.filter(F.col("pattern") == pattern).select("row").repartition(1)
         .write.mode("overwrite").text(f"{output.rstrip('/')}/result{pattern}"))
    return dump


SEED_CUTOFF = _ts(2026, 3, 15)


def store_sweep_snapshot(spark: SparkSession, data_dir: str, snapshot: str, cutoff: dt.datetime = SEED_CUTOFF) -> None:
    """Write the running destination state of the lines before ``cutoff`` to the new folder ``snapshot``."""
    _store_snapshot(kept(spark, data_dir), snapshot, cutoff)


def _store_snapshot(k: DataFrame, snapshot: str, cutoff: dt.datetime) -> None:
    _running_destinations(k.filter(F.col("ts") < F.lit(cutoff)), reuse=materialize).write.parquet(snapshot)


def continue_sweep_state(spark: SparkSession, data_dir: str, snapshot: str, updated: str,
                         since: dt.datetime = SEED_CUTOFF) -> DataFrame:
    """Fold the lines at or after ``since`` into the state stored in ``snapshot``.

    The result is written to the new folder ``updated``, from which the next run can continue.
    """
    return _continue_from(materialize(kept(spark, data_dir).select("src", "proto", "dst", "ts")), snapshot, updated, since)


def _continue_from(k: DataFrame, snapshot: str, updated: str, since: dt.datetime) -> DataFrame:
    spark = k.sparkSession
    newer = k.filter(F.col("ts") >= F.lit(since))
    fold_into_seed(spark.read.parquet(snapshot), newer).write.parquet(updated)
    return spark.read.parquet(updated)


def seeded_sweep_state(spark: SparkSession, data_dir: str, cutoff: dt.datetime = SEED_CUTOFF) -> DataFrame:
    """Sweep state continued from a snapshot that is stored first, in a fresh folder below the checkpoint root.

    The lines are parsed once for both steps.
    """
    path = scratch_path(spark, "sweep-state")
    k = materialize(kept(spark, data_dir).select("src", "proto", "dst", "ts"))
    _store_snapshot(k, f"{path}/seed", cutoff)
    return _continue_from(k, f"{path}/seed", f"{path}/next", cutoff)


def fold_into_seed(seed: DataFrame, newer: DataFrame) -> DataFrame:
    """Union a stored ``(src, proto, destinations, n, first_ts, last_ts)`` state
    with newer observations; keys only in the seed stay unchanged."""
    keys = ["src", "proto"]
    seed_members = seed.select(*keys, F.explode("destinations").alias("dst"))
    new_members = newer.select(*keys, "dst")
    members = seed_members.unionByName(new_members).distinct()
    sets = members.groupBy(*keys).agg(F.array_sort(F.collect_list("dst")).alias("destinations"))
    spans = (seed.select(*keys, "first_ts", "last_ts")
             .unionByName(newer.groupBy(*keys).agg(F.min("ts").alias("first_ts"),
                                                   F.max("ts").alias("last_ts")))
             .groupBy(*keys).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    out = state.join_keys(spans, sets, keys, "left")
    dests = F.coalesce("destinations", F.array().cast("array<string>"))
    return out.select(*keys, dests.alias("destinations"), F.size(dests).cast("long").alias("n"),
                      "first_ts", "last_ts")


def substring_destination_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original sweep state, where a destination joins only if its text is
    not already inside the joined set."""
    return state.substring_fold(kept(spark, data_dir), ["src", "proto"], reuse=materialize)


# ------------------------------------------------------------- signatures

def port_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.port_sequences(detect.port_observations(kept(spark, data_dir)))


def signature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = detect.port_sequences(detect.port_observations(kept(spark, data_dir)))
    return detect.signature_lookup(seqs, catalogs.signature_catalog(spark)).select(
        "window_start", "src", "dst", "sequence", "signature_id", "name")


def signature_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = detect.port_sequences(detect.port_observations(kept(spark, data_dir)))
    return detect.signature_classify(seqs)


def tumbling_signatures(spark: SparkSession, data_dir: str, window: str = "500 milliseconds") -> DataFrame:
    lines = logs(spark, data_dir).filter(F.col("parse_error").isNull())
    return detect.tumbling_signatures(lines, fx.interval_us(window))


def signature_hit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed window equal to a signature, as hit-file text rows."""
    return detect.signature_hit_rows(kept(spark, data_dir))


def run_signature_hit_log_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append hit rows to ``output``; rows already written are not repeated."""
    from firesieve.sources.sinks import append_new
    hits = signature_hit_log_job(spark, source)
    keyed = hits.withColumn("hit_id", F.sha2(F.concat_ws("|", F.unix_micros("window_end").cast("string"),
                                                         "row"), 256))
    append_new(spark, keyed, output, "hit_id")
    return hits


def signature_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line of text per signature hit: its name, ports and endpoints."""
    hits = signature_hit_log_job(spark, data_dir)
    name, ports = (F.element_at(F.create_map(*[F.lit(x) for row in catalogs.SIGNATURES for x in (row[0], text(row))]),
                                F.col("signature_id")) for text in (lambda r: r[2], lambda r: "+".join(r[1])))
    report = F.concat(F.lit("Hacking3 : "), name, F.lit("\tproto : "), ports, F.lit("\tsrc/dst : "), "src", F.lit("/"), "dst")
    return hits.select("window_end", "src", "dst", report.alias("report"))


def root_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyless variant: one port sequence per sliding window across all hosts."""
    return detect.keyless_sequences(kept(spark, data_dir))
