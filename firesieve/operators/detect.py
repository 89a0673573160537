"""Detection rules: host sweeps, service enumeration and exploit signatures.

* Sweep (pattern 1): one ``(src, proto)`` reaches ``threshold`` distinct
  destinations within an episode.
* Enumeration (pattern 2): one ``(src, dst)`` touches ``threshold`` watched
  service labels within an episode.
* Signature (pattern 3): the ports one ``(src, dst)`` used inside a sliding
  window are exactly a known two-port exploit sequence.

Set rules alert once per key and episode, at the end of the first tumbling
window by whose end the threshold is reached (see :mod:`firesieve.operators.state`).
Signature matching needs only windows holding exactly two lines, so it reduces
each window to ``count``, first and last port with plain hash aggregates; the
full port sequences are built only by the operators that publish them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import catalogs, fields as fx
from firesieve.operators import state

WINDOW_US = 20 * 1_000_000
SIG_SIZE_US = 1_000_000
SIG_SLIDE_US = 500_000


# ---------------------------------------------------------------- observations

def sweep_observations(kept: DataFrame, key: str = "proto") -> DataFrame:
    """``(src, <key>, dst, ts)`` per kept line; ``key`` is the sweep key column."""
    return kept.select("src", key, "dst", "ts")


def service_observations(kept: DataFrame) -> DataFrame:
    """``(ts, seq, src, dst, label)`` per kept line (label may be null)."""
    return kept.select("ts", "seq", "src", "dst",
                       fx.service_label(F.col("service"), F.col("proto")).alias("label"))


def port_observations(kept: DataFrame) -> DataFrame:
    """``(ts, seq, src, dst, port)`` per kept line; ``?`` when the service has no ``/``."""
    return kept.select("ts", "seq", "src", "dst", fx.port_token(F.col("service")).alias("port"))


def flow_triples(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("src", "dst", "proto")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def watchlist_filter(label: Column, watchlist: list[str] | None = None) -> Column:
    return label.isin(*(watchlist or catalogs.WATCHLIST))


# ---------------------------------------------------------------- set rules

def sweep_alerts(kept: DataFrame, threshold: int = 5, key: str = "proto",
                 size_us: int = WINDOW_US, ttl_us: int | None = state.TTL_US,
                 reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pattern 1 alerts: ``alert_ts, src, <key>, evidence, score, episode_start``.

    ``reuse`` (such as a checkpoint) is applied to the reduced per-key, member
    and bucket table, which every later step reads more than once.
    """
    obs = sweep_observations(kept, key)
    keys = ["src", key]
    mb = state.member_buckets(obs, keys, "dst", ttl_us)
    mb = reuse(mb) if reuse else mb
    members = state.episode_members(obs, keys, "dst", ttl_us, members=mb)
    alerts = state.set_alerts(members, keys, threshold, size_us)
    return alerts.select("alert_ts", "src", key, "evidence", "score", "episode_start")


def enumeration_alerts(kept: DataFrame, threshold: int = 5, size_us: int = WINDOW_US,
                       ttl_us: int | None = state.TTL_US, match: str = "exact",
                       watchlist: list[str] | None = None,
                       reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pattern 2 alerts: ``alert_ts, src, dst, evidence, score, episode_start``.

    ``match="exact"`` counts labels equal to a watched one.  ``"substring"``
    reproduces the original scoring, where a label containing a watched one
    (``8161/udp`` for ``161/udp``) counts it; the member is then the watched label.
    """
    obs = service_observations(kept)
    keys = ["src", "dst"]
    wl = watchlist or catalogs.WATCHLIST
    if match == "exact":
        mb = state.member_buckets(obs, keys, "label", ttl_us)
        mb = reuse(mb) if reuse else mb
        members = state.episode_members(obs, keys, "label", ttl_us, watchlist_filter(F.col("member"), wl),
                                        members=mb)
    elif match == "substring":
        hits = F.filter(F.array(*[F.lit(w) for w in wl]), lambda w: F.instr(F.col("label"), w) > 0)
        expanded = obs.withColumn("watched", F.explode_outer(hits))
        mb = state.member_buckets(expanded, keys, "watched", ttl_us)
        mb = reuse(mb) if reuse else mb
        members = state.episode_members(expanded, keys, "watched", ttl_us, members=mb)
    else:
        raise ValueError("match must be 'exact' or 'substring'")
    alerts = state.set_alerts(members, keys, threshold, size_us)
    return alerts.select("alert_ts", "src", "dst", "evidence", "score", "episode_start")


def watchlist_score(kept: DataFrame, watchlist: list[str] | None = None) -> DataFrame:
    """Per pair: distinct watched labels (exact), distinct labels, and watched
    labels occurring as a substring of any of its labels."""
    wl = watchlist or catalogs.WATCHLIST
    obs = service_observations(kept)
    labels = obs.select("src", "dst", "label").distinct()
    lab = F.col("label")
    subs = [F.max(F.when(F.instr(lab, w) > 0, 1).otherwise(0)) for w in wl]
    return (labels.groupBy("src", "dst")
            .agg(F.count(F.when(watchlist_filter(lab, wl), 1)).alias("score"),
                 F.count(lab).alias("labels"),
                 sum(subs[1:], subs[0]).cast("long").alias("substring_score")))


def watchlist_match(kept: DataFrame, watchlist: list[str] | None = None) -> DataFrame:
    obs = service_observations(kept).filter(watchlist_filter(F.col("label"), watchlist))
    return (obs.groupBy("src", "dst", "label")
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- review

def threshold_counts(members: DataFrame, keys: list[str], thresholds: list[int]) -> DataFrame:
    """What each threshold of a set rule would raise: ``threshold, alerts, sources``.

    An episode raises one alert at every threshold up to its number of members,
    so one pass over the episodes' sizes answers for all thresholds.
    """
    sizes = members.groupBy(*keys, "episode_start").agg(F.count("*").alias("size"))
    per_source = sizes.groupBy("src").agg(*[F.count_if(F.col("size") >= t).alias(f"t{t}") for t in thresholds])
    total = per_source.agg(*[F.struct(F.lit(t).alias("threshold"), F.coalesce(F.sum(f"t{t}"), F.lit(0)).alias("alerts"),
                                      F.count_if(F.col(f"t{t}") > 0).alias("sources")).alias(f"t{t}")
                             for t in thresholds])
    return total.select(F.inline(F.array(*[f"t{t}" for t in thresholds])))


# Per pattern: the columns that name an alert's key, and the one that its evidence lists.
ALERT_KEYS = {1: (["src", "proto"], "dst"), 2: (["src", "dst"], "label"), 3: (["src", "dst"], "port")}


def alert_lines(alerts: DataFrame, kept: DataFrame, bucket_us: int = state.TTL_US) -> DataFrame:
    """The distinct lines that raised each alert, with their number of copies.

    ``alerts`` has ``pattern, src, dst, proto, signature_id, alert_ts, evidence``
    and ``since``, the time from which its lines count.  Lines meet alerts by
    key, member of the evidence and time bucket, so neither a busy source nor a
    long log fills one task, and few pairs fall outside an alert's time.
    """
    def bucket(us: Column) -> Column:
        return F.floor(us / F.lit(bucket_us)).cast("long")

    lines = kept.select("src", "dst", "proto", "ts", "line", bucket(F.unix_micros("ts")).alias("bucket"),
                        fx.service_label(F.col("service"), F.col("proto")).alias("label"),
                        fx.port_token(F.col("service")).alias("port"))
    wanted = (alerts.withColumn("member", F.explode(F.array_distinct("evidence")))
              .withColumn("bucket", F.explode(F.sequence(bucket(F.unix_micros("since")),
                                                         bucket(F.unix_micros("alert_ts") - 1)))))
    found = []
    for pattern, (keys, member) in ALERT_KEYS.items():
        mine = wanted.filter(F.col("pattern") == pattern).select(
            *keys, "member", "bucket", "signature_id", "alert_ts", "since")
        theirs = lines.select(*keys, F.col(member).alias("member"), "bucket", "ts", "line")
        pairs = state.join_keys(theirs, mine, [*keys, "member", "bucket"]).filter(
            (F.col("ts") >= F.col("since")) & (F.col("ts") < F.col("alert_ts")))
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("src", "dst", "proto")]
        found.append(pairs.select(F.lit(pattern).alias("pattern"), *names, "signature_id", "alert_ts", "ts", "line"))
    every = found[0].unionByName(found[1]).unionByName(found[2])
    return every.groupBy(*every.columns).agg(F.count("*").alias("copies"))


# ---------------------------------------------------------------- signatures

def window_starts(ts: Column, size_us: int, slide_us: int) -> Column:
    """Array of the starts (epoch us) of every sliding window holding ``ts``."""
    last = fx.floor_to(ts, slide_us)
    n = -(-size_us // slide_us)
    us = fx.epoch_us(ts)
    starts = [last - F.lit(i * slide_us) for i in range(n)]
    return F.filter(F.array(*starts), lambda s: us < s + F.lit(size_us))


def port_sequences(ports: DataFrame, keys: list[str] | None = None,
                   size_us: int = SIG_SIZE_US, slide_us: int = SIG_SLIDE_US) -> DataFrame:
    """All ports per window and key in ``(ts, seq)`` order, duplicates kept:
    ``window_start, keys..., sequence``.  ``keys=[]`` gives one sequence per window."""
    keys = ["src", "dst"] if keys is None else keys
    exploded = ports.select(*keys, "ts", "seq", "port",
                            F.explode(window_starts(F.col("ts"), size_us, slide_us)).alias("ws"))
    grouped = (exploded.groupBy("ws", *keys)
               .agg(F.array_sort(F.collect_list(F.struct("ts", "seq", "port"))).alias("items")))
    return grouped.select(fx.micros_ts(F.col("ws")).alias("window_start"), *keys,
                          F.transform("items", lambda x: x["port"]).alias("sequence"))


def signature_id_of(sequence: Column) -> Column:
    """Id of the signature equal to the whole sequence, else null."""
    expr = F.lit(None).cast("int")
    for sid, ports, _ in reversed(catalogs.SIGNATURES):
        expr = F.when(sequence == F.array(*[F.lit(p) for p in ports]), F.lit(sid)).otherwise(expr)
    return expr


def signature_contained(text: Column) -> Column:
    """Lowest signature id whose ``+``-joined ports occur inside ``text``, else 0."""
    expr = F.lit(0)
    for sid, ports, _ in reversed(catalogs.SIGNATURES):
        expr = F.when(F.instr(text, "+".join(ports)) > 0, F.lit(sid)).otherwise(expr)
    return expr


def signature_lookup(sequences: DataFrame, signatures: DataFrame) -> DataFrame:
    """Sequences equal as a whole to a signature, with its id and name.

    The signature table has a fixed size, so it is broadcast after a size check."""
    sig = signatures.select(F.col("ports").alias("sequence"), "signature_id", "name")
    return sequences.join(sig, "sequence")


def signature_classify(sequences: DataFrame) -> DataFrame:
    text = F.array_join("sequence", "+")
    return sequences.select("window_start", "src", "dst", text.alias("sequence_text"),
                            signature_contained(text).alias("signature_id"))


def pair_window_hits(ports: DataFrame, size_us: int = SIG_SIZE_US,
                     slide_us: int = SIG_SLIDE_US) -> DataFrame:
    """Windows whose whole port sequence per ``(src, dst)`` equals a signature.

    Only a window with exactly two lines can equal a two-port signature, so each
    window is reduced to its line count and its first and last ``(ts, seq, port)``
    with ordinary hash aggregates.  Output: ``ws`` (epoch us), ``src, dst,
    signature_id, first_ts, p1, p2``.
    """
    item = F.struct("ts", "seq", "port")
    exploded = ports.select("src", "dst", item.alias("item"),
                            F.explode(window_starts(F.col("ts"), size_us, slide_us)).alias("ws"))
    per = (exploded.groupBy("ws", "src", "dst")
           .agg(F.count(F.lit(1)).alias("lines"), F.min("item").alias("a"), F.max("item").alias("b")))
    two = per.filter(F.col("lines") == 2).select(
        "ws", "src", "dst", F.col("a.ts").alias("first_ts"),
        F.col("a.port").alias("p1"), F.col("b.port").alias("p2"))
    sid = signature_id_of(F.array("p1", "p2"))
    return two.withColumn("signature_id", sid).filter(F.col("signature_id").isNotNull())


def signature_alerts(kept: DataFrame, size_us: int = SIG_SIZE_US,
                     slide_us: int = SIG_SLIDE_US) -> DataFrame:
    """Pattern 3 alerts, one per pair, signature and first line time, from the
    earliest hitting window: ``alert_ts, src, dst, signature_id, evidence,
    score, first_ts``."""
    hits = pair_window_hits(port_observations(kept), size_us, slide_us)
    first = (hits.groupBy("src", "dst", "signature_id", "first_ts", "p1", "p2")
             .agg(F.min("ws").alias("ws")))
    return first.select(fx.micros_ts(F.col("ws") + F.lit(size_us)).alias("alert_ts"),
                        "src", "dst", "signature_id", F.array("p1", "p2").alias("evidence"),
                        F.col("signature_id").cast("long").alias("score"), "first_ts")


def signature_hit_rows(kept: DataFrame, size_us: int = SIG_SIZE_US,
                       slide_us: int = SIG_SLIDE_US) -> DataFrame:
    """Every hitting window as the detector's hit-file text ``(src/dst,p1+p2)``."""
    hits = pair_window_hits(port_observations(kept), size_us, slide_us)
    row = F.concat(F.lit("("), F.col("src"), F.lit("/"), F.col("dst"), F.lit(","),
                   F.col("p1"), F.lit("+"), F.col("p2"), F.lit(")"))
    return hits.select(fx.micros_ts(F.col("ws") + F.lit(size_us)).alias("window_end"),
                       "src", "dst", "signature_id", row.alias("row"))


def tumbling_signatures(lines: DataFrame, size_us: int = 500_000) -> DataFrame:
    """Keyed signature matches in non-overlapping windows (ICMP lines included)."""
    hits = pair_window_hits(port_observations(lines), size_us, size_us)
    return hits.select(fx.micros_ts(F.col("ws")).alias("window_start"), "src", "dst", "signature_id")


def keyless_sequences(kept: DataFrame, size_us: int = SIG_SIZE_US,
                      slide_us: int = SIG_SLIDE_US) -> DataFrame:
    """One sequence per sliding window across all hosts, over lines with ``/``,
    flagged with the signature it equals (else null)."""
    ports = port_observations(kept.filter(F.col("line").contains("/")))
    seqs = port_sequences(ports, keys=[], size_us=size_us, slide_us=slide_us)
    return seqs.withColumn("signature_id", signature_id_of(F.col("sequence")))


def signature_table(spark: SparkSession) -> DataFrame:
    return catalogs.signature_catalog(spark)
