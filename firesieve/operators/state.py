"""Keyed detector state as tables: windows, episodes, running sets, snapshots.

The original detector grew one set per key across micro-batches and forgot a key
after an idle timeout.  Here the same state is derived declaratively:

* **Episodes** (gaps-and-islands).  Observations are first reduced to one row per
  key and time bucket of width ``ttl`` (min, max, count), with map-side partial
  aggregation.  No gap longer than ``ttl`` can fall inside such a bucket, so
  episode breaks are found by a window over the buckets of a key, whose size is
  bounded by the time span divided by ``ttl`` rather than by the key's volume.
  A hot key (a scanner with a third of all rows) is therefore never sorted in
  one task.
* **First-seen members.**  Each member (destination, label) is reduced to its
  first time per key, bucket and episode before any per-key grouping.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firesieve.functions import fields as fx

TTL_US = 120 * 60 * 1_000_000
# Longest member whose parts are indexed by the substring fold.
INDEXED_LENGTH = 64


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating ``cols`` with nulls equal (null is a key value)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def join_keys(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null-safe equality, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in cols:
            out = out.withColumn(c, F.coalesce(left[c], F.col(f"__r_{c}")))
    return out.drop(*[f"__r_{c}" for c in cols])


def member_buckets(obs: DataFrame, keys: list[str], member: str | None,
                   ttl_us: int | None = TTL_US, ts: str = "ts") -> DataFrame:
    """One pass over the observations: per key, member and ``ttl`` bucket the
    first and last time and the number of lines (map-side combined).

    Bucket statistics, episodes and member tables are all derived from this
    table, so the input is scanned once and its exchange is reused.
    """
    bucket = fx.floor_to(F.col(ts), ttl_us) if ttl_us else F.lit(0).cast("long")
    m = F.col(member) if member else F.lit(None).cast("string")
    return (obs.groupBy(*keys, m.alias("member"), bucket.alias("bucket"))
            .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 F.count(F.lit(1)).alias("lines")))


def bucket_stats(obs: DataFrame, keys: list[str], ttl_us: int | None = TTL_US,
                 ts: str = "ts", members: DataFrame | None = None) -> DataFrame:
    """Per key and ``ttl`` bucket: first and last observation time and line count."""
    mb = members if members is not None else member_buckets(obs, keys, None, ttl_us, ts)
    return (mb.groupBy(*keys, "bucket")
            .agg(F.min("first_ts").alias("lo"), F.max("last_ts").alias("hi"), F.sum("lines").alias("lines")))


def bucket_episodes(stats: DataFrame, keys: list[str], ttl_us: int | None = TTL_US) -> DataFrame:
    """Tag each key bucket with ``episode_start``: a new episode begins when the
    gap from the previous observation exceeds ``ttl`` (exactly ``ttl`` continues)."""
    if not ttl_us:
        w = Window.partitionBy(*keys)
        return stats.withColumn("episode_start", F.min("lo").over(w))
    w = Window.partitionBy(*keys).orderBy("bucket")
    prev_hi = F.lag("hi").over(w)
    gap = fx.epoch_us(F.col("lo")) - fx.epoch_us(prev_hi)
    new = prev_hi.isNull() | (gap > F.lit(ttl_us))
    tagged = stats.withColumn("_start", F.when(new, F.col("lo")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.withColumn("episode_start", F.max("_start").over(running)).drop("_start")


def episodes(obs: DataFrame, keys: list[str], ttl_us: int | None = TTL_US,
             ts: str = "ts", members: DataFrame | None = None) -> DataFrame:
    """One row per key and episode: ``episode_start``, ``episode_end``, ``lines``."""
    tagged = bucket_episodes(bucket_stats(obs, keys, ttl_us, ts, members), keys, ttl_us)
    return (tagged.groupBy(*keys, "episode_start")
            .agg(F.max("hi").alias("episode_end"), F.sum("lines").alias("lines")))


def episode_members(obs: DataFrame, keys: list[str], member: str,
                    ttl_us: int | None = TTL_US, member_filter: Column | None = None,
                    ts: str = "ts", members: DataFrame | None = None) -> DataFrame:
    """First observation time of each member per key and episode.

    Episodes are cut on all of ``obs``; members come from the rows passing
    ``member_filter`` (written against the column ``member``) with a non-null
    member.  Output: ``keys..., episode_start, member, first_ts``.
    """
    mb = members if members is not None else member_buckets(obs, keys, member, ttl_us, ts)
    tagged = bucket_episodes(bucket_stats(obs, keys, ttl_us, ts, mb), keys, ttl_us)
    src = mb.filter(F.col("member").isNotNull())
    if member_filter is not None:
        src = src.filter(member_filter)
    joined = join_keys(src.select(*keys, "member", "bucket", "first_ts"),
                       tagged.select(*keys, "bucket", "episode_start"), keys + ["bucket"])
    return (joined.groupBy(*keys, "episode_start", "member")
            .agg(F.min("first_ts").alias("first_ts")))


def threshold_crossings(members: DataFrame, keys: list[str], threshold: int,
                        size_us: int) -> DataFrame:
    """Per key and episode, the end of the first tumbling window of ``size_us``
    by whose end ``threshold`` distinct members have been seen: ``alert_ts``.

    New members are counted per window (bounded by the time span), then a
    running sum over the windows of one key-episode finds the crossing.
    """
    wend = fx.floor_to(F.col("first_ts"), size_us) + F.lit(size_us)
    per_window = (members.groupBy(*keys, "episode_start", wend.alias("wend"))
                  .agg(F.count(F.lit(1)).alias("new")))
    w = (Window.partitionBy(*keys, "episode_start").orderBy("wend")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = F.sum("new").over(w)
    crossed = per_window.withColumn("cum", cum).filter(
        (F.col("cum") >= threshold) & (F.col("cum") - F.col("new") < threshold))
    return crossed.select(*keys, "episode_start", fx.micros_ts(F.col("wend")).alias("alert_ts"))


def set_alerts(members: DataFrame, keys: list[str], threshold: int, size_us: int) -> DataFrame:
    """Alerts for set-valued detectors: ``keys..., episode_start, alert_ts,
    evidence`` (sorted members seen by ``alert_ts``) and ``score`` (their number)."""
    hits = threshold_crossings(members, keys, threshold, size_us)
    seen = join_keys(members, hits, keys + ["episode_start"]).filter(F.col("first_ts") < F.col("alert_ts"))
    return (seen.groupBy(*keys, "episode_start", "alert_ts")
            .agg(F.array_sort(F.collect_list("member")).alias("evidence"))
            .withColumn("score", F.size("evidence").cast("long")))


def running_sets(obs: DataFrame, keys: list[str], member: str, ts: str = "ts",
                 member_filter: Column | None = None,
                 reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Whole-log set per key, no expiry: ``members`` sorted, ``n``, first/last ts.

    One map-side combined pass reduces the observations to one row per key and
    member (null members keep the key's time span); the span and the set are
    both read from that table (through ``reuse``, such as a checkpoint, when
    given), so the per-key collect sees each member once.
    """
    per = (obs.groupBy(*keys, F.col(member).alias("member"))
           .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))
    per = reuse(per) if reuse else per
    span = per.groupBy(*keys).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    src = per.filter(F.col("member").isNotNull())
    if member_filter is not None:
        src = src.filter(member_filter)
    sets = src.groupBy(*keys).agg(F.array_sort(F.collect_list("member")).alias("members"))
    out = join_keys(span, sets, keys, "left")
    return out.withColumn("members", F.coalesce("members", F.array().cast("array<string>")))


def window_sets(obs: DataFrame, keys: list[str], member: str, size_us: int,
                ts: str = "ts") -> DataFrame:
    """Distinct members per tumbling window and key: ``window_start, keys...,
    members`` (sorted), ``n``."""
    wstart = fx.micros_ts(fx.floor_to(F.col(ts), size_us)).alias("window_start")
    distinct = obs.select(wstart, *keys, member).distinct()
    return (distinct.groupBy("window_start", *keys)
            .agg(F.array_sort(F.collect_list(member)).alias("members"))
            .withColumn("n", F.size("members").cast("long")))


def live_states(obs: DataFrame, keys: list[str], member: str, as_of: list,
                ttl_us: int = TTL_US, ts: str = "ts",
                member_filter: Column | None = None) -> DataFrame:
    """The state alive at each instant of ``as_of``.

    A key is alive at ``t`` when its latest observation before ``t`` is at most
    ``ttl`` earlier; its state is the members of that observation's episode
    seen before ``t``.  Output: ``as_of, keys..., members`` (sorted), ``n``.
    Each observation is paired only with the instants after it through a
    generator over the literal instant list, not a join.
    """
    instants = F.array(*[F.lit(t).cast("timestamp") for t in as_of])
    later = F.filter(instants, lambda t: t > F.col(ts))
    before = obs.select(*keys, ts, F.explode(later).alias("as_of"))
    last = before.groupBy("as_of", *keys).agg(F.max(ts).alias("last_obs"))
    alive = last.filter(fx.epoch_us(F.col("as_of")) - fx.epoch_us(F.col("last_obs")) <= F.lit(ttl_us))
    mb = member_buckets(obs, keys, member, ttl_us, ts)
    eps = episodes(obs, keys, ttl_us, ts, mb).select(*keys, "episode_start", "episode_end")
    live = join_keys(alive, eps, keys).filter(
        (F.col("episode_start") <= F.col("last_obs")) & (F.col("last_obs") <= F.col("episode_end")))
    mem = episode_members(obs, keys, member, ttl_us, member_filter, ts, mb)
    seen = join_keys(mem, live.select(*keys, "episode_start", "as_of"), keys + ["episode_start"])
    seen = seen.filter(F.col("first_ts") < F.col("as_of"))
    sets = (seen.groupBy("as_of", *keys)
            .agg(F.array_sort(F.collect_list("member")).alias("members")))
    out = join_keys(live.select("as_of", *keys), sets, ["as_of"] + keys, "left")
    out = out.withColumn("members", F.coalesce("members", F.array().cast("array<string>")))
    return out.withColumn("n", F.size("members").cast("long"))


def substring_fold(obs: DataFrame, keys: list[str], member: str = "dst",
                   ts: str = "ts", seq: str = "seq",
                   reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The original set fold: a member joins the ``+``-joined text only when its
    text does not already occur inside it.  Members are taken once each, in
    order of first observation ``(ts, seq, member)``; nulls are no members.
    Output: ``keys..., joined, members`` (number of ``+`` plus one).

    A member without ``+`` occurs in the joined text exactly when an earlier
    member contains it.  Which texts lie inside which is worked out once for all
    keys.  Every member then hands its own first observation to the texts inside
    it, and one aggregation by text finds the members that an earlier one
    contains; the work of a busy key is spread over all tasks.  Keys
    with a member that holds a ``+`` or is longer than ``INDEXED_LENGTH`` are
    folded text by text.  ``reuse`` stages the table of distinct members, which
    several steps read.
    """
    at = F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), F.col(member).alias("m"))
    first = obs.groupBy(*keys, F.col(member).alias("text")).agg(F.min(at).alias("own"))
    first = reuse(first) if reuse else first
    odd = F.col("text").contains("+") | (F.length("text") > INDEXED_LENGTH)
    odd_keys = first.filter(odd).select(*keys).distinct().withColumn("odd", F.lit(True))
    marked = join_keys(first, odd_keys, keys, "left")
    plain = marked.filter(F.col("odd").isNull() & (F.length("text") > 0)).drop("odd")

    # No member is shorter than the shortest one, so shorter parts need no look.
    shortest = plain.agg(F.min(F.length("text"))).first()[0] or 1
    size = F.length("text")
    parts = F.transform(F.sequence(F.lit(shortest), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.substring(F.col("text"), start, n)))
    nobody = F.lit(None).cast(plain.schema["own"].dataType)
    texts = plain.select("text").distinct()
    inside = (texts.filter(size > shortest)
              .select(F.col("text").alias("whole"), F.explode(F.array_distinct(F.flatten(parts))).alias("text"))
              .join(texts, "text", "left_semi").select(F.col("whole").alias("text"), F.col("text").alias("part")))
    holders = plain.join(inside, "text").select(*keys, F.col("part").alias("text"), nobody.alias("own"), F.col("own").alias("holder"))
    joined = (plain.withColumn("holder", nobody).unionByName(holders).groupBy(*keys, "text")
              .agg(F.min("own").alias("own"), F.min("holder").alias("holder"))
              .filter(F.col("own").isNotNull() & (F.col("holder").isNull() | (F.col("own") < F.col("holder")))))
    sets = joined.groupBy(*keys).agg(F.array_sort(F.collect_list("own")).alias("kept")).select(
        *keys, F.array_join(F.col("kept.m"), "+").alias("joined"))

    folded = (marked.filter(F.col("odd") & F.col("text").isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_list("own")).alias("all"))
              .select(*keys, fold_texts(F.col("all.m")).alias("joined")))
    found = sets.unionByName(folded)
    found = join_keys(first.select(*keys).distinct(), found, keys, "left").withColumn("joined", F.coalesce("joined", F.lit("")))
    plus = F.length("joined") - F.length(F.replace("joined", F.lit("+"), F.lit("")))
    return found.withColumn("members", (plus + 1).cast("long"))


def fold_texts(texts: Column) -> Column:
    """Join texts with ``+`` one by one, without those that the joined text holds already."""
    return F.aggregate(texts, F.lit(""), lambda acc, m: F.when(acc == "", m).when(F.instr(acc, m) > 0, acc)
                       .otherwise(F.concat(acc, F.lit("+"), m)))
