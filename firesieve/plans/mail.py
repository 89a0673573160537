"""Mailbox and phone reports: unread alert mail over time, read latency, totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.functions import fields as fx
from firesieve.operators import alerts as A
from firesieve.operators.sequences import previous_value, running_sum
from firesieve.plans.common import table

UTC = dt.timezone.utc
POLL_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
POLL_END = dt.datetime(2026, 4, 5, tzinfo=UTC)
POLL_US = 3_000_000


def alert_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert mail only, recipients normalised."""
    mail = table(spark, data_dir, "alert_mail")
    is_alert = F.lower(F.trim(F.col("sender"))) == A.ALERT_SENDER
    return mail.filter(is_alert).withColumn("recipient", A.normalise_address(F.col("recipient")))


def unread_changes(mail: DataFrame, start: dt.datetime, end: dt.datetime, every_us: int) -> DataFrame:
    """Per recipient, every poll where its unread count changes:
    ``recipient, poll_ts, unread, previous``.

    A message is unread at poll ``p`` when ``sent_ts <= p`` and ``read_ts`` is
    null or after ``p``; it adds +1 at its first poll and -1 at the first poll
    at or after ``read_ts``.  Deltas are summed per poll and accumulated with a
    day-bucketed running sum, so a busy mailbox is not sorted in one task.
    """
    s_us = fx.epoch_us(F.lit(start).cast("timestamp"))
    e_us = fx.epoch_us(F.lit(end).cast("timestamp"))
    on = F.greatest(A.ceil_to(F.col("sent_ts"), every_us), s_us)
    off = A.ceil_to(F.col("read_ts"), every_us)
    events = F.array(F.struct(on.alias("p"), F.lit(1).alias("d")),
                     F.struct(off.alias("p"), F.lit(-1).alias("d")))
    live = mail.filter(F.col("read_ts").isNull() | (off > on))
    deltas = (live.select("recipient", F.inline(events))
              .filter(F.col("p").isNotNull() & (F.col("p") < e_us) & (F.col("p") >= s_us))
              .groupBy("recipient", "p").agg(F.sum("d").alias("d"))
              .filter(F.col("d") != 0)
              .withColumn("poll_ts", fx.micros_ts(F.col("p"))))
    summed = running_sum(deltas, ["recipient"], "poll_ts", "d", "unread")
    return summed.select("recipient", "poll_ts", F.col("unread").cast("long"),
                         (F.col("unread") - F.col("d")).cast("long").alias("previous"))


def unread_counts(spark: SparkSession, data_dir: str, start: dt.datetime = POLL_START,
                  end: dt.datetime = POLL_END, every: str = "3 seconds") -> DataFrame:
    """Unread alert mail per recipient at every poll where the count changes."""
    return unread_changes(alert_mail(spark, data_dir), start, end, fx.interval_us(every))


def unread_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls where a recipient's unread alert count rose (the phone notifies)."""
    return unread_counts(spark, data_dir).filter(F.col("unread") > F.col("previous"))


def _distinct_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = table(spark, data_dir, "unread_polls")
    return (polls.groupBy("handset", "poll_ts", "unread")
            .agg(F.min("account").alias("account")))


def latest_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handset: its latest successful count and the length of its history."""
    polls = _distinct_polls(spark, data_dir)
    ok = F.when(F.col("unread").isNotNull(), F.struct("poll_ts", "unread", "account"))
    agg = (polls.groupBy("handset")
           .agg(F.count(F.lit(1)).alias("polls"), F.max(ok).alias("ok"),
                F.max(F.struct("poll_ts", "account")).alias("any")))
    return agg.select("handset", F.coalesce("ok.account", "any.account").alias("account"), "polls",
                      F.col("ok.poll_ts").alias("latest_ts"), F.col("ok.unread").alias("latest_unread"))


def phone_unread_notify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A notification at every poll whose unread count is above the handset's
    previous successful poll (the first poll compares with 0)."""
    polls = _distinct_polls(spark, data_dir).filter(F.col("unread").isNotNull())
    prev = previous_value(polls, ["handset"], "poll_ts", "unread", "previous", default=0,
                          tiebreak=["unread"])
    return (prev.filter(F.col("unread") > F.col("previous"))
            .select("handset", "account", "poll_ts", "unread", F.col("previous").cast("int")))


def mail_read_latency(spark: SparkSession, data_dir: str, accuracy: int = 100000) -> DataFrame:
    """Per recipient: alert mails, read and never-read counts, and the median
    and 90th percentile read delay in seconds (approximate percentiles)."""
    mail = alert_mail(spark, data_dir)
    delay = F.when(F.col("read_ts") >= F.col("sent_ts"),
                   (F.unix_micros("read_ts") - F.unix_micros("sent_ts")) / F.lit(1e6))
    pct = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    agg = (mail.groupBy("recipient")
           .agg(F.count(F.lit(1)).alias("mails"), F.count(delay).alias("read"),
                F.count(F.when(F.col("read_ts").isNull(), 1)).alias("never"), pct.alias("p")))
    return agg.select("recipient", "mails", "read", "never",
                      F.col("p")[0].cast("double").alias("p50"), F.col("p")[1].cast("double").alias("p90"))


def recipient_mail_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised recipient: all mail, alert mail, alert mail never read,
    and whether it is on the notification list (and active)."""
    mail = table(spark, data_dir, "alert_mail")
    is_alert = F.lower(F.trim(F.col("sender"))) == A.ALERT_SENDER
    per = (mail.groupBy(A.normalise_address(F.col("recipient")).alias("recipient"))
           .agg(F.count(F.lit(1)).alias("mails"), F.count(F.when(is_alert, 1)).alias("alert_mails"),
                F.count(F.when(is_alert & F.col("read_ts").isNull(), 1)).alias("unread_end")))
    listed = table(spark, data_dir, "alert_recipients").select(
        A.normalise_address(F.col("recipient")).alias("recipient"), F.col("active").alias("_active"))
    out = per.join(listed, "recipient", "left")
    return out.select("recipient", "mails", "alert_mails", "unread_end",
                      F.col("_active").isNotNull().alias("listed"), F.col("_active").alias("active"))
