"""Alert handling: titles, notification rendering, polling views, incidents.

The rule tables involved (titles, recipients) have a fixed small size; the
recipients list is expanded to one row per pattern it subscribes to and joined
on the pattern with a broadcast hint, so no nested-loop join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firesieve.functions import catalogs, fields as fx
from firesieve.operators import state

PATTERNS = (1, 2, 3)
ALERT_SENDER = "alerts@notify.example.net"
TIME_TEXT = "yyyy-MM-dd, hh:mm:ss a"


def mail_type(pattern: Column, signature_id: Column) -> Column:
    """Notification type: 2 for sweeps, 1 for enumeration, signature id + 2."""
    known = signature_id.between(1, len(catalogs.SIGNATURES))
    return (F.when(pattern == 1, F.lit(2)).when(pattern == 2, F.lit(1))
            .when((pattern == 3) & known, signature_id + 2).cast("int"))


def title_of(mtype: Column) -> Column:
    expr = F.lit(None).cast("string")
    rows = [(1, catalogs.PATTERN_TITLES[2]), (2, catalogs.PATTERN_TITLES[1])]
    rows += [(sid + 2, name) for sid, _, name in catalogs.SIGNATURES]
    for t, title in reversed(rows):
        expr = F.when(mtype == t, F.lit(title)).otherwise(expr)
    return expr


def alert_titles(events: DataFrame) -> DataFrame:
    mt = mail_type(F.col("pattern"), F.col("signature_id"))
    return events.select("event_id", "pattern", mt.alias("mail_type"), title_of(mt).alias("title"))


def normalise_address(col: Column) -> Column:
    """Mail address regardless of case and white space anywhere in it."""
    return F.lower(F.regexp_replace(col, r"\s+", ""))


def subscriptions(recipients: DataFrame) -> DataFrame:
    """``(recipient, pattern)`` for active recipients; null patterns mean all."""
    all_patterns = F.array(*[F.lit(p) for p in PATTERNS])
    active = recipients.filter(F.col("active"))
    return active.select("recipient", F.explode(F.coalesce("patterns", all_patterns)).alias("pattern"))


def rendered(alerts: DataFrame, ts_col: str) -> DataFrame:
    """Add ``subject`` and ``body`` to alert rows (pattern, src, dst, proto,
    evidence, signature_id and the time column ``ts_col``)."""
    t = F.date_format(F.col(ts_col), TIME_TEXT)
    title = title_of(mail_type(F.col("pattern"), F.col("signature_id")))
    ev = F.array_join("evidence", "+")
    p = F.coalesce(F.col("proto"), ev)
    d = F.coalesce(F.col("dst"), ev)
    subject = F.concat(t, title, F.lit(" attempt Notify Mail"))
    body = F.concat(t, F.lit("\n\n\n"), F.lit("src :"), F.col("src"), F.lit("\n"),
                    F.lit(" proto :"), p, F.lit("\n"), F.lit(" dst :"), d, F.lit("\n"))
    return alerts.withColumn("subject", subject).withColumn("body", body)


def message_id(*cols: Column) -> Column:
    """Deterministic message id from the alert id and the recipient."""
    return F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256).substr(1, 32)


def render_notifications(events: DataFrame, recipients: DataFrame, sender: str = "alerts") -> DataFrame:
    """One message per alert event and subscribed recipient."""
    subs = subscriptions(recipients)
    joined = events.join(subs, "pattern")
    out = rendered(joined, "raised_ts")
    return out.select(message_id(F.col("event_id"), F.col("recipient")).alias("message_id"),
                      "event_id", F.lit(sender).alias("sender"), "recipient", "subject", "body")


def forward_alerts(events: DataFrame, requests: DataFrame, sender: str = "alerts") -> DataFrame:
    """Chosen alerts rendered for the recipients operators asked for, once per
    event and normalised recipient; requests naming no event are dropped."""
    req = (requests.select("event_id", normalise_address(F.col("recipient")).alias("recipient"))
           .distinct())
    joined = events.join(req, "event_id")
    out = rendered(joined, "raised_ts")
    return out.select(message_id(F.col("event_id"), F.col("recipient")).alias("message_id"),
                      "event_id", F.lit(sender).alias("sender"), "recipient", "subject", "body")


def reconcile_mail(messages: DataFrame, mail: DataFrame) -> DataFrame:
    """Rendered ``messages`` against delivered ``mail``, one row per event and recipient in either.

    ``expected`` tells whether a message was rendered, ``mails`` how many were
    delivered, with the first times of sending and reading.  Mail that names no
    event is left out.
    """
    wanted = messages.select("event_id", normalise_address(F.col("recipient")).alias("recipient")).distinct()
    sent = (mail.filter(F.col("event_id").isNotNull())
            .groupBy("event_id", normalise_address(F.col("recipient")).alias("recipient"))
            .agg(F.count("*").alias("mails"), F.min("sent_ts").alias("first_sent_ts"),
                 F.min("read_ts").alias("first_read_ts")))
    both = wanted.withColumn("expected", F.lit(True)).join(sent, ["event_id", "recipient"], "full")
    return both.select("event_id", "recipient", F.coalesce("expected", F.lit(False)).alias("expected"),
                       F.coalesce("mails", F.lit(0)).cast("long").alias("mails"), "first_sent_ts", "first_read_ts")


def qualifying(events: DataFrame) -> DataFrame:
    """Events the rule engine raises: score >= 5 for patterns 1 and 2, >= 1 for 3."""
    q = (((F.col("pattern").isin(1, 2)) & (F.col("score") >= 5))
         | ((F.col("pattern") == 3) & (F.col("score") >= 1)))
    return events.filter(q)


def ceil_to(ts: Column, step_us: int) -> Column:
    """Epoch us of the first multiple of ``step_us`` at or after ``ts``."""
    us = F.unix_micros(ts)
    return (-F.floor(-us / F.lit(step_us)) * F.lit(step_us)).cast("long")


def recent_alerts(events: DataFrame, every_us: int = 10_000_000, within_us: int = 30_000_000) -> DataFrame:
    """Each qualifying event at every poll whose trailing window holds it
    (``poll - within < raised_ts <= poll``)."""
    first = ceil_to(F.col("raised_ts"), every_us)
    n = within_us // every_us
    polls = F.array(*[first + F.lit(i * every_us) for i in range(n)])
    us = F.unix_micros("raised_ts")
    polls = F.filter(polls, lambda p: p - F.lit(within_us) < us)
    q = qualifying(events)
    exploded = q.select(F.explode(polls).alias("p"), "event_id", "pattern", "src", "score")
    return exploded.select(fx.micros_ts(F.col("p")).alias("poll_ts"), "event_id", "pattern", "src", "score")


def repeat_counts(events: DataFrame, until, every_us: int = 10_000_000) -> DataFrame:
    """Per event: first poll at or after it and the number of polls through ``until``."""
    first = ceil_to(F.col("raised_ts"), every_us)
    end = F.unix_micros(F.lit(until).cast("timestamp"))
    n = F.when(first > end, F.lit(0)).otherwise(F.floor((end - first) / F.lit(every_us)) + 1)
    return events.select("event_id", fx.micros_ts(first).alias("first_poll"), n.cast("long").alias("polls"))


CONTENT = ["pattern", "src", "dst", "proto", "evidence", "score", "signature_id"]


def collapse_reraised(events: DataFrame, gap_us: int = 60_000_000) -> DataFrame:
    """Fold repeated raises of the same content into incidents (a new incident
    after a gap above ``gap_us``).

    Uses the bucketed gaps-and-islands of :mod:`firesieve.operators.state`, so a
    long-standing alert raised thousands of times is not sorted in one task.
    """
    bucket = fx.floor_to(F.col("raised_ts"), gap_us)
    stats = (events.groupBy(*CONTENT, bucket.alias("bucket"))
             .agg(F.min("raised_ts").alias("lo"), F.max("raised_ts").alias("hi"),
                  F.count(F.lit(1)).alias("raises"),
                  F.min(F.struct("raised_ts", "event_id")).alias("first")))
    tagged = state.bucket_episodes(stats, CONTENT, gap_us)
    out = (tagged.groupBy(*CONTENT, "episode_start")
           .agg(F.min("first").alias("first"), F.max("hi").alias("last_ts"), F.sum("raises").alias("raises")))
    return out.select(F.col("first.event_id").alias("first_event_id"), *CONTENT,
                      F.col("episode_start").alias("first_ts"), "last_ts",
                      F.col("raises").cast("long").alias("raises"))


# The white space a regular expression's \s matches, trimmed from both ends of
# a dumped row.
_SPACE = " \t\n\x0b\f\r"


def decoded_fields(row: Column) -> list[Column]:
    """``decoded`` flag, ``src``, ``key2`` and ``evidence_text`` of a dumped
    ``(a/b,v)`` text row (null fields when it does not have that shape)."""
    text = F.btrim(row, F.lit(_SPACE))
    pattern = r"(?s)^\(([^/]*)/([^,]*),(.*)\)\z"
    ok = F.coalesce(text.rlike(pattern), F.lit(False))
    return [ok.alias("decoded"),
            F.when(ok, F.regexp_extract(text, pattern, 1)).alias("src"),
            F.when(ok, F.regexp_extract(text, pattern, 2)).alias("key2"),
            F.when(ok, F.regexp_extract(text, pattern, 3)).alias("evidence_text")]


def decode_state_rows(rows: DataFrame) -> DataFrame:
    """Decode ``(a/b,v)`` text rows: ``src``, ``key2``, ``evidence_text`` and a
    ``decoded`` flag (false for rows that do not have that shape)."""
    return rows.select("*", *decoded_fields(F.col("row")))


def cep_score(pattern: Column, text: Column) -> Column:
    """Score of a decoded row as the rule engine computes it."""
    plus = F.length(text) - F.length(F.regexp_replace(text, r"\+", ""))
    labels = F.array(*[F.lit(w) for w in catalogs.WATCHLIST])
    watched = F.size(F.filter(labels, lambda w: F.instr(text, w) > 0))
    from firesieve.operators.detect import signature_contained
    return (F.when(pattern == 1, plus + 1).when(pattern == 2, watched)
            .when(pattern == 3, signature_contained(text)).cast("int"))


def cep_scoring(rows: DataFrame) -> DataFrame:
    """Qualifying distinct decoded rows with their first dump time and dumps.

    A trimmed row text and its decoded ``(src, key2, evidence_text)`` determine
    each other (the text is ``(src/key2,evidence_text)``), so dumps are first
    reduced to one row per pattern and trimmed text (map-side combined), and
    only those distinct rows are decoded and scored; a key dumped again at
    every dump is read by the patterns once.
    """
    trimmed = rows.select("pattern", "dump_ts", F.btrim(F.col("row"), F.lit(_SPACE)).alias("row"))
    distinct = (trimmed.groupBy("pattern", "row")
                .agg(F.min("dump_ts").alias("first_dump_ts"), F.count(F.lit(1)).alias("dumps")))
    # Decoded inside a one-row-per-row generator: the filters below cannot be
    # pushed beneath it into the pre-aggregation, so each distinct row is
    # decoded and scored once, in small generated code.
    dec = (distinct.select("pattern", "first_dump_ts", "dumps",
                           F.inline(F.array(F.struct(*decoded_fields(F.col("row"))))))
           .filter(F.col("decoded")))
    scored = dec.withColumn("score", cep_score(F.col("pattern"), F.col("evidence_text")))
    q = (((F.col("pattern").isin(1, 2)) & (F.col("score") >= 5))
         | ((F.col("pattern") == 3) & (F.col("score") >= 1)))
    return scored.filter(q).select("pattern", "src", "key2", "evidence_text", "score", "first_dump_ts", "dumps")
