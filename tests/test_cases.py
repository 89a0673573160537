"""Hand-written cases: small inputs built here, including odd and broken rows.

All log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from firesieve.operators import alerts as A
from firesieve.operators import detect, state
from firesieve.operators.sequences import previous_value, running_sum
from firesieve.plans import detection

BASE = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)  # a 20 s window boundary


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def line(t: dt.datetime, src="10.0.0.1", dst="203.0.113.1", service="21/tcp", proto="6", seq=0,
         msg="two words", extra="") -> str:
    u = t.astimezone(dt.timezone.utc)
    return (f"date={u:%Y-%m-%d} time={u:%H:%M:%S.%f} devname=fw1 device_id=FW01 log_id=0021000002 "
            f"type=traffic subtype=allowed pri=notice vd=\"root\", src={src} srcname=h1 src_port=1024 "
            f"dst={dst} dstname=remote dst_port=21 status=accept seq={seq} policyid=1 duration=0 sent=0 "
            f"rcvd=0 msg=\"{msg}\"{extra} service={service} proto={proto} rule=0")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ------------------------------------------------------------------ parsing


# ------------------------------------------------------------------ sweep


def test_substring_index_equals_the_fold_text_by_text(spark):
    """Made-up members over few letters, so that many contain each other; one key has a plus sign, one a long text."""
    rng = random.Random(5)
    rows = [(f"k{k % 5}", "".join(rng.choices("ab.", k=rng.randint(0, 7))), at(rng.randint(0, 40)), rng.randint(0, 3))
            for k in range(600)]
    rows += [("k1", "a+b", at(7), 0), ("k2", "ab" * 40, at(20), 1), ("k3", None, at(1), 1), (None, "aa", at(3), 1), ("k9", None, at(1), 1)]
    first = {}
    for key, text, ts, seq in rows:
        seen = first.setdefault(key, {})
        if text is not None:
            seen[text] = min(seen.get(text, (ts, seq)), (ts, seq))
    want = {}
    for key, seen in first.items():
        joined = ""
        for text in sorted(seen, key=lambda t: (seen[t], t)):
            joined = text if not joined else joined if text in joined else f"{joined}+{text}"
        want[key] = joined, joined.count("+") + 1
    obs = spark.createDataFrame(rows, "key string, dst string, ts timestamp, seq int")
    assert {r["key"]: (r["joined"], r["members"]) for r in state.substring_fold(obs, ["key"]).collect()} == want


# ------------------------------------------------------------------ enumeration

# Made up: five watched labels, one that merely contains a watched one, and one unwatched.
ENUM_LABELS = ["79/tcp", "111/tcp", "514/tcp", "161/udp", "1434/udp", "2110/tcp", "8080/tcp"]


# ------------------------------------------------------------------ signatures


def test_signature_classify_is_substring(spark):
    df = spark.createDataFrame([(BASE, "a", "b", ["1445", "4444"]), (BASE, "a", "c", ["9", "8"])],
                               "window_start timestamp, src string, dst string, sequence array<string>")
    got = dict((r["dst"], r["signature_id"]) for r in detect.signature_classify(df).collect())
    assert got == {"b": 3, "c": 0}


# ------------------------------------------------------------------ counters


# ------------------------------------------------------------------ state at instants


# ------------------------------------------------------------------ alerts and mail

def test_unread_increases(spark):
    rows = [(BASE, "p", c) for c in (0, 2, 2, 1, 3)]
    rows = [(at(3 * i), h, c) for i, (_, h, c) in enumerate(rows)]
    polls = spark.createDataFrame(rows, "poll_ts timestamp, handset string, unread int")
    prev = previous_value(polls, ["handset"], "poll_ts", "unread", "previous", default=0)
    ups = collect(prev.filter(F.col("unread") > F.col("previous")), "poll_ts")
    assert ups == [(at(3).replace(tzinfo=None),), (at(12).replace(tzinfo=None),)]


def test_running_sum_across_day_buckets(spark):
    rows = [(BASE + dt.timedelta(hours=10 * i), "r", 1) for i in range(7)]
    df = spark.createDataFrame(rows, "t timestamp, k string, d int")
    out = running_sum(df, ["k"], "t", "d", "s")
    assert sorted(r["s"] for r in out.collect()) == list(range(1, 8))


def test_rendered_message_template(spark):
    ev = spark.createDataFrame(
        [(7, dt.datetime(2026, 3, 1, 13, 5, 9, tzinfo=dt.timezone.utc), 1, "10.0.0.1", None, "6",
          ["192.0.2.1", "192.0.2.2"], 5, None)],
        "event_id long, raised_ts timestamp, pattern int, src string, dst string, proto string, "
        "evidence array<string>, score int, signature_id int")
    rec = spark.createDataFrame([("ops@example.net", True, None)],
                                "recipient string, active boolean, patterns array<int>")
    msg = A.render_notifications(ev, rec).collect()[0]
    assert msg["subject"] == "2026-03-01, 01:05:09 PMPort Scan attempt Notify Mail"
    assert msg["body"] == ("2026-03-01, 01:05:09 PM\n\n\nsrc :10.0.0.1\n proto :6\n"
                           " dst :192.0.2.1+192.0.2.2\n")


def test_alarm_job_is_idempotent(spark, root, scratch):
    import os
    d = os.path.join(root, "sf0.001")
    out = os.path.join(scratch, "alerts")
    detection.run_alarm_detect_job(spark, d, out)
    first = spark.read.parquet(out).count()
    detection.run_alarm_detect_job(spark, d, out)
    assert spark.read.parquet(out).count() == first
    assert first == detection.alarm_detect_job(spark, d).count()
