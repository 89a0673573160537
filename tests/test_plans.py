"""Parsing against a brute-force reader, and the shape of the plans built.

All log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

BASE = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)

# Parsed columns and the line key each one reads.
CHECKED = {"src": "src", "dst": "dst", "service": "service", "type": "type", "subtype": "subtype",
           "pri": "pri", "status": "status", "proto": "proto", "log_id": "log_id",
           "fw_device": "device_id", "devname": "devname"}


def brute_force_fields(line: str) -> dict[str, str]:
    """Read ``key=value`` tokens by scanning characters (first key wins).

    A token starts at the line start or after a space; its key is a run of
    characters other than space and ``=`` followed by ``=``.  A value opening
    with a double quote runs to the next quote or the end of the line, quotes
    removed; any other value runs to the next space, trailing commas removed.
    """
    text = line.strip(" \t\r\n")
    fields: dict[str, str] = {}
    p = 0
    while p < len(text):
        start = 0 if p == 0 and text[0] != " " else (p + 1 if text[p] == " " else -1)
        if start < 0:
            p += 1
            continue
        k = start
        while k < len(text) and text[k] not in " =":
            k += 1
        if k == start or k >= len(text) or text[k] != "=":
            p += 1
            continue
        key, v = text[start:k], k + 1
        if v < len(text) and text[v] == '"':
            close = text.find('"', v + 1)
            value = text[v + 1:] if close < 0 else text[v + 1:close]
            end = len(text) if close < 0 else close + 1
        else:
            stop = text.find(" ", v)
            stop = len(text) if stop < 0 else stop
            value = text[v:stop].rstrip(",")
            end = v + len(value)
        fields.setdefault(key, value)
        p = max(end, p + 1)
    return fields


def odd_lines(n: int, seed: int = 7) -> list[str]:
    """Lines of random tokens: quoted values with spaces, ``=`` and commas,
    trailing commas, empty values, unclosed quotes, keys repeated inside
    messages, double spaces and bare words."""
    rng = random.Random(seed)
    keys = list(CHECKED.values()) + ["date", "time", "seq", "msg", "vd", "x"]
    values = ["accept", "deny", "10.0.0.1", "6", "HTTP", "445/tcp", "a,b,,", "v,", ",", "",
              '"root"', '"two words"', '"src=9.9.9.9 status=deny"', '""', '"a,b",', 'ab"c', "é=ü"]
    out = []
    for _ in range(n):
        parts = [f"date=2026-03-02 time=10:00:{rng.randrange(60):02d}.000000"]
        for _ in range(rng.randrange(4, 18)):
            r = rng.random()
            if r < 0.08:
                parts.append("bare")
            else:
                parts.append(f"{rng.choice(keys)}={rng.choice(values)}")
        text = (" " if rng.random() < 0.2 else "") + rng.choice([" ", "  "]).join(parts)
        if rng.random() < 0.15:
            text += ' msg="unclosed ' + rng.choice(values)
        if rng.random() < 0.1:
            text = "  " + text + " \r"
        out.append(text)
    return out


def test_brute_force_reader_on_known_rows():
    fields = brute_force_fields('a=1, b="x y=2" c= d="open x=3')
    assert fields == {"a": "1", "b": "x y=2", "c": "", "d": "open x=3"}


def test_planner_broadcasts_the_rule_tables(spark, capsys):
    from firesieve.functions.catalogs import SIGNATURES, signature_catalog

    rules = signature_catalog(spark)
    assert rules.count() == len(SIGNATURES)
    spark.range(100).withColumn("signature_id", F.col("id").cast("int")).join(rules, "signature_id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
