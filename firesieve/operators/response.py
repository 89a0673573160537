"""What follows an alert: a caller's own signatures, attack stages, and the effect of blocking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firesieve.functions import fields as fx
from firesieve.operators import state

DAY_US = 86_400 * 1_000_000


def port_text(ports: Column) -> Column:
    """Ports as text with a ``/`` around each; no port holds one, so whole ports match whole ports."""
    return F.concat(F.lit("/"), F.array_join(ports, "/"), F.lit("/"))


def signature_search(sequences: DataFrame, signatures: DataFrame) -> DataFrame:
    """Windows whose port sequence holds a signature, its ports side by side and in order.

    ``sequences`` has ``window_start, src, dst, sequence``; ``signatures`` has
    ``ports``, arrays of two or more, in any number and length.  Returns ``src, dst,
    ports, windows, first_window``.

    A signature is looked up by its first 2, 4, 8, ... ports, as many as it has.
    Each distinct sequence is cut into runs of these lengths once, however many
    windows repeat it, and only sequences that share such a run are compared.
    """
    windows = sequences.filter(F.size("sequence") > 1).groupBy("src", "dst", "sequence").agg(
        F.count("*").alias("windows"), F.min("window_start").alias("first_window"))
    runs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.floor(F.log2(F.size("sequence"))).cast("int")),
        lambda p: F.transform(F.sequence(F.lit(0), F.size("sequence") - F.pow(F.lit(2), p).cast("int")),
                              lambda i: F.xxhash64(F.slice("sequence", i + 1, F.pow(F.lit(2), p).cast("int"))))))
    cut = windows.select("sequence").distinct().withColumn("run", F.explode(F.array_distinct(runs)))
    first = F.slice("ports", F.lit(1), F.pow(F.lit(2), F.floor(F.log2(F.size("ports")))).cast("int"))
    held = (cut.join(signatures.select("ports").distinct().withColumn("run", F.xxhash64(first)), "run")
            .filter(F.contains(port_text(F.col("sequence")), port_text(F.col("ports")))).select("sequence", "ports"))
    return windows.join(held, "sequence").groupBy("src", "dst", "ports").agg(
        F.sum("windows").alias("windows"), F.min("first_window").alias("first_window"))


def attack_chains(incidents: DataFrame) -> DataFrame:
    """Hosts that a source swept and attacked later: ``src, dst, swept_ts, probed_ts, exploited_ts``.

    ``incidents`` has ``pattern, src, dst, evidence, first_ts``.  The times are those of the
    earliest sweep that lists the host, and of the first enumeration and first exploit after it.
    """
    swept = (incidents.filter(F.col("pattern") == 1)
             .select("src", F.explode(F.array_distinct("evidence")).alias("dst"), "first_ts")
             .groupBy("src", "dst").agg(F.min("first_ts").alias("swept_ts")))
    attacks = incidents.filter(F.col("pattern").isin(2, 3)).select("src", "dst", "pattern", "first_ts")
    return (attacks.join(swept, ["src", "dst"]).filter(F.col("first_ts") > F.col("swept_ts"))
            .groupBy("src", "dst", "swept_ts")
            .agg(F.min(F.when(F.col("pattern") == 2, F.col("first_ts"))).alias("probed_ts"),
                 F.min(F.when(F.col("pattern") == 3, F.col("first_ts"))).alias("exploited_ts")))


def alert_blocks(alerts: DataFrame, block_us: int = DAY_US) -> DataFrame:
    """The times in which each alerted source is blocked: ``src, block_start, block_end, alerts``.

    Every alert blocks its source for ``block_us``; blocks that overlap or touch are one.
    """
    stats = alerts.groupBy("src", fx.floor_to(F.col("alert_ts"), block_us).alias("bucket")).agg(
        F.min("alert_ts").alias("lo"), F.max("alert_ts").alias("hi"), F.count("*").alias("n"))
    return state.bucket_episodes(stats, ["src"], block_us).groupBy("src", F.col("episode_start").alias("block_start")).agg(
        fx.micros_ts(F.max(F.unix_micros("hi")) + F.lit(block_us)).alias("block_end"), F.sum("n").alias("alerts"))


def blocked_traffic(blocks: DataFrame, lines: DataFrame) -> DataFrame:
    """``blocks`` with the lines each would have stopped, the accepted ones among them, and their destinations.

    Lines meet blocks by source and day, and are reduced to one row per
    destination first, so a scanner's lines never gather in one task.
    """
    def day(us: Column) -> Column:
        return F.floor(us / F.lit(DAY_US)).cast("long")

    days = blocks.select("src", "block_start", "block_end", F.explode(F.sequence(
        day(F.unix_micros("block_start")), day(F.unix_micros("block_end") - 1))).alias("day"))
    hits = (lines.select("src", "dst", "status", "ts", day(F.unix_micros("ts")).alias("day")).join(days, ["src", "day"])
            .filter((F.col("ts") >= F.col("block_start")) & (F.col("ts") < F.col("block_end"))))
    stopped = (hits.groupBy("src", "block_start", "dst")
               .agg(F.count("*").alias("lines"), F.count_if(F.col("status") == "accept").alias("accepted"))
               .groupBy("src", "block_start")
               .agg(F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted"), F.count("dst").alias("destinations")))
    return blocks.join(stopped, ["src", "block_start"], "left").fillna(0, ["lines", "accepted", "destinations"]).select(
        "src", "block_start", "block_end", "alerts", "lines", "accepted", "destinations")
