"""Reports for the people who answer alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.operators import detect, response
from firesieve.plans.alerting import collapse_reraised_alerts
from firesieve.plans.common import DETECTOR_COLUMNS, kept, logs, materialize
from firesieve.plans.detection import all_alerts

LEARN_UNTIL = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def custom_signature_job(spark: SparkSession, data_dir: str, signatures: DataFrame | None = None,
                         since: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Who used one of the caller's port sequences from ``since`` on.

    ``signatures`` has an array column ``ports``.  By default these are all
    sequences of plain port numbers that one pair used in a window before ``since``.
    """
    sequences = materialize(detect.port_sequences(detect.port_observations(kept(spark, data_dir))))
    if signatures is None:
        whole = (F.size("sequence") > 1) & F.forall("sequence", lambda p: p.rlike(r"^[0-9]+\z"))
        ended = F.unix_micros("window_start") + detect.SIG_SIZE_US <= F.unix_micros(F.lit(since))
        signatures = sequences.filter(whole & ended).select(F.col("sequence").alias("ports")).distinct()
    found = response.signature_search(sequences.filter(F.col("window_start") >= F.lit(since)), signatures)
    return found.select("src", "dst", F.array_join("ports", "+").alias("signature"), "windows", "first_window")


def attack_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that a source first found in a sweep and later probed or exploited."""
    return response.attack_chains(materialize(collapse_reraised_alerts(spark, data_dir)))


def block_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic that blocking every alerted source for a day would have stopped."""
    lines = materialize(logs(spark, data_dir).filter(F.col("parse_error").isNull())
                        .select(*DETECTOR_COLUMNS, F.contains("line", F.lit("icmp")).alias("icmp")))
    blocks = materialize(response.alert_blocks(all_alerts(lines.filter(~F.col("icmp")), reuse=materialize)))
    return response.blocked_traffic(blocks, lines)
