"""Parsing raw lines into the typed log table, and line-level filters.

``parse_logs`` reads each line once with a single tokenising regular expression
and takes the fields by name from that one pass.  Bad rows never fail a job: they keep a
``parse_error`` reason instead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firesieve.functions import fields as fx

LOG_COLUMNS = (
    "recv_ts", "ts", "seq", "device_id", "src", "dst", "dst_port", "proto", "service",
    "type", "subtype", "pri", "status", "log_id", "line", "parse_error",
)

TRACKED_FIELDS = ("type", "subtype", "pri", "status", "service", "proto")


def parse_logs(lines: DataFrame, by: str = "name", also: tuple[str, ...] = ()) -> DataFrame:
    """Typed log table from ``(recv_ts, device_id, line)`` rows.

    Columns are ``LOG_COLUMNS`` plus ``fw_device`` and ``devname``, the device id
    and name written inside the line (``device_id`` stays the collector's tag).
    ``by="position"`` reads src, dst and proto by position as the original
    detector did; everything else is read by name.  Further columns of ``lines``
    named in ``also`` are passed through.
    """
    text = fx.trimmed(F.col("line"))
    # The typed fields are built inside a generator (one row out per row in):
    # filters on parsed fields stop above it instead of being pushed down with
    # a second reading of the line.
    tokens = lines.select("recv_ts", "device_id", "line", *also, text.alias("_text"),
                          fx.named_fields(text).alias("_fields"))
    val = {name: F.col(f"_fields.{name}") for name in fx.NAMED_FIELDS}
    ts = F.try_to_timestamp(F.concat_ws(" ", val["date"], val["time"]), F.lit(fx.TIME_FORMAT))
    src, dst, proto = val["src"], val["dst"], val["proto"]
    if by == "position":
        src = F.nullif(fx.positional_field(F.col("line"), 10), F.lit(""))
        dst = F.nullif(fx.positional_field(F.col("line"), 13), F.lit(""))
        proto = F.nullif(fx.positional_field(F.col("line"), 24), F.lit(""))
    elif by != "name":
        raise ValueError("by must be 'name' or 'position'")
    row = F.struct(
        ts.alias("ts"), fx.digits_to(val["seq"], "long").alias("seq"),
        src.alias("src"), dst.alias("dst"),
        fx.digits_to(val["dst_port"], "int").alias("dst_port"), proto.alias("proto"),
        val["service"].alias("service"), val["type"].alias("type"),
        val["subtype"].alias("subtype"), val["pri"].alias("pri"),
        val["status"].alias("status"), val["log_id"].alias("log_id"),
        val["device_id"].alias("fw_device"), val["devname"].alias("devname"),
        (F.col("_text") == "").alias("_blank"),
    )
    # The raw columns pass through beside the generator, so filters on them
    # (such as the detector input's text test) still reach the scan.
    generated = tokens.select("recv_ts", "device_id", "line", *also, F.inline(F.array(row)))
    typed = generated.select(
        "recv_ts", "ts", "seq", "device_id", "src", "dst", "dst_port", "proto", "service", "type",
        "subtype", "pri", "status", "log_id", "line", "fw_device", "devname", "_blank", *also)
    error = (F.when(F.col("_blank"), "empty")
             .when(F.col("ts").isNull(), "bad_time")
             .when(F.col("src").isNull(), "no_src")
             .when(F.col("dst").isNull(), "no_dst")
             .when(~F.coalesce(F.col("log_id").rlike(fx.DIGITS), F.lit(False)), "bad_log_id"))
    return typed.withColumn("parse_error", error).drop("_blank")


def typed_log_table(logs: DataFrame) -> DataFrame:
    """The typed log table with exactly its published columns."""
    return logs.select(*LOG_COLUMNS)


def quarantine(logs: DataFrame) -> DataFrame:
    """Rows that failed parsing, with the reason, for review and replay."""
    return logs.filter(F.col("parse_error").isNotNull()).select(
        "recv_ts", "device_id", "line", F.col("parse_error").alias("reason"))


def drop_icmp(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line lacks the exact lower-case text ``icmp`` anywhere."""
    return df.filter(~F.col(line_col).contains("icmp"))


def keep_port_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose raw line contains ``/`` anywhere."""
    return df.filter(F.col(line_col).contains("/"))


def is_kept(line_col: str = "line") -> Column:
    """Whether a parsed line is detector input: no parse error and no lower-case ``icmp``."""
    return F.col("parse_error").isNull() & ~F.col(line_col).contains("icmp")


def kept_lines(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Detector input: parsed without error and free of lower-case ``icmp``.

    One filter (the text test reaches the Parquet scan as a pushed filter).
    """
    return logs.filter(is_kept(line_col))


def kv_tokens(lines: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """``(field, value)`` tokens the way the counter job tokenises a line.

    Split on single spaces only, keep tokens with ``=``, delete every double
    quote and comma, then field is the text before the first ``=`` and value the
    text after it up to the next ``=``.  Empty values are skipped.  With
    ``fields``, other tokens than those whose field holds one of these texts may be left out.
    """
    tok = F.explode(F.split(F.col("line"), " ")).alias("tok")
    t = lines.select(tok).filter(F.col("tok").contains("="))
    if fields:
        # A quote or comma inside a name hides it until it is deleted.
        t = t.filter(reduce(or_, [F.col("tok").contains(text) for text in ('"', ",", *fields)]))
    clean = F.replace(F.replace(F.col("tok"), F.lit('"')), F.lit(","))
    after = clean.substr(F.instr(clean, "=") + 1, F.lit(1 << 30))
    pairs = t.select(F.substring_index(clean, "=", 1).alias("field"),
                     F.substring_index(after, "=", 1).alias("value"))
    return pairs.filter(F.col("value") != "")


def kv_pairs(lines: DataFrame) -> DataFrame:
    """Distinct ``(field, value)`` tokens with their number of occurrences."""
    return kv_tokens(lines).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def log_id_classes(lines: DataFrame) -> DataFrame:
    """Tokens whose field contains ``log_id``, reduced to ``id % 100``, counted."""
    cls = fx.log_id_class(F.col("value"))
    return (kv_tokens(lines, ("log_id",)).filter(F.col("field").contains("log_id"))
            .select(cls.alias("log_id_class")).filter(F.col("log_id_class").isNotNull())
            .groupBy("log_id_class").agg(F.count(F.lit(1)).alias("n")))


def counted_pairs(lines: DataFrame) -> DataFrame:
    """The pairs the counters consume: six tracked fields plus log id classes.

    The bag union of the two token streams is written as one projection over a
    single scan of the tokens.
    """
    tok = kv_tokens(lines, (*TRACKED_FIELDS, "log_id"))
    tracked = F.col("field").isin(*TRACKED_FIELDS)
    is_log_id = F.col("field").contains("log_id")
    field = F.when(tracked, F.col("field")).when(is_log_id, F.lit("log_id"))
    value = F.when(tracked, F.col("value")).when(is_log_id, fx.log_id_class(F.col("value")))
    return (tok.select(field.alias("field"), value.alias("value"))
            .filter(F.col("field").isNotNull() & F.col("value").isNotNull())
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))


def positional_fields(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Fields read by position as the original detector did (src 10, dst 13, key 24)."""
    positions = positions or {"src_pos": 10, "dst_pos": 13, "key_pos": 24}
    return lines.select("recv_ts", "line", *[
        fx.positional_field(F.col("line"), n).alias(name) for name, n in positions.items()])


def dedup_resent(lines: DataFrame) -> DataFrame:
    """One row per distinct ``(recv_ts, device_id, line)`` with its number of copies."""
    return lines.groupBy("recv_ts", "device_id", "line").agg(F.count(F.lit(1)).alias("copies"))
