"""Column expressions for reading ``key=value`` firewall log lines.

Two readings exist.  *By name* (the default) tokenises the line with one regular
expression that honours double-quoted values, so a ``key=value`` inside a quoted
message never shadows a real field.  *By position* reproduces the original
detector: field ``n`` is the text after the ``n``-th ``=``, up to the next space.
Reading by name finds all tokens of a line in one pass, over Arrow batches of
lines.  All other expressions are built-in Spark functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firesieve.functions import tokens

# Workers get the reader with the query, so they need no copy of this package.
cloudpickle.register_pickle_by_value(tokens)
read_fields = tokens.read_fields

# White space removed from both ends of a line before it is read by name.
_EDGE_SPACE = " \t\r\n"

# Fields the typed log table reads by name.
NAMED_FIELDS = (
    "date", "time", "devname", "device_id", "log_id", "type", "subtype", "pri",
    "src", "dst", "dst_port", "status", "seq", "service", "proto",
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

DIGITS = r"^[0-9]+\z"


def trimmed(line: Column) -> Column:
    """The line without leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(line, F.lit(_EDGE_SPACE))


def named_fields(line: Column) -> Column:
    """The values of ``NAMED_FIELDS`` in a trimmed line, as one struct.

    The first token of a name counts; a value is null when absent or empty.
    """
    return _read_fields(line.cast("binary"))


@F.arrow_udf(T.StructType([T.StructField(name, T.StringType()) for name in NAMED_FIELDS]))
def _read_fields(lines: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(read_fields(lines, NAMED_FIELDS), list(NAMED_FIELDS))


def digits_to(col: Column, dtype: str) -> Column:
    """``col`` cast to ``dtype`` when it is all digits (and fits), else null."""
    return F.when(col.rlike(DIGITS), col.try_cast(dtype))


def log_id_class(log_id: Column) -> Column:
    """An all-digit log id as its integer value modulo 100, in plain decimal.

    The value modulo 100 is the number formed by the last two digits, which
    avoids overflow for ids of any length.
    """
    return F.when(log_id.rlike(DIGITS),
                  F.substring(log_id, -2, 2).cast("int").cast("string"))


def positional_field(line: Column, n: int) -> Column:
    """Text after the ``n``-th ``=`` up to the next space or the end; null if too few ``=``."""
    after = F.array_join(F.slice(F.split(line, "="), n + 1, 1 << 20), "=")
    return F.when(F.size(F.split(line, "=")) > n, F.substring_index(after, " ", 1))


def service_label(service: Column, proto: Column) -> Column:
    """Service label: the service when it holds ``/``, else ``proto/service``.

    A null service or proto gives a null label.
    """
    return (F.when(service.isNull() | proto.isNull(), F.lit(None).cast("string"))
            .when(service.contains("/"), service)
            .otherwise(F.concat(proto, F.lit("/"), service)))


def port_token(service: Column) -> Column:
    """The service text before its first ``/``, or ``?`` when it has none."""
    return F.when(service.contains("/"), F.substring_index(service, "/", 1)).otherwise(F.lit("?"))


def epoch_us(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, step_us: int) -> Column:
    """Start (epoch microseconds) of the ``step_us`` interval holding ``ts``."""
    us = F.unix_micros(ts)
    return (F.floor(us / F.lit(step_us)) * F.lit(step_us)).cast("long")


def micros_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def interval_us(text: str) -> int:
    """Microseconds in an interval such as ``"20 seconds"`` or ``"500 milliseconds"``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(amount) * scale)
