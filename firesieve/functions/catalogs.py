"""Rule tables: counted categories, danger values, watched services, signatures.

The tables are tiny and fixed in size; the planner broadcasts them by itself.
Callers may pass their own DataFrames with the same columns instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Counted categories, per field in catalogue order (26 values).
CATEGORIES: list[tuple[str, list[str]]] = [
    ("type", ["event", "traffic", "virus", "webfilter"]),
    ("subtype", ["other", "allowed"]),
    ("status", ["accept", "start", "deny"]),
    ("service", ["DNS", "HTTP", "HTTPS", "IRC", "UDP"]),
    ("proto", ["0", "6", "17"]),
    ("pri", ["notice", "warning", "info", "critical", "debug", "error"]),
    ("log_id", ["4", "2", "7"]),
]

# Danger values and the field each is read from, in the danger series' order.
DANGER: list[tuple[str, str]] = [
    ("type", "virus"),
    ("status", "deny"),
    ("pri", "critical"),
    ("pri", "error"),
    ("pri", "warning"),
]

# Watched service labels for service enumeration (16 labels).
WATCHLIST: list[str] = [
    "21/tcp", "23/tcp", "79/tcp", "110/tcp", "111/tcp", "135/tcp", "512/tcp",
    "513/tcp", "514/tcp", "1433/tcp", "1434/tcp", "32771/tcp",
    "135/udp", "161/udp", "1434/udp", "32771/udp",
]

# Exploit signatures: id, the two ports in order, and the notification title.
SIGNATURES: list[tuple[int, tuple[str, str], str]] = [
    (1, ("80", "9999"), "MS FrontPage Server Extension Buffer Overflow"),
    (2, ("135", "9191"), "MS Messenger Heap Overflow"),
    (3, ("445", "4444"), "LSASS.DLL RPC Buffer Overflow"),
    (4, ("389", "31337"), "IPswitch IMAIL LDAP"),
    (5, ("135", "7175"), "Windows XP/2000 Return into Libc"),
    (6, ("23", "2001"), "Solaris /bin/login Remote Root Exploit"),
    (7, ("21", "19800"), "WFTPD STAT Command Remote Exploit"),
]

# Titles of the two set-based patterns, by pattern number.
PATTERN_TITLES: dict[int, str] = {1: "Port Scan", 2: "Service Enumeration"}


def category_rows() -> list[tuple[str, str, int, bool]]:
    """(field, value, ordinal, is_danger) for the 26 counted categories."""
    danger = set(DANGER)
    rows, ordinal = [], 0
    for field, values in CATEGORIES:
        for value in values:
            rows.append((field, value, ordinal, (field, value) in danger))
            ordinal += 1
    return rows


def category_catalog(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("field", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("is_danger", T.BooleanType(), False),
    ])
    return spark.createDataFrame(category_rows(), schema)


def signature_catalog(spark: SparkSession) -> DataFrame:
    """``(signature_id, ports, name)``, as SQL values, so that the planner knows how small the table is."""
    rows = ", ".join(f"({sid}, array('{a}', '{b}'), '{name}')" for sid, (a, b), name in SIGNATURES)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(signature_id, ports, name)")


def service_watchlist(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("label", T.StringType(), False)])
    return spark.createDataFrame([(x,) for x in WATCHLIST], schema)


def mail_titles(spark: SparkSession) -> DataFrame:
    """(mail_type, title): type 1 and 2 for the set patterns, id + 2 per signature."""
    schema = T.StructType([
        T.StructField("mail_type", T.IntegerType(), False),
        T.StructField("title", T.StringType(), False),
    ])
    rows = [(1, PATTERN_TITLES[2]), (2, PATTERN_TITLES[1])]
    rows += [(sid + 2, name) for sid, _, name in SIGNATURES]
    return spark.createDataFrame(rows, schema)
