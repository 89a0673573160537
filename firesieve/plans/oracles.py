"""Reference SQL (DuckDB dialect) stating what the reports return.

Each statement reads the stored tables registered as views under their own
names (``fw_lines``, ``alert_events``, ...).  The statements are written
directly from the reports' definitions with plain window functions and joins --
a different route from the Spark plans, which use bucketed, skew-safe
algorithms -- and the tests compare both.  Reports whose output is
approximate by design or spans tens of millions of generated rows have no
statement here.
"""

from __future__ import annotations

from firesieve.functions import catalogs

# --------------------------------------------------------------------------
# Shared building blocks (common table expressions, without the leading WITH)

_FIELDS = ("date", "time", "devname", "device_id", "log_id", "type", "subtype", "pri",
           "src", "dst", "dst_port", "status", "seq", "service", "proto")

_FIELD_SELECT = ",\n    ".join(f"nullif(vs[list_position(ks, '{f}')], '') AS f_{f}" for f in _FIELDS)

LOGS_CTE = rf"""
raw_ AS (
  SELECT recv_ts, device_id, line,
         regexp_replace(line, e'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t
  FROM fw_lines
), tok_ AS (
  SELECT *, regexp_extract_all(t, '(?:^| )[^ =]+=(?:"[^"]*"?|[^ ]*)') AS toks FROM raw_
), kv_ AS (
  SELECT *,
    list_transform(toks, lambda x: split_part(ltrim(x), '=', 1)) AS ks,
    list_transform(toks, lambda x: CASE WHEN starts_with(substr(x, strpos(x, '=') + 1), '"')
        THEN regexp_replace(substr(x, strpos(x, '=') + 1), '^"|"$', '', 'g')
        ELSE regexp_replace(substr(x, strpos(x, '=') + 1), ',+$', '') END) AS vs
  FROM tok_
), f_ AS (
  SELECT recv_ts, device_id, line, t,
    {_FIELD_SELECT}
  FROM kv_
), typed_ AS (
  SELECT recv_ts,
    try_strptime(f_date || ' ' || f_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])::TIMESTAMP AS ts,
    CASE WHEN regexp_full_match(f_seq, '[0-9]+') THEN TRY_CAST(f_seq AS BIGINT) END AS seq,
    device_id, f_src AS src, f_dst AS dst,
    CASE WHEN regexp_full_match(f_dst_port, '[0-9]+') THEN TRY_CAST(f_dst_port AS INTEGER) END AS dst_port,
    f_proto AS proto, f_service AS service, f_type AS type, f_subtype AS subtype, f_pri AS pri,
    f_status AS status, f_log_id AS log_id, line, t,
    f_device_id AS fw_device, f_devname AS devname
  FROM f_
), logs AS (
  SELECT *,
    CASE WHEN t = '' THEN 'empty'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN src IS NULL THEN 'no_src'
         WHEN dst IS NULL THEN 'no_dst'
         WHEN NOT coalesce(regexp_full_match(log_id, '[0-9]+'), false) THEN 'bad_log_id'
    END AS parse_error
  FROM typed_
), kept AS (
  SELECT * FROM logs WHERE parse_error IS NULL AND NOT contains(line, 'icmp')
)"""

_WATCH = ", ".join(f"'{w}'" for w in catalogs.WATCHLIST)

LABELS_CTE = r"""
labelled AS (
  SELECT ts, seq, src, dst, proto, service,
    CASE WHEN service IS NULL OR proto IS NULL THEN NULL
         WHEN contains(service, '/') THEN service
         ELSE proto || '/' || service END AS label
  FROM kept
)"""

PORTS_CTE = r"""
ported AS (
  SELECT ts, seq, src, dst, line, status,
    CASE WHEN contains(service, '/') THEN split_part(service, '/', 1) ELSE '?' END AS port
  FROM kept
)"""

_SIG_CASE_EQ = "CASE " + " ".join(
    f"WHEN seqs = ['{a}', '{b}'] THEN {sid}" for sid, (a, b), _ in catalogs.SIGNATURES) + " END"

_SIG_CASE_SUB = "CASE " + " ".join(
    f"WHEN contains(txt, '{a}+{b}') THEN {sid}" for sid, (a, b), _ in catalogs.SIGNATURES) + " ELSE 0 END"

_SIG_NAME = "CASE " + " ".join(
    f"WHEN sid = {sid} THEN '{name}'" for sid, _, name in catalogs.SIGNATURES) + " END"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _episodes_sql(keys: str, obs: str, member: str, member_where: str = "TRUE") -> str:
    """Per key: observations with an episode number (gap above 120 min) and the
    first time of each member in each episode."""
    return f"""
g_ AS (
  SELECT *, lag(ts) OVER (PARTITION BY {keys} ORDER BY ts) AS prev_ts FROM {obs}
), e_ AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 7200000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY {keys} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep
  FROM g_
), ep_ AS (
  SELECT *, min(ts) OVER (PARTITION BY {keys}, ep) AS episode_start FROM e_
), m_ AS (
  SELECT {keys}, episode_start, {member} AS member, min(ts) AS first_ts
  FROM ep_ WHERE {member} IS NOT NULL AND ({member_where})
  GROUP BY ALL
)"""


def _alerts_sql(keys: str, threshold: int = 5, size_us: int = 20_000_000) -> str:
    return f"""
r_ AS (
  SELECT *, row_number() OVER (PARTITION BY {keys}, episode_start ORDER BY first_ts, member) AS rn FROM m_
), hit_ AS (
  SELECT {keys}, episode_start, (epoch_us(first_ts) // {size_us} + 1) * {size_us} AS end_us
  FROM r_ WHERE rn = {threshold}
), alerts_ AS (
  SELECT h.*, make_timestamp(h.end_us) AS alert_ts,
    (SELECT list(m.member ORDER BY m.member) FROM m_ m
      WHERE {" AND ".join(f"m.{k} IS NOT DISTINCT FROM h.{k}" for k in keys.split(", "))}
        AND m.episode_start = h.episode_start AND epoch_us(m.first_ts) < h.end_us) AS evidence
  FROM hit_ h
)"""


SWEEP_ALERTS = _with(LOGS_CTE, _episodes_sql("src, proto", "kept", "dst"), _alerts_sql("src, proto")) + """
SELECT alert_ts, src, proto, evidence, len(evidence)::BIGINT AS score, episode_start FROM alerts_"""

SWEEP_BY_PORT = _with(LOGS_CTE, _episodes_sql("src, dst_port", "kept", "dst"),
                      _alerts_sql("src, dst_port")) + """
SELECT alert_ts, src, dst_port, evidence, len(evidence)::BIGINT AS score, episode_start FROM alerts_"""

ENUMERATION_ALERTS = _with(LOGS_CTE, LABELS_CTE,
                           _episodes_sql("src, dst", "labelled", "label", f"label IN ({_WATCH})"),
                           _alerts_sql("src, dst")) + """
SELECT alert_ts, src, dst, evidence, len(evidence)::BIGINT AS score, episode_start FROM alerts_"""

_WINDOWED_PORTS = r"""
w_ AS (
  SELECT ts, seq, src, dst, port, (epoch_us(ts) // 500000) * 500000 AS ws FROM ported
  UNION ALL
  SELECT ts, seq, src, dst, port, (epoch_us(ts) // 500000) * 500000 - 500000 AS ws FROM ported
), s_ AS (
  SELECT ws, src, dst, list(port ORDER BY ts, seq NULLS FIRST, port) AS seqs,
         min(ts) AS first_ts, count(*) AS n
  FROM w_ GROUP BY ws, src, dst
)"""

PORT_SEQUENCES = _with(LOGS_CTE, PORTS_CTE, _WINDOWED_PORTS) + """
SELECT make_timestamp(ws) AS window_start, src, dst, seqs AS sequence FROM s_"""

SIGNATURE_ALERTS = _with(LOGS_CTE, PORTS_CTE, _WINDOWED_PORTS) + f"""
, h_ AS (SELECT *, {_SIG_CASE_EQ} AS sid FROM s_)
SELECT make_timestamp(min(ws) + 1000000) AS alert_ts, src, dst, sid AS signature_id,
       any_value(seqs) AS evidence, sid::BIGINT AS score, first_ts
FROM h_ WHERE sid IS NOT NULL GROUP BY src, dst, sid, first_ts"""

SIGNATURE_LOOKUP = _with(LOGS_CTE, PORTS_CTE, _WINDOWED_PORTS) + f"""
, h_ AS (SELECT *, {_SIG_CASE_EQ} AS sid FROM s_)
SELECT make_timestamp(ws) AS window_start, src, dst, seqs AS sequence, sid AS signature_id,
       {_SIG_NAME} AS name
FROM h_ WHERE sid IS NOT NULL"""

SIGNATURE_CLASSIFY = _with(LOGS_CTE, PORTS_CTE, _WINDOWED_PORTS) + f"""
, t_ AS (SELECT *, array_to_string(seqs, '+') AS txt FROM s_)
SELECT make_timestamp(ws) AS window_start, src, dst, txt AS sequence_text, {_SIG_CASE_SUB} AS signature_id
FROM t_"""

SIGNATURE_HIT_LOG = _with(LOGS_CTE, PORTS_CTE, _WINDOWED_PORTS) + f"""
, h_ AS (SELECT *, {_SIG_CASE_EQ} AS sid FROM s_)
SELECT make_timestamp(ws + 1000000) AS window_end, src, dst, sid AS signature_id,
       '(' || src || '/' || dst || ',' || array_to_string(seqs, '+') || ')' AS row
FROM h_ WHERE sid IS NOT NULL"""

TUMBLING_SIGNATURES = _with(LOGS_CTE) + f"""
, p_ AS (
  SELECT ts, seq, src, dst,
    CASE WHEN contains(service, '/') THEN split_part(service, '/', 1) ELSE '?' END AS port,
    (epoch_us(ts) // 500000) * 500000 AS ws
  FROM logs WHERE parse_error IS NULL
), s_ AS (
  SELECT ws, src, dst, list(port ORDER BY ts, seq NULLS FIRST, port) AS seqs FROM p_ GROUP BY ALL
), h_ AS (SELECT *, {_SIG_CASE_EQ} AS sid FROM s_)
SELECT make_timestamp(ws) AS window_start, src, dst, sid AS signature_id FROM h_ WHERE sid IS NOT NULL"""

ROOT_SIGNATURE = _with(LOGS_CTE) + f"""
, p_ AS (
  SELECT ts, seq, CASE WHEN contains(service, '/') THEN split_part(service, '/', 1) ELSE '?' END AS port
  FROM kept WHERE contains(line, '/')
), w_ AS (
  SELECT ts, seq, port, (epoch_us(ts) // 500000) * 500000 AS ws FROM p_
  UNION ALL
  SELECT ts, seq, port, (epoch_us(ts) // 500000) * 500000 - 500000 AS ws FROM p_
), s_ AS (SELECT ws, list(port ORDER BY ts, seq NULLS FIRST, port) AS seqs FROM w_ GROUP BY ws)
SELECT make_timestamp(ws) AS window_start, seqs AS sequence, {_SIG_CASE_EQ} AS signature_id FROM s_"""

INGEST = _with(LOGS_CTE) + """
SELECT recv_ts, ts, seq, device_id, src, dst, dst_port, proto, service, type, subtype, pri, status,
       log_id, line, parse_error FROM logs"""

QUARANTINE = _with(LOGS_CTE) + """
SELECT recv_ts, device_id, line, parse_error AS reason FROM logs WHERE parse_error IS NOT NULL"""

DROP_ICMP = "SELECT recv_ts, device_id, line FROM fw_lines WHERE NOT contains(line, 'icmp')"

DEDUP = "SELECT recv_ts, device_id, line, count(*) AS copies FROM fw_lines GROUP BY ALL"

_KV_CTE = r"""
tk_ AS (SELECT unnest(string_split(line, ' ')) AS tok FROM fw_lines),
cl_ AS (SELECT replace(replace(tok, '"', ''), ',', '') AS c FROM tk_ WHERE contains(tok, '=')),
pairs_ AS (SELECT split_part(c, '=', 1) AS field, split_part(c, '=', 2) AS value FROM cl_
           WHERE split_part(c, '=', 2) <> '')"""

KV_PAIRS = _with(_KV_CTE) + " SELECT field, value, count(*) AS n FROM pairs_ GROUP BY ALL"

LOG_ID_CLASS = _with(_KV_CTE) + """
SELECT CAST(CAST(right(value, 2) AS INTEGER) AS VARCHAR) AS log_id_class, count(*) AS n
FROM pairs_ WHERE contains(field, 'log_id') AND regexp_full_match(value, '[0-9]+') GROUP BY 1"""

COUNTED_PAIRS = _with(_KV_CTE) + """
, u_ AS (
  SELECT field, value FROM pairs_ WHERE field IN ('type', 'subtype', 'pri', 'status', 'service', 'proto')
  UNION ALL
  SELECT 'log_id', CAST(CAST(right(value, 2) AS INTEGER) AS VARCHAR) FROM pairs_
  WHERE contains(field, 'log_id') AND regexp_full_match(value, '[0-9]+')
)
SELECT field, value, count(*) AS n FROM u_ GROUP BY ALL"""

POSITIONAL = """
SELECT recv_ts, line,
  split_part(string_split(line, '=')[11], ' ', 1) AS src_pos,
  split_part(string_split(line, '=')[14], ' ', 1) AS dst_pos,
  split_part(string_split(line, '=')[25], ' ', 1) AS key_pos
FROM fw_lines"""

POSITION_AUDIT = _with(LOGS_CTE) + """
, p_ AS (
  SELECT fw_device, src, dst, proto,
    split_part(string_split(line, '=')[11], ' ', 1) AS s,
    split_part(string_split(line, '=')[14], ' ', 1) AS d,
    split_part(string_split(line, '=')[25], ' ', 1) AS k
  FROM logs WHERE parse_error IS NULL
)
SELECT fw_device AS device_id, count(*) AS lines,
  count(*) FILTER (WHERE s IS DISTINCT FROM src) AS src_diff,
  count(*) FILTER (WHERE d IS DISTINCT FROM dst) AS dst_diff,
  count(*) FILTER (WHERE k IS DISTINCT FROM proto) AS key_diff
FROM p_ GROUP BY 1"""

DEVICE_AUDIT = _with(LOGS_CTE) + """
SELECT l.fw_device AS device_id, count(*) AS lines, bool_or(d.device_id IS NOT NULL) AS known,
  count(*) FILTER (WHERE d.device_id IS NOT NULL AND l.devname IS DISTINCT FROM d.devname) AS name_mismatch,
  count(*) FILTER (WHERE l.ts >= d.retired_ts) AS after_retired,
  count(*) FILTER (WHERE l.device_id IS NULL) AS untagged,
  count(*) FILTER (WHERE l.device_id IS NOT NULL AND l.device_id IS DISTINCT FROM l.fw_device) AS tag_mismatch
FROM logs l LEFT JOIN fw_devices d ON l.fw_device = d.device_id
WHERE l.ts IS NOT NULL GROUP BY 1"""

LATE_ARRIVAL = _with(LOGS_CTE) + """
, d_ AS (SELECT device_id, CAST(ts AS DATE) AS day, (epoch_us(recv_ts) - epoch_us(ts)) / 1e6 AS delay
         FROM logs WHERE ts IS NOT NULL)
SELECT device_id, day, count(*) AS lines, count(*) FILTER (WHERE delay > 600) AS late,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay < 0) AS negative
FROM d_ GROUP BY ALL"""

HOURLY_DEVICE = _with(LOGS_CTE) + """
SELECT fw_device AS device_id, date_trunc('hour', ts) AS window_start, count(*) AS lines,
  count(*) FILTER (WHERE status = 'deny') AS denied,
  count(*) FILTER (WHERE type = 'virus' OR status = 'deny' OR pri IN ('critical', 'error', 'warning')) AS danger,
  count(DISTINCT src) AS sources, count(*) FILTER (WHERE proto = '1') AS icmp
FROM logs WHERE parse_error IS NULL GROUP BY ALL"""

SWEEP_CANDIDATES = _with(LOGS_CTE) + """
SELECT src, proto, count(DISTINCT dst) AS destinations FROM kept GROUP BY ALL HAVING count(DISTINCT dst) >= 5"""

FLOW_TRIPLES = _with(LOGS_CTE) + """
SELECT src, dst, proto, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts FROM kept GROUP BY ALL"""

RUNNING_DESTINATIONS = _with(LOGS_CTE) + """
SELECT src, proto, list(DISTINCT dst ORDER BY dst) AS destinations, count(DISTINCT dst) AS n,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM kept GROUP BY ALL"""

RUNNING_SERVICES = _with(LOGS_CTE, LABELS_CTE) + f"""
SELECT src, dst, coalesce(list(DISTINCT label ORDER BY label) FILTER (WHERE label IS NOT NULL), []) AS labels,
       count(DISTINCT label) AS n, count(DISTINCT label) FILTER (WHERE label IN ({_WATCH})) AS watched,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM labelled GROUP BY ALL"""

WATCHLIST_MATCH = _with(LOGS_CTE, LABELS_CTE) + f"""
SELECT src, dst, label, min(ts) AS first_ts, count(*) AS lines FROM labelled
WHERE label IN ({_WATCH}) GROUP BY ALL"""

WATCHLIST_SCORE = _with(LOGS_CTE, LABELS_CTE) + f"""
, w_ AS (SELECT unnest([{_WATCH}]) AS w)
, d_ AS (SELECT DISTINCT src, dst, label FROM labelled)
, s_ AS (SELECT d_.src, d_.dst, count(DISTINCT w_.w) AS substring_score
         FROM d_ JOIN w_ ON contains(d_.label, w_.w) GROUP BY ALL)
SELECT d_.src, d_.dst, count(DISTINCT label) FILTER (WHERE label IN ({_WATCH})) AS score,
       count(DISTINCT label) AS labels, coalesce(any_value(s_.substring_score), 0) AS substring_score
FROM d_ LEFT JOIN s_ ON d_.src = s_.src AND d_.dst = s_.dst GROUP BY d_.src, d_.dst"""

SERVICE_OBSERVATIONS = _with(LOGS_CTE, LABELS_CTE) + " SELECT ts, seq, src, dst, label FROM labelled"

PORT_OBSERVATIONS = _with(LOGS_CTE, PORTS_CTE) + " SELECT ts, seq, src, dst, port FROM ported"

WINDOW_DESTINATIONS = _with(LOGS_CTE) + """
SELECT make_timestamp((epoch_us(ts) // 20000000) * 20000000) AS window_start, src, proto,
       list(DISTINCT dst ORDER BY dst) AS destinations, count(DISTINCT dst) AS n
FROM kept GROUP BY ALL"""

WINDOW_SERVICES = _with(LOGS_CTE, LABELS_CTE) + """
SELECT make_timestamp((epoch_us(ts) // 20000000) * 20000000) AS window_start, src, dst,
       coalesce(list(DISTINCT label ORDER BY label) FILTER (WHERE label IS NOT NULL), []) AS labels,
       count(DISTINCT label) AS n
FROM labelled GROUP BY ALL"""

STATE_EPISODES = _with(LOGS_CTE, _episodes_sql("src, proto", "kept", "dst")) + """
SELECT src, proto, episode_start, max(ts) AS episode_end, list(DISTINCT dst ORDER BY dst) AS destinations,
       count(DISTINCT dst) AS n, count(*) AS lines
FROM ep_ GROUP BY src, proto, episode_start"""


def _snapshot_sql(instants: list[str]) -> str:
    inst = ", ".join(f"TIMESTAMP '{t}'" for t in instants)
    return f"""
, a_ AS (SELECT unnest([{inst}]) AS as_of)
, last_ AS (
  SELECT a_.as_of, ep_.src, ep_.proto, max(ep_.ts) AS last_obs
  FROM ep_ JOIN a_ ON ep_.ts < a_.as_of GROUP BY ALL
), live_ AS (
  SELECT l.as_of, l.src, l.proto, e.episode_start
  FROM last_ l JOIN ep_ e ON e.src = l.src AND e.proto IS NOT DISTINCT FROM l.proto AND e.ts = l.last_obs
  WHERE epoch_us(l.as_of) - epoch_us(l.last_obs) <= 7200000000
  GROUP BY ALL
)
SELECT l.as_of, l.src, l.proto,
  (SELECT list(DISTINCT e.dst ORDER BY e.dst) FROM ep_ e WHERE e.src = l.src
     AND e.proto IS NOT DISTINCT FROM l.proto AND e.episode_start = l.episode_start AND e.ts < l.as_of)
     AS destinations
FROM live_ l"""


STATE_SNAPSHOTS = _with(LOGS_CTE, _episodes_sql("src, proto", "kept", "dst")) + _snapshot_sql(
    ["2026-03-10 00:00:20", "2026-03-20 00:00:20", "2026-03-30 00:00:20"])

STATE_SNAPSHOTS = f"SELECT *, len(destinations)::BIGINT AS n FROM ({STATE_SNAPSHOTS})"

SUBSTRING_FOLD = _with(LOGS_CTE) + """
, fo_ AS (SELECT src, proto, dst, min(ts) AS t FROM kept GROUP BY ALL)
, fs_ AS (
  SELECT fo_.src, fo_.proto, fo_.dst, fo_.t,
    (SELECT min(k.seq) FROM kept k WHERE k.src = fo_.src AND k.proto IS NOT DISTINCT FROM fo_.proto
       AND k.dst = fo_.dst AND k.ts = fo_.t) AS s
  FROM fo_
)
, o_ AS (SELECT src, proto, list(dst ORDER BY t, s NULLS FIRST, dst) AS ds FROM fs_ GROUP BY ALL)
, j_ AS (SELECT src, proto, list_reduce(ds, lambda acc, x: CASE WHEN acc = '' THEN x
            WHEN contains(acc, x) THEN acc ELSE acc || '+' || x END, '') AS joined FROM o_)
SELECT src, proto, joined, (length(joined) - length(replace(joined, '+', '')) + 1)::BIGINT AS members FROM j_"""

CATEGORY_COUNTS = _with(LOGS_CTE) + """
, c_ AS (
  SELECT (epoch_us(ts) // 1000000) * 1000000 AS iv, unnest([
    {'field': 'type', 'value': type}, {'field': 'subtype', 'value': subtype},
    {'field': 'status', 'value': status}, {'field': 'service', 'value': service},
    {'field': 'proto', 'value': proto}, {'field': 'pri', 'value': pri},
    {'field': 'log_id', 'value': CASE WHEN regexp_full_match(log_id, '[0-9]+')
                                      THEN CAST(CAST(right(log_id, 2) AS INTEGER) AS VARCHAR) END}
  ]) AS fv
  FROM logs WHERE ts IS NOT NULL
)
SELECT make_timestamp(iv) AS window_start, fv.field AS field, fv.value AS value, count(*) AS n
FROM c_ WHERE fv.value IS NOT NULL GROUP BY ALL"""


def _filled_counts_sql(pairs: list[tuple[str, str]], step_us: int) -> str:
    cat = ", ".join(f"{{'field': '{f}', 'value': '{v}'}}" for f, v in pairs)
    return _with(LOGS_CTE) + f"""
, c_ AS (
  SELECT (epoch_us(ts) // {step_us}) * {step_us} AS iv, unnest([
    {{'field': 'type', 'value': type}}, {{'field': 'subtype', 'value': subtype}},
    {{'field': 'status', 'value': status}}, {{'field': 'service', 'value': service}},
    {{'field': 'proto', 'value': proto}}, {{'field': 'pri', 'value': pri}},
    {{'field': 'log_id', 'value': CASE WHEN regexp_full_match(log_id, '[0-9]+')
                                      THEN CAST(CAST(right(log_id, 2) AS INTEGER) AS VARCHAR) END}}
  ]) AS fv
  FROM logs
  WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-03-31 00:00:00'
), n_ AS (SELECT iv, fv.field AS field, fv.value AS value, count(*) AS n FROM c_ GROUP BY ALL)
, spine_ AS (SELECT unnest(range(epoch_us(TIMESTAMP '2026-03-01 00:00:00'),
                                 epoch_us(TIMESTAMP '2026-03-31 00:00:00'), {step_us})) AS iv)
, cat_ AS (SELECT unnest([{cat}]) AS fv)
SELECT make_timestamp(s.iv) AS window_start, cat_.fv.field AS field, cat_.fv.value AS value,
       coalesce(n_.n, 0) AS n
FROM spine_ s CROSS JOIN cat_
LEFT JOIN n_ ON n_.iv = s.iv AND n_.field = cat_.fv.field AND n_.value = cat_.fv.value"""


_CATEGORY_PAIRS = [(f, v) for f, vs in catalogs.CATEGORIES for v in vs]
ZERO_FILLED_COUNTS = _filled_counts_sql(_CATEGORY_PAIRS, 3_600_000_000)
DANGER_COUNTS = _filled_counts_sql(list(catalogs.DANGER), 3_600_000_000)

_TITLE_BY_TYPE = ("CASE mt WHEN 1 THEN 'Service Enumeration' WHEN 2 THEN 'Port Scan' "
                  + " ".join(f"WHEN {sid + 2} THEN '{name}'" for sid, _, name in catalogs.SIGNATURES)
                  + " END")

ALERT_TITLES = f"""
WITH t_ AS (
  SELECT event_id, pattern,
    CASE WHEN pattern = 1 THEN 2 WHEN pattern = 2 THEN 1
         WHEN pattern = 3 AND signature_id BETWEEN 1 AND 7 THEN signature_id + 2 END AS mt
  FROM alert_events
)
SELECT event_id, pattern, mt AS mail_type, {_TITLE_BY_TYPE} AS title FROM t_"""

_QUALIFY = "((pattern IN (1, 2) AND score >= 5) OR (pattern = 3 AND score >= 1))"

RECENT_ALERTS = f"""
WITH q_ AS (SELECT * FROM alert_events WHERE {_QUALIFY}),
p_ AS (SELECT *, unnest([0, 1, 2, 3]) AS k FROM q_),
c_ AS (SELECT *, ((epoch_us(raised_ts) + 9999999) // 10000000 + k) * 10000000 AS poll FROM p_)
SELECT make_timestamp(poll) AS poll_ts, event_id, pattern, src, score FROM c_
WHERE poll - 30000000 < epoch_us(raised_ts) AND epoch_us(raised_ts) <= poll"""

REPEAT_ALERTS = """
WITH f_ AS (SELECT event_id, ((epoch_us(raised_ts) + 9999999) // 10000000) * 10000000 AS fp FROM alert_events)
SELECT event_id, make_timestamp(fp) AS first_poll,
  CASE WHEN fp > epoch_us(TIMESTAMP '2026-03-31 00:00:00') THEN 0
       ELSE (epoch_us(TIMESTAMP '2026-03-31 00:00:00') - fp) // 10000000 + 1 END::BIGINT AS polls
FROM f_"""

_CONTENT = "pattern, src, dst, proto, evidence, score, signature_id"

COLLAPSE_RERAISED = f"""
WITH g_ AS (
  SELECT *, lag(raised_ts) OVER (PARTITION BY {_CONTENT} ORDER BY raised_ts, event_id) AS prev
  FROM alert_events
), i_ AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(raised_ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY {_CONTENT} ORDER BY raised_ts, event_id ROWS UNBOUNDED PRECEDING) AS inc
  FROM g_
)
SELECT arg_min(event_id, (epoch_us(raised_ts), event_id)) AS first_event_id, {_CONTENT},
       min(raised_ts) AS first_ts, max(raised_ts) AS last_ts, count(*) AS raises
FROM i_ GROUP BY {_CONTENT}, inc"""

ALERT_DAILY_SUMMARY = f"""
WITH inc_ AS ({COLLAPSE_RERAISED}),
c_ AS (SELECT CAST(raised_ts AS DATE) AS day, pattern, src, count(*) AS c FROM alert_events GROUP BY ALL),
d_ AS (SELECT day, pattern, sum(c)::BIGINT AS raised, count(*) AS sources,
              arg_min(src, (-c, src)) AS top_src FROM c_ GROUP BY ALL),
n_ AS (SELECT CAST(first_ts AS DATE) AS day, pattern, count(*) AS incidents FROM inc_ GROUP BY ALL)
SELECT d_.day, d_.pattern, raised, coalesce(incidents, 0) AS incidents, sources, top_src
FROM d_ LEFT JOIN n_ USING (day, pattern)"""

_NORM = "lower(regexp_replace({c}, '\\s+', '', 'g'))"

DANGLING_REQUESTS = f"""
WITH r_ AS (
  SELECT r.*, {_NORM.format(c='r.recipient')} AS norm, e.raised_ts,
    row_number() OVER (PARTITION BY r.event_id, {_NORM.format(c='r.recipient')}
                       ORDER BY r.requested_ts, r.request_id) AS rn
  FROM forward_requests r LEFT JOIN alert_events e ON e.event_id = r.event_id
), f_ AS (
  SELECT request_id, event_id, norm AS recipient, raised_ts IS NULL AS missing,
    coalesce(requested_ts < raised_ts, false) AS early, rn > 1 AS is_repeat
  FROM r_
)
SELECT request_id, event_id, recipient, missing, early, is_repeat AS "repeat"
FROM f_ WHERE missing OR early OR is_repeat"""

_RENDER = r"""
  strftime(T_, '%Y-%m-%d, %I:%M:%S %p') || title || ' attempt Notify Mail' AS subject,
  strftime(T_, '%Y-%m-%d, %I:%M:%S %p') || e'\n\n\n' || 'src :' || src || e'\n' || ' proto :'
    || coalesce(proto, array_to_string(evidence, '+')) || e'\n' || ' dst :'
    || coalesce(dst, array_to_string(evidence, '+')) || e'\n' AS body"""

_MSG_ID = "substr(sha256(concat_ws(chr(1), CAST(event_id AS VARCHAR), recipient)), 1, 32)"

ALERT_NOTIFICATION = f"""
WITH s_ AS (
  SELECT recipient, unnest(coalesce(patterns, [1, 2, 3])) AS pattern FROM alert_recipients WHERE active
), t_ AS (
  SELECT e.*, s_.recipient,
    CASE WHEN e.pattern = 1 THEN 2 WHEN e.pattern = 2 THEN 1
         WHEN e.pattern = 3 AND e.signature_id BETWEEN 1 AND 7 THEN e.signature_id + 2 END AS mt
  FROM alert_events e JOIN s_ ON s_.pattern = e.pattern
), u_ AS (SELECT *, {_TITLE_BY_TYPE} AS title, raised_ts::TIMESTAMP AS T_ FROM t_)
SELECT {_MSG_ID} AS message_id, event_id, 'alerts' AS sender, recipient, {_RENDER}
FROM u_"""

FORWARD_ALERTS = f"""
WITH r_ AS (SELECT DISTINCT event_id, {_NORM.format(c='recipient')} AS recipient FROM forward_requests),
t_ AS (
  SELECT e.*, r_.recipient,
    CASE WHEN e.pattern = 1 THEN 2 WHEN e.pattern = 2 THEN 1
         WHEN e.pattern = 3 AND e.signature_id BETWEEN 1 AND 7 THEN e.signature_id + 2 END AS mt
  FROM alert_events e JOIN r_ ON r_.event_id = e.event_id
), u_ AS (SELECT *, {_TITLE_BY_TYPE} AS title, raised_ts::TIMESTAMP AS T_ FROM t_)
SELECT {_MSG_ID} AS message_id, event_id, 'alerts' AS sender, recipient, {_RENDER}
FROM u_"""

_DECODE = r"""
d_ AS (
  SELECT dump_ts, pattern, row,
    regexp_replace(row, '^\s+|\s+$', '', 'g') AS t
  FROM state_rows
), x_ AS (
  SELECT dump_ts, pattern,
    regexp_extract(t, '^\(([^/]*)/([^,]*),(.*)\)$', ['a', 'b', 'v']) AS p,
    regexp_full_match(t, '\(([^/]*)/([^,]*),(.*)\)') AS ok
  FROM d_
)"""

DECODE_STATE_ROWS = _with(_DECODE) + """
SELECT dump_ts, pattern, p.a AS src, p.b AS key2, string_split(p.v, '+') AS members FROM x_ WHERE ok"""

CEP_SCORING = _with(_DECODE) + f"""
, s_ AS (
  SELECT dump_ts, pattern, p.a AS src, p.b AS key2, p.v AS evidence_text, p.v AS txt FROM x_ WHERE ok
), c_ AS (
  SELECT *, CASE
      WHEN pattern = 1 THEN length(txt) - length(replace(txt, '+', '')) + 1
      WHEN pattern = 2 THEN len(list_filter([{_WATCH}], lambda w: contains(txt, w)))
      WHEN pattern = 3 THEN {_SIG_CASE_SUB} END::INTEGER AS score
  FROM s_
)
SELECT pattern, src, key2, evidence_text, score, min(dump_ts) AS first_dump_ts, count(*) AS dumps
FROM c_ WHERE {_QUALIFY} GROUP BY ALL"""

_ALERT_MAIL = f"""
am_ AS (
  SELECT message_id, {_NORM.format(c='recipient')} AS recipient, sent_ts, read_ts
  FROM alert_mail WHERE lower(trim(sender)) = 'alerts@notify.example.net'
)"""

UNREAD_COUNTS = _with(_ALERT_MAIL) + """
, b_ AS (SELECT epoch_us(TIMESTAMP '2026-03-01 00:00:00') AS s, epoch_us(TIMESTAMP '2026-04-05 00:00:00') AS e)
, cand_ AS (
  SELECT DISTINCT recipient, p FROM (
    SELECT recipient, greatest(((epoch_us(sent_ts) + 2999999) // 3000000) * 3000000, (SELECT s FROM b_)) AS p
    FROM am_
    UNION ALL
    SELECT recipient, ((epoch_us(read_ts) + 2999999) // 3000000) * 3000000 FROM am_ WHERE read_ts IS NOT NULL
  ) WHERE p >= (SELECT s FROM b_) AND p < (SELECT e FROM b_)
), cnt_ AS (
  SELECT c.recipient, c.p,
    (SELECT count(*) FROM am_ m WHERE m.recipient = c.recipient AND epoch_us(m.sent_ts) <= c.p
       AND (m.read_ts IS NULL OR epoch_us(m.read_ts) > c.p)) AS unread
  FROM cand_ c
), prev_ AS (
  SELECT *, coalesce(lag(unread) OVER (PARTITION BY recipient ORDER BY p), 0) AS previous FROM cnt_
)
SELECT recipient, make_timestamp(p) AS poll_ts, unread, previous FROM prev_ WHERE unread <> previous"""

UNREAD_INCREASES = f"SELECT * FROM ({UNREAD_COUNTS}) WHERE unread > previous"

_POLLS = """
dp_ AS (SELECT handset, poll_ts, unread, min(account) AS account FROM unread_polls GROUP BY ALL)"""

LATEST_UNREAD = _with(_POLLS) + """
SELECT handset,
  coalesce(arg_max(account, poll_ts) FILTER (WHERE unread IS NOT NULL), arg_max(account, poll_ts)) AS account,
  count(*) AS polls, max(poll_ts) FILTER (WHERE unread IS NOT NULL) AS latest_ts,
  arg_max(unread, poll_ts) FILTER (WHERE unread IS NOT NULL) AS latest_unread
FROM dp_ GROUP BY handset"""

PHONE_NOTIFY = _with(_POLLS) + """
, l_ AS (SELECT *, coalesce(lag(unread) OVER (PARTITION BY handset ORDER BY poll_ts, unread), 0) AS previous
         FROM dp_ WHERE unread IS NOT NULL)
SELECT handset, account, poll_ts, unread, previous::INTEGER AS previous FROM l_ WHERE unread > previous"""

RECIPIENT_TOTALS = f"""
WITH m_ AS (
  SELECT {_NORM.format(c='recipient')} AS recipient,
         lower(trim(sender)) = 'alerts@notify.example.net' AS is_alert, read_ts
  FROM alert_mail
), r_ AS (SELECT {_NORM.format(c='recipient')} AS recipient, active FROM alert_recipients)
SELECT m_.recipient, count(*) AS mails, count(*) FILTER (WHERE is_alert) AS alert_mails,
  count(*) FILTER (WHERE is_alert AND read_ts IS NULL) AS unread_end,
  any_value(r_.recipient) IS NOT NULL AS listed, any_value(r_.active) AS active
FROM m_ LEFT JOIN r_ ON r_.recipient = m_.recipient GROUP BY m_.recipient"""

TOP_TALKERS = _with(LOGS_CTE) + """
, d_ AS (SELECT CAST(ts AS DATE) AS day, src, count(*) AS lines, count(DISTINCT dst) AS destinations
         FROM kept GROUP BY ALL)
, r_ AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY lines DESC, src) AS rank FROM d_)
SELECT day, rank::INTEGER AS rank, src, lines, destinations FROM r_ WHERE rank <= 10"""

HEAVY_HITTERS = _with(LOGS_CTE) + """
, s_ AS (SELECT src, count(*) AS lines FROM kept GROUP BY src)
, t_ AS (SELECT sum(lines) AS total FROM s_)
SELECT src, lines::DOUBLE AS lines_est, lines / total AS share FROM s_, t_ WHERE lines >= 0.01 * total"""

APPROX_DISTINCT = _with(LOGS_CTE) + """
SELECT src, count(DISTINCT dst)::DOUBLE AS destinations_est, count(*) AS lines FROM kept GROUP BY src"""

FANOUT = _with(LOGS_CTE) + """
, fa_ AS (SELECT src, proto, count(DISTINCT dst) AS n FROM kept GROUP BY ALL)
, r_ AS (SELECT *, row_number() OVER (PARTITION BY proto ORDER BY n) AS rn,
                count(*) OVER (PARTITION BY proto) AS k FROM fa_)
SELECT proto, any_value(k) AS keys,
  min(n) FILTER (WHERE rn >= ceil(0.5 * k))::DOUBLE AS p50,
  min(n) FILTER (WHERE rn >= ceil(0.9 * k))::DOUBLE AS p90,
  min(n) FILTER (WHERE rn >= ceil(0.99 * k))::DOUBLE AS p99, max(n) AS max
FROM r_ GROUP BY proto"""

READ_LATENCY = _with(_ALERT_MAIL) + """
, d_ AS (SELECT recipient, read_ts,
                CASE WHEN read_ts >= sent_ts THEN (epoch_us(read_ts) - epoch_us(sent_ts)) / 1e6 END AS delay
         FROM am_)
, r_ AS (SELECT *, row_number() OVER (PARTITION BY recipient ORDER BY delay NULLS LAST) AS rn,
                count(delay) OVER (PARTITION BY recipient) AS k FROM d_)
SELECT recipient, count(*) AS mails, count(delay) AS "read", count(*) FILTER (WHERE read_ts IS NULL) AS never,
  min(delay) FILTER (WHERE delay IS NOT NULL AND rn >= ceil(0.5 * k)) AS p50,
  min(delay) FILTER (WHERE delay IS NOT NULL AND rn >= ceil(0.9 * k)) AS p90
FROM r_ GROUP BY recipient"""

PORT_SCAN_COVERAGE = _with(LOGS_CTE, PORTS_CTE) + """
SELECT src, count(*) AS lines, count(DISTINCT dst) AS destinations,
  count(DISTINCT port) FILTER (WHERE port <> '?') AS ports,
  count(DISTINCT (dst, port)) FILTER (WHERE port <> '?') AS pairs,
  count(*) FILTER (WHERE status = 'deny') AS denied
FROM ported GROUP BY src"""

FIRST_SEEN = _with(LOGS_CTE) + """
SELECT dst, min(ts) AS first_ts, arg_min(src, (ts, coalesce(seq, -1), src)) AS first_src,
       count(DISTINCT src) AS sources, count(*) AS lines
FROM kept GROUP BY dst"""

ALERT_SOURCE_PROFILE = _with(LOGS_CTE) + """
, a_ AS (SELECT src, count(*) FILTER (WHERE pattern = 1) AS p1, count(*) FILTER (WHERE pattern = 2) AS p2,
                count(*) FILTER (WHERE pattern = 3) AS p3 FROM alert_events GROUP BY src)
, t_ AS (SELECT src, count(*) AS lines, count(DISTINCT dst) AS destinations, min(ts) AS first_ts,
                max(ts) AS last_ts FROM kept WHERE src IN (SELECT src FROM a_) GROUP BY src)
SELECT a_.src, p1, p2, p3, coalesce(lines, 0) AS lines, coalesce(destinations, 0) AS destinations,
       first_ts, last_ts
FROM a_ LEFT JOIN t_ USING (src)"""

_MEMBERS_1 = _episodes_sql("src, proto", "kept", "dst")
_MEMBERS_2 = _episodes_sql("src, dst", "labelled", "label", f"label IN ({_WATCH})")

THRESHOLD_BACKTEST = " UNION ALL ".join(f"""
SELECT {pattern} AS pattern, t.threshold, count(e.size) AS alerts, count(DISTINCT e.src) AS sources
FROM (SELECT unnest(range(1, 17))::INTEGER AS threshold) t LEFT JOIN (
  {_with(LOGS_CTE, LABELS_CTE, members)}
  SELECT src, count(*) AS size FROM m_ GROUP BY {keys}, episode_start
) e ON e.size >= t.threshold GROUP BY t.threshold"""
    for pattern, keys, members in ((1, "src, proto", _MEMBERS_1), (2, "src, dst", _MEMBERS_2)))

ALERT_EVIDENCE = f"""
{_with(LOGS_CTE, LABELS_CTE, PORTS_CTE)}
SELECT 1 AS pattern, a.src, NULL::VARCHAR AS dst, a.proto, NULL::INTEGER AS signature_id, a.alert_ts, k.ts, k.line,
       count(*) AS copies
FROM ({SWEEP_ALERTS}) a JOIN kept k ON k.src = a.src AND k.proto IS NOT DISTINCT FROM a.proto
  AND k.ts >= a.episode_start AND k.ts < a.alert_ts AND list_contains(a.evidence, k.dst)
GROUP BY ALL
UNION ALL
SELECT 2, a.src, a.dst, NULL, NULL, a.alert_ts, k.ts, k.line, count(*)
FROM ({ENUMERATION_ALERTS}) a JOIN kept k ON k.src = a.src AND k.dst = a.dst
  AND k.ts >= a.episode_start AND k.ts < a.alert_ts
  AND list_contains(a.evidence, CASE WHEN contains(k.service, '/') THEN k.service ELSE k.proto || '/' || k.service END)
GROUP BY ALL
UNION ALL
SELECT 3, a.src, a.dst, NULL, a.signature_id, a.alert_ts, k.ts, k.line, count(*)
FROM ({SIGNATURE_ALERTS}) a JOIN ported k ON k.src = a.src AND k.dst = a.dst
  AND k.ts >= a.first_ts AND k.ts < a.alert_ts AND list_contains(a.evidence, k.port)
GROUP BY ALL"""

SIGNATURE_HIT_REPORT = f"""
SELECT window_end, src, dst, 'Hacking3 : ' || {_SIG_NAME} || chr(9) || 'proto : '
       || regexp_extract(row, ',([^,]*)\\)$', 1) || chr(9) || 'src/dst : ' || src || '/' || dst AS report
FROM (SELECT *, signature_id AS sid FROM ({SIGNATURE_HIT_LOG}))"""

PARSE_ERROR_RATES = _with(LOGS_CTE) + """
SELECT device_id, CAST(coalesce(ts, recv_ts AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS lines,
""" + ", ".join(f"count(*) FILTER (WHERE parse_error = '{e}') / count(*) AS {e}"
                for e in ("empty", "bad_time", "no_src", "no_dst", "bad_log_id")) + """
FROM logs GROUP BY ALL"""

UNCATALOGUED_VALUES = _with(LOGS_CTE) + f"""
, v_ AS (
  SELECT CAST(ts AS DATE) AS day, unnest([
    {{'f': 'type', 'v': type}}, {{'f': 'subtype', 'v': subtype}}, {{'f': 'status', 'v': status}},
    {{'f': 'service', 'v': service}}, {{'f': 'proto', 'v': proto}}, {{'f': 'pri', 'v': pri}},
    {{'f': 'log_id', 'v': CASE WHEN regexp_full_match(log_id, '[0-9]+')
                          THEN CAST(CAST(right(log_id, 2) AS INTEGER) AS VARCHAR) END}}]) AS x
  FROM logs WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-31'
), n_ AS (
  SELECT day, x.f AS field, x.v AS value, count(*) AS n FROM v_ WHERE x.v IS NOT NULL
    AND (x.f || ' ' || x.v) NOT IN ({", ".join(f"'{f} {v}'" for f, vs in catalogs.CATEGORIES for v in vs)})
  GROUP BY ALL
)
SELECT d.day, c.field, c.value, coalesce(n_.n, 0) AS n
FROM (SELECT DISTINCT field, value FROM n_) c
CROSS JOIN (SELECT CAST(unnest(range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day) d
LEFT JOIN n_ USING (day, field, value)"""

ALERT_STORM = """
SELECT hour, pattern, sum(n)::BIGINT AS raised, count(*) AS sources, arg_min(src, (-n, src)) AS top_src,
       max(n) / sum(n) AS top_share
FROM (SELECT date_trunc('hour', raised_ts) AS hour, pattern, src, count(*) AS n FROM alert_events GROUP BY ALL)
GROUP BY hour, pattern"""

NOTIFICATION_AUDIT = f"""
WITH want_ AS (
  SELECT event_id, {_NORM.format(c="recipient")} AS recipient FROM ({ALERT_NOTIFICATION})
  UNION SELECT event_id, recipient FROM ({FORWARD_ALERTS})
), sent_ AS (
  SELECT event_id, {_NORM.format(c="recipient")} AS recipient, count(*) AS mails, min(sent_ts) AS first_sent_ts,
         min(read_ts) AS first_read_ts
  FROM alert_mail WHERE lower(trim(sender)) = 'alerts@notify.example.net' AND event_id IS NOT NULL GROUP BY ALL
)
SELECT event_id, recipient, w.event_id IS NOT NULL AS expected, coalesce(mails, 0) AS mails,
       first_sent_ts, first_read_ts
FROM want_ w FULL JOIN sent_ s USING (event_id, recipient)"""

CUSTOM_SIGNATURES = f"""
WITH q_ AS (SELECT *, '/' || array_to_string(sequence, '/') || '/' AS txt FROM ({PORT_SEQUENCES})),
sig_ AS (
  SELECT DISTINCT txt FROM q_ WHERE window_start + INTERVAL 1 SECOND <= TIMESTAMP '2026-03-16'
    AND regexp_full_match(txt, '/[0-9]+(/[0-9]+)+/')
)
SELECT src, dst, replace(trim(sig_.txt, '/'), '/', '+') AS signature, count(*) AS windows, min(window_start) AS first_window
FROM q_ JOIN sig_ ON contains(q_.txt, sig_.txt) WHERE window_start >= TIMESTAMP '2026-03-16' GROUP BY ALL"""

ATTACK_CHAINS = f"""
WITH inc_ AS ({COLLAPSE_RERAISED}),
s_ AS (SELECT src, host AS dst, min(first_ts) AS swept_ts
       FROM (SELECT src, first_ts, unnest(evidence) AS host FROM inc_ WHERE pattern = 1) GROUP BY ALL)
SELECT src, dst, swept_ts, min(first_ts) FILTER (WHERE pattern = 2) AS probed_ts,
       min(first_ts) FILTER (WHERE pattern = 3) AS exploited_ts
FROM s_ JOIN inc_ USING (src, dst) WHERE pattern IN (2, 3) AND first_ts > swept_ts GROUP BY ALL"""

BLOCK_IMPACT = _with(LOGS_CTE) + f"""
, a_ AS (
  SELECT src, alert_ts FROM ({SWEEP_ALERTS}) UNION ALL SELECT src, alert_ts FROM ({ENUMERATION_ALERTS})
  UNION ALL SELECT src, alert_ts FROM ({SIGNATURE_ALERTS})
), g_ AS (
  SELECT *, coalesce(alert_ts > lag(alert_ts) OVER (PARTITION BY src ORDER BY alert_ts) + INTERVAL 24 HOUR, true) AS new FROM a_
), n_ AS (SELECT *, sum(new::INT) OVER (PARTITION BY src ORDER BY alert_ts ROWS UNBOUNDED PRECEDING) AS k FROM g_),
b_ AS (
  SELECT src, min(alert_ts) AS block_start, max(alert_ts) + INTERVAL 24 HOUR AS block_end, count(*) AS alerts
  FROM n_ GROUP BY src, k
)
SELECT b_.src, block_start, block_end, alerts, count(l.ts) AS lines, count(*) FILTER (WHERE l.status = 'accept') AS accepted,
       count(DISTINCT l.dst) AS destinations
FROM b_ LEFT JOIN logs l ON l.src = b_.src AND l.ts >= block_start AND l.ts < block_end AND l.parse_error IS NULL
GROUP BY ALL"""

DEVICE_SILENCE = _with(LOGS_CTE) + """
, d_ AS (
  SELECT device_id, site, greatest(installed_ts AT TIME ZONE 'UTC', TIMESTAMP '2026-03-01') AS s,
         least(coalesce(retired_ts AT TIME ZONE 'UTC', TIMESTAMP '2026-03-31'), TIMESTAMP '2026-03-31') AS e FROM fw_devices
), t_ AS (
  SELECT d_.device_id, site, ts, true AS sign FROM d_ JOIN logs ON fw_device = d_.device_id AND ts >= s AND ts < e
  UNION ALL SELECT device_id, site, s, false FROM d_ WHERE s < e
  UNION ALL SELECT device_id, site, e, false FROM d_ WHERE s < e
), g_ AS (SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev FROM t_)
SELECT device_id, site, prev AS from_ts, ts AS to_ts, sign AS ended FROM g_ WHERE ts > prev + INTERVAL 120 MINUTE"""

COUNTER_SPIKES = f"""
WITH h_ AS ({ZERO_FILLED_COUNTS}),
b_ AS (
  SELECT a.window_start, a.field, a.value, a.n, sum(b.n)::HUGEINT AS s, sum(b.n::HUGEINT * b.n) AS q
  FROM h_ a JOIN h_ b ON a.field = b.field AND a.value = b.value AND hour(a.window_start) = hour(b.window_start)
    AND b.window_start < a.window_start AND b.window_start >= a.window_start - INTERVAL 7 DAY
  WHERE a.window_start >= TIMESTAMP '2026-03-08' GROUP BY ALL
)
SELECT window_start, field, value, n, s / 7 AS mean, sqrt((7 * q - s * s)::DOUBLE) / 7 AS deviation
FROM b_ WHERE 7 * n > s AND (7 * n - s) * (7 * n - s) > 9 * (7 * q - s * s)"""

DAILY_TOTALS = _with(LOGS_CTE) + """
, f_l AS (
  SELECT line, any_value(CAST(ts AS DATE)) AS day, any_value(status) AS status,
         min(CAST(recv_ts AT TIME ZONE 'UTC' AS DATE)) AS load_day
  FROM logs WHERE parse_error IS NULL GROUP BY line
), c_ AS (
  SELECT load_day, day, count(*) AS added, count(*) FILTER (WHERE status = 'deny') AS d FROM f_l GROUP BY ALL
)
SELECT load_day, day, added, sum(added) OVER w AS lines, sum(d) OVER w AS denied FROM c_
WINDOW w AS (PARTITION BY day ORDER BY load_day)"""

ORACLES: dict[str, str] = {
    "custom_signature_job": CUSTOM_SIGNATURES,
    "attack_chain_job": ATTACK_CHAINS,
    "block_impact_job": BLOCK_IMPACT,
    "device_silence_job": DEVICE_SILENCE,
    "counter_spike_job": COUNTER_SPIKES,
    "daily_totals_refresh_job": DAILY_TOTALS,
    "ingest_fw_lines": INGEST,
    "threshold_backtest_job": THRESHOLD_BACKTEST,
    "alert_evidence_job": ALERT_EVIDENCE,
    "signature_hit_report": SIGNATURE_HIT_REPORT,
    "parse_error_rates": PARSE_ERROR_RATES,
    "uncatalogued_value_counts": UNCATALOGUED_VALUES,
    "quarantine_bad_lines": QUARANTINE,
    "drop_icmp": DROP_ICMP,
    "dedup_resent_lines": DEDUP,
    "kv_pairs": KV_PAIRS,
    "log_id_class": LOG_ID_CLASS,
    "counted_pairs": COUNTED_PAIRS,
    "positional_fields": POSITIONAL,
    "position_vs_name_audit": POSITION_AUDIT,
    "device_line_audit": DEVICE_AUDIT,
    "late_arrival_report": LATE_ARRIVAL,
    "hourly_device_counts": HOURLY_DEVICE,
    "sweep_alerts": SWEEP_ALERTS,
    "sweep_alerts_by_dst_port": SWEEP_BY_PORT,
    "enumeration_alerts": ENUMERATION_ALERTS,
    "signature_alerts": SIGNATURE_ALERTS,
    "port_sequences": PORT_SEQUENCES,
    "signature_lookup": SIGNATURE_LOOKUP,
    "signature_classify": SIGNATURE_CLASSIFY,
    "signature_hit_log_job": SIGNATURE_HIT_LOG,
    "tumbling_signatures": TUMBLING_SIGNATURES,
    "root_signature_job": ROOT_SIGNATURE,
    "sweep_candidates": SWEEP_CANDIDATES,
    "flow_triples": FLOW_TRIPLES,
    "running_destinations": RUNNING_DESTINATIONS,
    "seeded_sweep_state": RUNNING_DESTINATIONS,
    "running_services": RUNNING_SERVICES,
    "watchlist_match": WATCHLIST_MATCH,
    "watchlist_score": WATCHLIST_SCORE,
    "service_observations": SERVICE_OBSERVATIONS,
    "port_observations": PORT_OBSERVATIONS,
    "window_destinations": WINDOW_DESTINATIONS,
    "window_services": WINDOW_SERVICES,
    "state_episodes": STATE_EPISODES,
    "state_snapshots": STATE_SNAPSHOTS,
    "substring_destination_fold": SUBSTRING_FOLD,
    "category_counts": CATEGORY_COUNTS,
    "zero_filled_counts": ZERO_FILLED_COUNTS,
    "danger_counts": DANGER_COUNTS,
    "unread_counts": UNREAD_COUNTS,
    "unread_increases": UNREAD_INCREASES,
    "latest_unread": LATEST_UNREAD,
    "phone_unread_notify_job": PHONE_NOTIFY,
    "recipient_mail_totals": RECIPIENT_TOTALS,
    "mail_read_latency": READ_LATENCY,
}
