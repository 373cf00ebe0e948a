"""SQL of the expected result (DuckDB dialect) for the key/value jobs, used by the tests.

Each constant states what one job returns over tables registered as views
under their own names.  They are plain row-at-a-time definitions, written
for clarity rather than scale.
"""

_LOG = "log AS (SELECT * FROM kv_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

_COUNTERS = """counters AS (
  SELECT left(key, length(key) - 8) AS ns, coalesce(try_cast(value AS BIGINT), 0) AS start_val
  FROM kv_store WHERE suffix(key, '_nextval'))"""

_APPENDS = """appends AS (
  SELECT a.seq, a.ns, a.value,
         coalesce(c.start_val, 0) + row_number() OVER (PARTITION BY a.ns ORDER BY a.seq) - 1 AS num
  FROM log a LEFT JOIN counters c USING (ns) WHERE a.op = 'append')"""


def _current(extra_filter: str = "") -> str:
    return f"""WITH {_LOG.replace('FROM kv_changes', 'FROM kv_changes ' + extra_filter)},
{_COUNTERS},
{_APPENDS},
adv AS (SELECT ns, max(seq) AS seq, count(*) AS n FROM appends GROUP BY ns),
events AS (
  SELECT key, value, NULL::BIGINT AS seq, 'put' AS op FROM kv_store
  UNION ALL SELECT key, value, seq, op FROM log WHERE op IN ('put', 'delete')
  UNION ALL SELECT ns || '-' || CAST(num AS VARCHAR), value, seq, 'put' FROM appends
  UNION ALL SELECT adv.ns || '_nextval', CAST(coalesce(c.start_val, 0) + adv.n AS VARCHAR), adv.seq, 'put'
            FROM adv LEFT JOIN counters c USING (ns)),
tr AS (SELECT ns, max(seq) AS t FROM log WHERE op = 'truncate' GROUP BY ns),
ev AS (
  SELECT e.*, coalesce(e.seq, -9223372036854775808) AS ord FROM events e
  LEFT JOIN tr ON tr.ns = CASE WHEN contains(e.key, '-') THEN split_part(e.key, '-', 1) END
  WHERE tr.t IS NULL OR coalesce(e.seq, -9223372036854775808) > tr.t),
cur AS (
  SELECT key, value, seq FROM ev
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY ord DESC) = 1 AND op = 'put')"""


# The current key/value table after replaying the whole log.
CURRENT_TABLE_WITH = _current()
CURRENT_TABLE_SQL = CURRENT_TABLE_WITH + "\nSELECT key, value, seq FROM cur"

# The table just after the median distinct seq of the log.
SNAPSHOT_AS_OF_MEDIAN_SQL = _current(
    "WHERE seq <= (SELECT quantile_disc(seq, 0.5) FROM (SELECT DISTINCT seq FROM kv_changes))"
) + "\nSELECT key, value, seq FROM cur"

# The current table split by collection, counters under 'other'.
CURRENT_EXPORT_SQL = _current() + """
SELECT CASE WHEN split_part(key, '-', 1) IN ('user', 'record', 'book') AND contains(key, '-')
            THEN split_part(key, '-', 1) ELSE 'other' END AS ns, key, value FROM cur"""

USERS_SQL = _current() + "\nSELECT key, value FROM cur WHERE starts_with(key, 'user-')"
RECORDS_SQL = _current() + "\nSELECT key, value FROM cur WHERE starts_with(key, 'record-')"

NAMESPACE_COUNTS_SQL = _current() + """
SELECT n.ns, count(cur.key) AS entries
FROM (VALUES ('user'), ('record'), ('book')) n(ns)
LEFT JOIN cur ON starts_with(cur.key, n.ns || '-') GROUP BY n.ns"""

KEY_ASSIGNMENT_SQL = f"""WITH {_LOG}, {_COUNTERS}, {_APPENDS}
SELECT seq, ns, ns || '-' || CAST(num AS VARCHAR) AS key, value FROM appends"""

COUNTER_FINAL_SQL = f"""WITH {_LOG}, {_COUNTERS}
SELECT n.ns, coalesce(c.start_val, 0) AS start_val,
       (SELECT count(*) FROM log WHERE op = 'append' AND log.ns = n.ns) AS appends,
       coalesce(c.start_val, 0) + (SELECT count(*) FROM log WHERE op = 'append' AND log.ns = n.ns) AS next_val
FROM (VALUES ('user'), ('record')) n(ns) LEFT JOIN counters c USING (ns)"""

APPEND_OVERWRITES_SQL = f"""WITH {_LOG}, {_COUNTERS}, {_APPENDS},
events AS (
  SELECT key, value, NULL::BIGINT AS seq, 'put' AS op FROM kv_store
  UNION ALL SELECT key, value, seq, op FROM log WHERE op IN ('put', 'delete')
  UNION ALL SELECT ns || '-' || CAST(num AS VARCHAR), value, seq, 'append' FROM appends),
ev AS (SELECT *, coalesce(seq, -9223372036854775808) AS ord FROM events),
p AS (SELECT *, lag(op) OVER w AS p_op, lag(seq) OVER w AS p_seq, lag(value) OVER w AS p_value,
             lag(ord) OVER w AS p_ord
      FROM ev WINDOW w AS (PARTITION BY key ORDER BY ord))
SELECT seq, key, p_seq AS previous_seq, p_value AS previous_value FROM p
WHERE op = 'append' AND p_op IN ('put', 'append')
  AND NOT EXISTS (SELECT 1 FROM log t WHERE t.op = 'truncate' AND t.ns = split_part(p.key, '-', 1)
                  AND t.seq > p.p_ord AND t.seq < p.seq)"""

LOOKUP_BOOKS_SQL = """
SELECT e.book_id, 'book-' || e.book_id AS key, s.key IS NOT NULL AS found, s.value
FROM (SELECT DISTINCT book_id FROM book_edits) e LEFT JOIN kv_store s ON s.key = 'book-' || e.book_id"""

UPSERT_PUTS_SQL = f"""WITH {_LOG},
w AS (SELECT key, value, seq FROM log WHERE op = 'put'
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT key, value, NULL::BIGINT AS seq FROM kv_store s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.key = s.key)
UNION ALL SELECT key, value, seq FROM w"""

DELETE_KEYS_SQL = """
SELECT key, value, key IN (SELECT key FROM kv_changes WHERE op = 'delete' AND key IS NOT NULL) AS removed
FROM kv_store"""

RESET_RECORDS_SQL = "SELECT key, value FROM kv_store WHERE NOT starts_with(key, 'record-')"

KEY_HISTORY_SQL = f"""WITH {_LOG}
SELECT key, count(*) FILTER (WHERE op = 'put') AS puts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       min(seq) AS first_seq, max(seq) AS last_seq, arg_max(op, seq) AS last_op,
       arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts
FROM log WHERE key IS NOT NULL GROUP BY key"""

RECORD_VALIDATION_SQL = f"""WITH {_LOG}
SELECT seq, op, NOT (value IS NULL OR value = '') AS valid,
       CASE WHEN value IS NULL OR value = '' THEN ['data.not_empty'] ELSE []::VARCHAR[] END AS errors
FROM log WHERE ns = 'record' AND op IN ('put', 'append')"""

LATE_ROWS_SQL = f"""WITH {_LOG},
p AS (SELECT seq, ns, key, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM log)
SELECT seq, ns, key, ts, prior_max_ts,
       CAST(floor((epoch_us(prior_max_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE epoch_us(prior_max_ts) - epoch_us(ts) > 3600000000"""

REDELIVERY_SQL = """
SELECT 'kv_changes' AS table_name, count(*) AS total_rows, count(DISTINCT seq) AS distinct_seq,
  (SELECT count(*) FROM (SELECT seq FROM kv_changes GROUP BY seq HAVING count(*) > 1)) AS repeated_seq,
  count(*) - count(DISTINCT seq) AS extra_rows FROM kv_changes
UNION ALL
SELECT 'book_edits', count(*), count(DISTINCT seq),
  (SELECT count(*) FROM (SELECT seq FROM book_edits GROUP BY seq HAVING count(*) > 1)),
  count(*) - count(DISTINCT seq) FROM book_edits
UNION ALL
SELECT 'topic_log', count(*), count(DISTINCT seq),
  (SELECT count(*) FROM (SELECT seq FROM topic_log GROUP BY seq HAVING count(*) > 1)),
  count(*) - count(DISTINCT seq) FROM topic_log
UNION ALL
SELECT 'chat_inbox', count(*), count(DISTINCT msg_seq),
  (SELECT count(*) FROM (SELECT msg_seq FROM chat_inbox GROUP BY msg_seq HAVING count(*) > 1)),
  count(*) - count(DISTINCT msg_seq) FROM chat_inbox"""

CHANGE_VOLUME_DAILY_SQL = f"""WITH {_LOG}
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, ns, op, count(*) AS changes, count(DISTINCT key) AS keys
FROM log GROUP BY ALL"""

KEY_CHANGE_TOP_K_SQL = f"""WITH {_LOG},
c AS (SELECT key, count(*) AS changes FROM log WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, key) AS INTEGER) AS rank, key, changes
FROM c ORDER BY changes DESC, key LIMIT 100"""

HOT_KEY_SHARE_SQL = f"""WITH {_LOG},
c AS (SELECT ns, key, count(*) AS n FROM log WHERE key IS NOT NULL GROUP BY ns, key)
SELECT ns, sum(n)::BIGINT AS rows, arg_min(key, (-n, key)) AS top_key, max(n) AS top_rows,
       max(n) / sum(n) AS share
FROM c GROUP BY ns"""

USER_BODY_JSON_SHARE_SQL = f"""WITH {_LOG}
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS writes,
       count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) AS json_objects,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE length(value) > 1000) AS long_values
FROM log WHERE ns = 'user' AND op IN ('put', 'append') GROUP BY ALL"""

# Entries per collection at the close of each day, days taken from the
# greatest client time seen so far in arrival order.  The replay of every
# prefix of the log is spelled out row by row with a correlated query.
DAILY_ROLLFORWARD_SQL = """WITH RECURSIVE
log0 AS (SELECT * FROM kv_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
logd AS (SELECT *, CAST(max(ts) OVER (ORDER BY seq) AT TIME ZONE 'UTC' AS DATE) AS day FROM log0),
days AS (SELECT day, max(seq) AS close_seq FROM logd GROUP BY day),
counters AS (SELECT left(key, length(key) - 8) AS ns, coalesce(try_cast(value AS BIGINT), 0) AS start_val
             FROM kv_store WHERE suffix(key, '_nextval')),
appends AS (SELECT a.seq, a.ns, a.value,
                   coalesce(c.start_val, 0) + row_number() OVER (PARTITION BY a.ns ORDER BY a.seq) - 1 AS num
            FROM logd a LEFT JOIN counters c USING (ns) WHERE a.op = 'append'),
events AS (
  SELECT key, NULL::BIGINT AS seq, 'put' AS op FROM kv_store
  UNION ALL SELECT key, seq, op FROM logd WHERE op IN ('put', 'delete')
  UNION ALL SELECT ns || '-' || CAST(num AS VARCHAR), seq, 'put' FROM appends),
per_day AS (
  SELECT d.day, e.key,
         arg_max(e.op, coalesce(e.seq, -9223372036854775808)) AS op,
         max(coalesce(e.seq, -9223372036854775808)) AS ord
  FROM days d JOIN events e ON coalesce(e.seq, -9223372036854775808) <= d.close_seq
  GROUP BY d.day, e.key),
live AS (
  SELECT p.day, p.key FROM per_day p
  WHERE p.op = 'put' AND NOT EXISTS (
    SELECT 1 FROM logd t, days d WHERE d.day = p.day AND t.op = 'truncate' AND t.seq <= d.close_seq
      AND t.seq > p.ord AND starts_with(p.key, t.ns || '-')))
SELECT d.day, n.ns, (SELECT count(*) FROM live l WHERE l.day = d.day AND starts_with(l.key, n.ns || '-')) AS entries
FROM days d, (VALUES ('user'), ('record'), ('book')) n(ns)"""

# Per collection with a counter: keys in append form at or above the counter.
APPEND_COLLISION_RISK_SQL = _current() + """,
ctr AS (SELECT left(key, length(key) - 8) AS ns, try_cast(value AS BIGINT) AS next_val FROM cur WHERE suffix(key, '_nextval')),
num AS (SELECT split_part(key, '-', 1) AS ns, try_cast(substr(key, length(split_part(key, '-', 1)) + 2) AS BIGINT) AS number
        FROM cur WHERE contains(key, '-')
          AND regexp_full_match(substr(key, length(split_part(key, '-', 1)) + 2), '0|[1-9][0-9]*'))
SELECT c.ns, c.next_val, count(n.number) AS keys_at_risk, min(n.number) AS nearest_at_risk
FROM ctr c LEFT JOIN num n ON n.ns = c.ns AND n.number >= c.next_val GROUP BY c.ns, c.next_val"""

# Keys that differ between the stored image and the current table, as puts and deletes.
PUSH_DELTA_SQL = f"""
SELECT coalesce(n.key, o.key) AS key, CASE WHEN n.has THEN 'put' ELSE 'delete' END AS op, n.value AS value
FROM (SELECT *, true AS has FROM ({CURRENT_TABLE_SQL})) n FULL JOIN (SELECT *, true AS had FROM kv_store) o ON n.key = o.key
WHERE n.has IS NULL OR o.had IS NULL OR n.value IS DISTINCT FROM o.value"""

# Entries whose last write was followed by a truncate of their collection before any delete of the key.
TRUNCATE_RECOVERY_SQL = _current() + """,
w AS (SELECT key, value, seq, coalesce(seq, -9223372036854775808) AS ord FROM events WHERE op = 'put'
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY coalesce(seq, -9223372036854775808) DESC) = 1),
t AS (SELECT w.key, min(l.seq) AS truncate_seq FROM w JOIN log l
      ON l.op = 'truncate' AND contains(w.key, '-') AND l.ns = split_part(w.key, '-', 1) AND l.seq > w.ord GROUP BY w.key),
d AS (SELECT w.key, min(l.seq) AS delete_seq FROM w JOIN log l ON l.op = 'delete' AND l.key = w.key AND l.seq > w.ord GROUP BY w.key)
SELECT w.key, w.value, w.seq AS value_seq, t.truncate_seq FROM w JOIN t USING (key) LEFT JOIN d USING (key)
WHERE d.delete_seq IS NULL OR d.delete_seq > t.truncate_seq"""
