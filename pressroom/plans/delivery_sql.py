"""SQL of the expected result (DuckDB dialect) for the delivery jobs, used by the tests."""

_SPANS = """tl AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY seq) = 1),
ctl AS (SELECT topic, subscriber_id, seq, kind,
               coalesce(lag(kind) OVER (PARTITION BY topic, subscriber_id ORDER BY seq) = 'subscribe', false) AS was_live
        FROM tl WHERE kind IN ('subscribe', 'leave')),
edges AS (SELECT *, kind = 'subscribe' AND NOT was_live AS opens FROM ctl
          WHERE (kind = 'subscribe' AND NOT was_live) OR (kind = 'leave' AND was_live)),
spans AS (SELECT topic, subscriber_id, seq AS start_seq, end_seq FROM (
            SELECT *, lead(seq) OVER (PARTITION BY topic, subscriber_id ORDER BY seq) AS end_seq FROM edges)
          WHERE opens),
fan AS (SELECT p.seq, p.topic, s.subscriber_id, p.payload.message AS message, p.payload.date AS date,
               p.payload.name AS name
        FROM tl p JOIN spans s ON s.topic = p.topic AND s.start_seq < p.seq AND (s.end_seq IS NULL OR p.seq < s.end_seq)
        WHERE p.kind = 'publish')"""

SUBSCRIPTION_INTERVALS_SQL = f"WITH {_SPANS}\nSELECT topic, subscriber_id, start_seq, end_seq FROM spans"

COMMENT_FAN_OUT_SQL = f"WITH {_SPANS}\nSELECT * FROM fan"

COMMENT_DELIVERY_COUNTS_SQL = f"""WITH {_SPANS}
SELECT t.topic,
  (SELECT count(*) FROM tl WHERE tl.topic = t.topic AND kind = 'publish') AS publishes,
  (SELECT count(*) FROM fan WHERE fan.topic = t.topic) AS deliveries,
  (SELECT count(*) FROM tl WHERE tl.topic = t.topic AND kind = 'publish' AND seq NOT IN (SELECT seq FROM fan)) AS undelivered,
  (SELECT count(*) FROM spans WHERE spans.topic = t.topic) AS subscriptions
FROM (SELECT DISTINCT topic FROM tl) t"""

UNDELIVERED_SQL = f"""WITH {_SPANS}
SELECT seq, topic, payload.message AS message FROM tl WHERE kind = 'publish' AND seq NOT IN (SELECT seq FROM fan)"""

SUBSCRIBER_COUNTS_SQL = f"""WITH {_SPANS}
SELECT s.topic, s.subscriber_id, count(*) AS spans,
       sum((SELECT count(*) FROM fan f WHERE f.topic = s.topic AND f.subscriber_id IS NOT DISTINCT FROM s.subscriber_id
            AND f.seq > s.start_seq AND (s.end_seq IS NULL OR f.seq < s.end_seq)))::BIGINT AS deliveries,
       arg_max_null(s.end_seq IS NULL, s.start_seq) AS live_at_end
FROM spans s GROUP BY s.topic, s.subscriber_id"""

LIVE_FINAL_SQL = f"WITH {_SPANS}\nSELECT topic, subscriber_id, start_seq AS since_seq FROM spans WHERE end_seq IS NULL"

REPEAT_SQL = f"""WITH {_SPANS}
SELECT c.seq, c.topic, c.subscriber_id,
       (SELECT max(start_seq) FROM spans s WHERE s.topic = c.topic AND s.subscriber_id IS NOT DISTINCT FROM c.subscriber_id
        AND s.start_seq < c.seq) AS live_since_seq
FROM ctl c WHERE kind = 'subscribe' AND was_live"""

ORPHAN_SQL = f"""WITH {_SPANS}
SELECT c.seq, c.topic, c.subscriber_id,
       EXISTS (SELECT 1 FROM ctl s WHERE s.kind = 'subscribe' AND s.topic = c.topic
               AND s.subscriber_id IS NOT DISTINCT FROM c.subscriber_id AND s.seq < c.seq) AS ever_subscribed
FROM ctl c WHERE kind = 'leave' AND NOT was_live"""

TOPIC_TOP_K_SQL = """WITH tl AS (SELECT * FROM topic_log QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (SELECT topic, count(*) AS publishes FROM tl WHERE kind = 'publish' GROUP BY topic)
SELECT CAST(row_number() OVER (ORDER BY publishes DESC, topic) AS INTEGER) AS rank, topic, publishes
FROM c ORDER BY publishes DESC, topic LIMIT 20"""

_SOCKET = """ctl AS (SELECT session_id, seq, kind,
               coalesce(lag(kind) OVER (PARTITION BY session_id ORDER BY seq) = 'open', false) AS was_live
        FROM socket_log WHERE kind IN ('open', 'close', 'error')),
edges AS (SELECT * FROM ctl WHERE (kind = 'open' AND NOT was_live) OR (kind IN ('close', 'error') AND was_live)),
spans AS (SELECT session_id, seq AS open_seq, end_seq, end_kind FROM (
            SELECT *, lead(seq) OVER (PARTITION BY session_id ORDER BY seq) AS end_seq,
                      lead(kind) OVER (PARTITION BY session_id ORDER BY seq) AS end_kind FROM edges)
          WHERE kind = 'open')"""

SOCKET_SPANS_SQL = f"""WITH {_SOCKET}
SELECT s.session_id, s.open_seq, s.end_seq, s.end_kind,
       (SELECT count(*) FROM socket_log m WHERE m.kind = 'message' AND m.seq > s.open_seq
        AND (s.end_seq IS NULL OR m.seq < s.end_seq)) AS messages
FROM spans s"""

SOCKET_FAN_OUT_SQL = f"""WITH {_SOCKET}
SELECT m.seq, s.session_id, m.text FROM socket_log m JOIN spans s
  ON m.seq > s.open_seq AND (s.end_seq IS NULL OR m.seq < s.end_seq) WHERE m.kind = 'message'"""

# Most connections live at once per topic and the first seq at that level.
TOPIC_PEAK_CONCURRENCY_SQL = f"""WITH {_SPANS},
e AS (SELECT topic, seq, CASE WHEN opens THEN 1 ELSE -1 END AS d, opens FROM edges),
r AS (SELECT *, sum(d) OVER (PARTITION BY topic ORDER BY seq) AS live FROM e)
SELECT topic, max(live)::BIGINT AS peak_live, arg_min(seq, (-live, seq)) AS first_peak_seq,
       count(*) FILTER (WHERE opens) AS spans
FROM r GROUP BY topic"""

# Every due or logged pair of comment and connection, with its attempts and what became of it.
COMMENT_DELIVERY_AUDIT_SQL = f"""WITH {_SPANS},
sends AS (SELECT comment_seq AS seq, subscriber_id, count(DISTINCT send_id) AS attempts, bool_or(NOT failed) AS through
          FROM comment_sends GROUP BY ALL),
pairs AS (SELECT seq, subscriber_id FROM fan UNION SELECT seq, subscriber_id FROM sends)
SELECT p.seq, p.subscriber_id, (SELECT topic FROM tl WHERE tl.seq = p.seq AND kind = 'publish') AS topic,
       coalesce(s.attempts, 0) AS attempts,
       CASE WHEN f.seq IS NULL THEN 'stray' WHEN s.seq IS NULL THEN 'missed' WHEN s.through THEN 'delivered' ELSE 'failed' END AS outcome
FROM pairs p LEFT JOIN fan f ON f.seq = p.seq AND f.subscriber_id IS NOT DISTINCT FROM p.subscriber_id
LEFT JOIN sends s ON s.seq = p.seq AND s.subscriber_id IS NOT DISTINCT FROM p.subscriber_id"""
