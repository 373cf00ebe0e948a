"""SQL of the expected result (DuckDB dialect) for the SMS and chat jobs, used by the tests."""

_OUTBOX = """rq AS (SELECT *, CASE WHEN target IS NULL OR target = '' THEN 'no_target'
                          WHEN message IS NULL THEN 'no_message' END AS reason FROM sms_requests),
outbox AS (SELECT transaction_id,
                  CASE WHEN starts_with(target, '00') OR starts_with(target, '+') THEN target
                       ELSE '0033' || substr(target, 2) END AS target,
                  translate(message, 'çéèàù', 'ceeau') AS message, sender, 1 AS validity_hours, requested_at
           FROM rq WHERE reason IS NULL),
settled AS (
  SELECT r.transaction_id,
         CASE WHEN r.reason IS NOT NULL THEN 'LOCAL_ERROR'
              WHEN a.transaction_id IS NULL THEN 'ERROR'
              WHEN a.error_kind = 'other' THEN 'LOCAL_ERROR'
              WHEN a.error_kind IS NOT NULL THEN 'ERROR'
              WHEN a.batch_id IS NOT NULL AND a.message_ids IS NOT NULL AND len(a.message_ids) >= 1 THEN 'SENT'
              ELSE 'ERROR' END AS status, a.batch_id, a.message_ids
  FROM rq r LEFT JOIN sms_answers a USING (transaction_id)),
reconciled AS (
  SELECT transaction_id, status, CASE WHEN status = 'SENT' THEN batch_id END AS batch_id,
         CASE WHEN status = 'SENT' THEN message_ids[1] END AS sms_id FROM settled)"""

OUTBOX_SQL = f"WITH {_OUTBOX}\nSELECT transaction_id, target, message, sender, validity_hours FROM outbox"
OUTBOX_REJECTS_SQL = f"WITH {_OUTBOX}\nSELECT transaction_id, 'LOCAL_ERROR' AS status, reason FROM rq WHERE reason IS NOT NULL"
RECONCILE_SQL = f"WITH {_OUTBOX}\nSELECT * FROM reconciled"
STATUS_DAILY_SQL = f"""WITH {_OUTBOX}
SELECT CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS day, s.status, count(*) AS requests
FROM reconciled s JOIN sms_requests r USING (transaction_id) GROUP BY ALL"""
UNANSWERED_SQL = f"""WITH {_OUTBOX}
SELECT transaction_id, target, requested_at FROM outbox WHERE transaction_id NOT IN (SELECT transaction_id FROM sms_answers)"""
ORPHAN_ANSWERS_SQL = """SELECT transaction_id, batch_id, error_kind, answered_at FROM sms_answers
WHERE transaction_id NOT IN (SELECT transaction_id FROM sms_requests)"""
TARGET_VOLUME_SQL = f"""WITH {_OUTBOX}
SELECT o.target, count(*) AS requests, count(*) FILTER (WHERE s.status = 'SENT') AS sent,
       count(*) FILTER (WHERE s.status = 'ERROR') AS errors, count(*) FILTER (WHERE s.status = 'LOCAL_ERROR') AS local_errors
FROM outbox o JOIN reconciled s USING (transaction_id) GROUP BY o.target"""
DUPLICATE_SENDS_SQL = f"""WITH {_OUTBOX}
SELECT target, message, count(*) AS requests, min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM outbox GROUP BY target, message HAVING count(*) >= 2"""

# Messages with an ERROR and no SENT, with the carrier of the lowest error share in the country of the last ERROR.
RESEND_OUTBOX_SQL = f"""WITH {_OUTBOX},
tried AS (SELECT o.*, s.status FROM outbox o JOIN reconciled s USING (transaction_id)),
failed AS (SELECT max(transaction_id) FILTER (WHERE status = 'ERROR') AS transaction_id FROM tried GROUP BY target, message
           HAVING count(*) FILTER (WHERE status = 'SENT') = 0 AND count(*) FILTER (WHERE status = 'ERROR') > 0),
carriers AS (SELECT country, carrier FROM tried JOIN sms_routes USING (transaction_id)
             WHERE country IS NOT NULL AND carrier IS NOT NULL GROUP BY country, carrier
             QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) FILTER (WHERE status = 'ERROR') / count(*), carrier) = 1)
SELECT t.transaction_id, t.target, t.message, t.sender, t.validity_hours, c.carrier
FROM failed f JOIN tried t USING (transaction_id) LEFT JOIN sms_routes r USING (transaction_id) LEFT JOIN carriers c ON c.country = r.country"""

# Parts of sent messages.  The first class is the GSM 03.38 default alphabet, the second its extension table.
BILLED_PARTS_SQL = rf"""WITH {_OUTBOX},
sent AS (SELECT o.*, regexp_replace(message, '[@£$¥èéùìòÇ\nØø\rÅåΔ_ΦΓΛΩΠΨΣΘΞÆæßÉ -#¤%-?¡A-ZÄÖÑÜ§¿a-zäöñüà]', '', 'g') AS rest
         FROM outbox o JOIN reconciled s USING (transaction_id) WHERE s.status = 'SENT'),
kinds AS (SELECT *, regexp_full_match(rest, '[\f^{{}}\\\[~\]|€]*') AS plain FROM sent),
sizes AS (SELECT *, length(message) + CASE WHEN plain THEN length(rest)
                    ELSE length(regexp_replace(message, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')) END AS size FROM kinds),
parted AS (SELECT *, CASE WHEN size <= CASE WHEN plain THEN 160 ELSE 70 END THEN 1
                     ELSE ceil(size / CASE WHEN plain THEN 153 ELSE 67 END) END AS n FROM sizes)
SELECT CAST(date_trunc('month', requested_at AT TIME ZONE 'UTC') AS DATE) AS month, country, carrier, count(*) AS messages,
       sum(n)::BIGINT AS parts, count(*) FILTER (WHERE NOT plain) AS unicode_messages,
       coalesce(sum(n) FILTER (WHERE NOT plain), 0)::BIGINT AS unicode_parts
FROM parted LEFT JOIN sms_routes USING (transaction_id) GROUP BY ALL"""

_CHAT = """frames AS (SELECT * FROM chat_inbox QUALIFY row_number() OVER (PARTITION BY msg_seq) = 1),
typed AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM frames),
checked AS (SELECT *, CASE WHEN is_obj THEN json_type(body, '$.id') END AS id_type,
                      CASE WHEN is_obj THEN json_extract_string(body, '$.id') END AS id_text FROM typed),
parsed AS (SELECT msg_seq, received_at, body,
             CASE WHEN NOT is_obj THEN 'not_object'
                  WHEN id_type IS NULL OR id_type = 'NULL' THEN NULL
                  WHEN id_type IN ('BIGINT', 'UBIGINT') AND try_cast(id_text AS INTEGER) IS NOT NULL THEN NULL
                  ELSE 'bad_id' END AS reason,
             CASE WHEN is_obj THEN coalesce(try_cast(id_text AS INTEGER), 0) END AS id,
             CASE WHEN is_obj THEN json_extract_string(body, '$.message') END AS message
           FROM checked)"""

CHAT_REJECTS_SQL = f"WITH {_CHAT}\nSELECT msg_seq, reason, body FROM parsed WHERE reason IS NOT NULL"
CHAT_VOLUME_SQL = f"""WITH {_CHAT}
SELECT id, count(*) AS messages, count(*) FILTER (WHERE message IS NULL OR message = '') AS empty_messages,
       min(received_at) AS first_at, max(received_at) AS last_at FROM parsed WHERE reason IS NULL GROUP BY id"""

CHAT_ACCEPTED_SQL = f"""WITH {_CHAT}
SELECT msg_seq, id, message, '/topic/message' AS topic FROM parsed WHERE reason IS NULL"""
