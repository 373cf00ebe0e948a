"""SQL of the expected result (DuckDB dialect) for the catalog jobs, used by the tests."""

from pressroom.plans.kv_sql import CURRENT_TABLE_WITH

_SEED = r"""seed_lines AS (
  SELECT line_id, file_name, line_no, line,
         string_split(regexp_replace(line, '~+$', ''), '~') AS f FROM catalog_lines WHERE line_no <> 1),
seed_checked AS (
  SELECT *, CASE WHEN len(f) < 6 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      OR try_strptime(f[4], '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
  FROM seed_lines),
seed AS (
  SELECT f[1] AS id, f[2] AS name, f[3] AS publisher, CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) AS date_of_publication,
         f[5] AS description, f[6] AS photo, line_id
  FROM seed_checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1)"""

_IMPORT = r"""books AS (
  SELECT key, value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM kv_store WHERE starts_with(key, 'book-')),
typed AS (
  SELECT key, is_obj, CASE WHEN is_obj THEN value END AS v,
         CASE WHEN is_obj THEN json_type(value, '$.dateOfPublication') END AS dt,
         CASE WHEN is_obj THEN json_extract_string(value, '$.dateOfPublication') END AS ds
  FROM books),
imported AS (
  SELECT key,
         is_obj AND (dt IS NULL OR dt = 'NULL' OR (dt = 'VARCHAR' AND regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                    AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL)) AS ok,
         v, ds FROM typed),
store_books AS (
  SELECT key, ok,
         CASE WHEN ok THEN json_extract_string(v, '$.id') END AS id,
         CASE WHEN ok THEN json_extract_string(v, '$.name') END AS name,
         CASE WHEN ok THEN json_extract_string(v, '$.publisher') END AS publisher,
         CASE WHEN ok THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END AS date_of_publication,
         CASE WHEN ok THEN json_extract_string(v, '$.description') END AS description,
         CASE WHEN ok THEN json_extract_string(v, '$.photo') END AS photo
  FROM imported)"""

SEED_CATALOG_SQL = f"WITH {_SEED}\nSELECT * FROM seed"

SEED_REJECTS_SQL = f"WITH {_SEED}\nSELECT line_id, file_name, line_no, line, reason FROM seed_checked WHERE reason IS NOT NULL"

IMPORT_SQL = f"WITH {_IMPORT}\nSELECT * FROM store_books"

_EN = ("strftime({d}, '%b') || ' ' || CAST(day({d}) AS VARCHAR) || ', ' || lpad(CAST(year({d}) AS VARCHAR), 4, '0')")
_EN_LONG = ("strftime({d}, '%B') || ' ' || CAST(day({d}) AS VARCHAR) || ', ' || lpad(CAST(year({d}) AS VARCHAR), 4, '0')")
_FR = ("CAST(day({d}) AS VARCHAR) || ' ' || ['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', "
       "'sept.', 'oct.', 'nov.', 'déc.'][month({d})] || ' ' || lpad(CAST(year({d}) AS VARCHAR), 4, '0')")
_FR_LONG = ("CAST(day({d}) AS VARCHAR) || ' ' || ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', "
            "'août', 'septembre', 'octobre', 'novembre', 'décembre'][month({d})] || ' ' || lpad(CAST(year({d}) AS VARCHAR), 4, '0')")


def _fmt(expr: str, col: str) -> str:
    return expr.replace("{d}", col)


LIST_REPORT_SQL = f"""WITH {_IMPORT}
SELECT key, id, name, publisher, {_fmt(_EN, 'date_of_publication')} AS published FROM store_books WHERE ok"""

LIST_REPORT_FR_SQL = f"""WITH {_IMPORT}
SELECT key, id, name, publisher, {_fmt(_FR, 'date_of_publication')} AS published FROM store_books WHERE ok"""

DETAIL_REPORT_SQL = f"""WITH {_IMPORT}
SELECT key, id, name, publisher, {_fmt(_EN_LONG, 'date_of_publication')} AS published_en,
       {_fmt(_FR_LONG, 'date_of_publication')} AS published_fr, description, '/book/photo/' || id AS photo_url
FROM store_books WHERE ok"""

EXPORT_KV_SQL = f"""WITH {_SEED}
SELECT 'book-' || id AS key,
       to_json(struct_pack(id := id, name := name, publisher := publisher,
               dateOfPublication := strftime(date_of_publication, '%Y-%m-%d'),
               description := description, photo := photo))::VARCHAR AS value
FROM seed"""

RESTORE_SQL = f"""WITH {_SEED}
SELECT key, value FROM kv_store WHERE NOT starts_with(key, 'book-')
UNION ALL
SELECT 'book-' || id, to_json(struct_pack(id := id, name := name, publisher := publisher,
               dateOfPublication := strftime(date_of_publication, '%Y-%m-%d'),
               description := description, photo := photo))::VARCHAR FROM seed"""

SEED_VS_STORE_SQL = f"""WITH {_SEED}, {_IMPORT},
st AS (SELECT substr(key, 6) AS id, name, publisher, date_of_publication, description, photo FROM store_books WHERE ok),
j AS (SELECT coalesce(s.id, t.id) AS id, s.id IS NOT NULL AS in_s, t.id IS NOT NULL AS in_t,
             list_filter([CASE WHEN s.name IS DISTINCT FROM t.name THEN 'name' END,
                          CASE WHEN s.publisher IS DISTINCT FROM t.publisher THEN 'publisher' END,
                          CASE WHEN s.date_of_publication IS DISTINCT FROM t.date_of_publication THEN 'date_of_publication' END,
                          CASE WHEN s.description IS DISTINCT FROM t.description THEN 'description' END,
                          CASE WHEN s.photo IS DISTINCT FROM t.photo THEN 'photo' END], lambda x: x IS NOT NULL) AS diff
      FROM seed s FULL OUTER JOIN st t ON s.id = t.id)
SELECT id, CASE WHEN NOT in_t THEN 'added' WHEN NOT in_s THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_s AND in_t THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT (in_s AND in_t) OR len(diff) > 0"""

_EDITS = r"""edits AS (SELECT * FROM book_edits QUALIFY row_number() OVER (PARTITION BY seq) = 1),
checked AS (
  SELECT *, list_filter([
      CASE WHEN name IS NULL OR name = '' THEN 'name.not_empty' END,
      CASE WHEN name IS NOT NULL AND NOT (length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')))
           BETWEEN 5 AND 100 THEN 'name.size' END,
      CASE WHEN publisher IS NULL OR publisher = '' THEN 'publisher.not_empty' END,
      CASE WHEN date_of_publication IS NOT NULL AND date_of_publication <> ''
            AND (NOT regexp_full_match(date_of_publication, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 OR try_strptime(date_of_publication, '%Y-%m-%d') IS NULL) THEN 'date_of_publication.invalid' END
    ], lambda x: x IS NOT NULL) AS form_errors
  FROM edits WHERE action = 'save'),
merge_checked AS (
  SELECT *, CASE WHEN octet_length(content) > 5242880 THEN list_append(form_errors, 'content.too_large')
                 ELSE form_errors END AS errors FROM checked)"""

FORM_VALIDATION_SQL = f"""WITH {_EDITS}
SELECT seq, book_id, len(form_errors) = 0 AS valid, form_errors AS errors FROM checked"""

EDIT_REJECTS_SQL = f"""WITH {_EDITS}
SELECT seq, book_id, errors FROM merge_checked WHERE len(errors) > 0"""

_MERGE_EVENTS = f"""{_IMPORT}, {_EDITS},
base AS (SELECT substr(key, 6) AS id, name, publisher, date_of_publication, description, photo FROM store_books WHERE ok),
ev AS (
  SELECT id, 'base' AS kind, -9223372036854775808 AS ord, NULL::BIGINT AS seq, name, publisher, date_of_publication,
         description, true AS decides, photo FROM base
  UNION ALL
  SELECT book_id, 'save', seq, seq, name, publisher, CAST(try_strptime(date_of_publication, '%Y-%m-%d') AS DATE),
         description,
         content IS NOT NULL AND octet_length(content) > 0 AND content_type IN ('image/jpeg', 'image/png', 'image/gif'),
         CASE WHEN coalesce(read_error, false) THEN $placeholder ELSE to_base64(content) END
  FROM merge_checked WHERE len(errors) = 0
  UNION ALL
  SELECT book_id, 'delete', seq, seq, NULL, NULL, NULL, NULL, false, NULL FROM edits WHERE action = 'delete')""".replace("$placeholder", "'NO_IMAGE'")

_MERGE = _MERGE_EVENTS + """,
per AS (
  SELECT id, arg_max_null(kind, ord) AS last_kind, arg_max_null(seq, ord) AS last_seq,
         arg_max_null(name, ord) AS name, arg_max_null(publisher, ord) AS publisher,
         arg_max_null(date_of_publication, ord) AS date_of_publication, arg_max_null(description, ord) AS description,
         max(ord) FILTER (WHERE kind = 'delete') AS last_delete,
         max(ord) FILTER (WHERE decides) AS photo_ord,
         arg_max_null(photo, ord) FILTER (WHERE decides) AS decided_photo
  FROM ev GROUP BY id),
merged AS (
  SELECT id, name, publisher, date_of_publication, description,
         CASE WHEN photo_ord IS NOT NULL AND (last_delete IS NULL OR photo_ord > last_delete) THEN decided_photo
              ELSE $placeholder END AS photo, last_seq
  FROM per WHERE last_kind <> 'delete')""".replace("$placeholder", "'NO_IMAGE'")

EDIT_MERGE_SQL = f"WITH {_MERGE}\nSELECT * FROM merged"

AFTER_EDITS_REPORT_SQL = f"""WITH {_MERGE}
SELECT id, name, publisher, {_fmt(_EN, 'date_of_publication')} AS published,
       photo IS NOT NULL AND photo <> 'NO_IMAGE' AS has_image FROM merged"""

PUBLISHER_SUMMARY_SQL = f"""WITH {_MERGE}
SELECT publisher, count(*) AS books, count(date_of_publication) AS dated,
       min(date_of_publication) AS first_date, max(date_of_publication) AS last_date FROM merged GROUP BY publisher"""

PHOTO_AUDIT_SQL = f"""WITH {_MERGE}
SELECT CASE WHEN photo IS NULL THEN 'none' WHEN photo = 'NO_IMAGE' THEN 'placeholder' ELSE 'image' END AS kind,
       count(*) AS books FROM merged GROUP BY 1"""

_INGEST = r"""ing AS (
  SELECT *, octet_length(content)::BIGINT AS bytes,
         CASE WHEN octet_length(content) > 5242880 THEN 'too_large'
              WHEN octet_length(content) = 0 THEN 'empty'
              WHEN content_type IS NULL OR content_type NOT IN ('image/jpeg', 'image/png', 'image/gif') THEN 'wrong_type'
              WHEN coalesce(read_error, false) THEN 'read_error' ELSE 'accepted' END AS status
  FROM (SELECT * FROM book_edits QUALIFY row_number() OVER (PARTITION BY seq) = 1) WHERE content IS NOT NULL)"""

MEDIA_INGEST_SQL = f"""WITH {_INGEST}
SELECT seq, book_id, content_type, bytes, status, CASE WHEN status = 'accepted' THEN to_base64(content) END AS photo
FROM ing"""

MEDIA_STATUS_DAILY_SQL = f"""WITH {_INGEST}
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, content_type, status, count(*) AS uploads,
       sum(bytes)::BIGINT AS bytes FROM ing GROUP BY ALL"""

_DECODE = r"""CASE WHEN photo IS NULL THEN 'no_photo'
     WHEN regexp_full_match(photo, '[A-Za-z0-9+/]*={0,2}')
          AND length(rtrim(photo, '=')) % 4 <> 1
          AND (length(photo) = length(rtrim(photo, '=')) OR length(photo) % 4 = 0) THEN 'ok'
     ELSE 'bad_base64' END"""

_DECODED = ("from_base64(rtrim(photo, '=') || repeat('=', (4 - length(rtrim(photo, '=')) % 4) % 4))")

MEDIA_EXPORT_SQL = f"""WITH {_IMPORT},
s AS (SELECT key, id, photo, {_DECODE} AS status FROM store_books WHERE ok)
SELECT key, id, status, CASE WHEN status = 'ok' THEN {_DECODED} END AS content FROM s"""

PHOTO_DOWNLOAD_SQL = f"""WITH {_IMPORT},
s AS (SELECT substr(key, 6) AS id, photo, {_DECODE} AS status FROM store_books WHERE ok)
SELECT e.book_id, coalesce(s.status, 'unknown_id') AS status,
       CASE WHEN s.status = 'ok' THEN {_DECODED.replace('photo', 's.photo')} END AS content
FROM (SELECT DISTINCT book_id FROM book_edits) e LEFT JOIN s ON s.id = e.book_id"""

# Catalog size and post outcomes per day; each day's catalog is the merge of
# every post up to the day's last post.
DAILY_ROLLFORWARD_SQL = f"""WITH {_MERGE_EVENTS},
days AS (SELECT day, max(seq) AS close_seq FROM (
           SELECT seq, CAST(max(submitted_at) OVER (ORDER BY seq) AT TIME ZONE 'UTC' AS DATE) AS day FROM edits) GROUP BY day),
post_days AS (SELECT e.seq, e.action, d.day FROM edits e JOIN days d
              ON e.seq <= d.close_seq AND e.seq > coalesce((SELECT max(close_seq) FROM days p WHERE p.day < d.day), -1)),
per AS (
  SELECT d.day, ev.id, arg_max_null(ev.kind, ev.ord) AS last_kind,
         max(ev.ord) FILTER (WHERE ev.kind = 'delete') AS last_delete,
         max(ev.ord) FILTER (WHERE ev.decides) AS photo_ord
  FROM days d JOIN ev ON ev.ord <= d.close_seq GROUP BY d.day, ev.id)
SELECT d.day,
  (SELECT count(*) FROM per WHERE per.day = d.day AND last_kind <> 'delete') AS books,
  (SELECT count(*) FROM merge_checked m JOIN post_days p USING (seq) WHERE p.day = d.day AND len(m.errors) = 0) AS accepted,
  (SELECT count(*) FROM merge_checked m JOIN post_days p USING (seq) WHERE p.day = d.day AND len(m.errors) > 0) AS rejected,
  (SELECT count(*) FROM post_days p WHERE p.day = d.day AND p.action = 'delete') AS deletes
FROM days d"""

# Non-empty uploads whose declared type differs from the type of their leading bytes.
MEDIA_TYPE_AUDIT_SQL = """
WITH e AS (SELECT * FROM book_edits QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (SELECT seq, book_id, content_type AS declared_type,
             CASE WHEN starts_with(hex(content[1:8]), '89504E470D0A1A0A') THEN 'image/png'
                  WHEN starts_with(hex(content[1:8]), 'FFD8FF') THEN 'image/jpeg'
                  WHEN starts_with(hex(content[1:8]), '474946383761') OR starts_with(hex(content[1:8]), '474946383961')
                       THEN 'image/gif' END AS sniffed_type
      FROM e WHERE content IS NOT NULL AND octet_length(content) > 0)
SELECT * FROM s WHERE declared_type IS DISTINCT FROM sniffed_type"""

# Form rules that current books and records break.
STORE_HEALTH_SQL = f"""{CURRENT_TABLE_WITH},
{_IMPORT.replace("FROM kv_store", "FROM cur")},
checked AS (SELECT s.*, cur.seq, {_DECODE} AS photo_status FROM store_books s JOIN cur USING (key)),
faults AS (
  SELECT key, seq, CASE WHEN NOT ok THEN ['json.unreadable'] ELSE [
    CASE WHEN id IS DISTINCT FROM substr(key, 6) THEN 'id.mismatch' END,
    CASE WHEN name IS NULL OR name = '' THEN 'name.not_empty' END,
    CASE WHEN name IS NOT NULL AND NOT (length(name) + length(regexp_replace(name, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))
         BETWEEN 5 AND 100 THEN 'name.size' END,
    CASE WHEN publisher IS NULL OR publisher = '' THEN 'publisher.not_empty' END,
    CASE WHEN photo_status = 'bad_base64' THEN 'photo.unreadable' END] END AS found FROM checked
  UNION ALL
  SELECT key, seq, ['data.not_empty'] FROM cur WHERE starts_with(key, 'record-') AND (value IS NULL OR value = ''))
SELECT key, fault, seq FROM (SELECT key, unnest(found) AS fault, seq FROM faults) WHERE fault IS NOT NULL"""

# Every version of each book; its photo is that of the last event that decided one in the book's current life.
HISTORY_SQL = f"""WITH {_MERGE_EVENTS},
h AS (SELECT *, lead(seq) OVER w AS to_seq, max(CASE WHEN kind = 'delete' THEN ord END) OVER w AS last_delete,
             max(CASE WHEN decides THEN ord END) OVER w AS photo_ord
      FROM ev WINDOW w AS (PARTITION BY id ORDER BY ord))
SELECT h.id, h.seq AS from_seq, h.to_seq, f.submitted_at AS from_at, t.submitted_at AS to_at, h.name, h.publisher,
       h.date_of_publication, h.description,
       CASE WHEN photo_ord IS NOT NULL AND (last_delete IS NULL OR photo_ord > last_delete) THEN p.photo ELSE 'NO_IMAGE' END AS photo
FROM h LEFT JOIN ev p ON p.id = h.id AND p.ord = h.photo_ord
LEFT JOIN edits f ON f.seq = h.seq LEFT JOIN edits t ON t.seq = h.to_seq WHERE h.kind <> 'delete'"""
