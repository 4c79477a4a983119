WITH dedup AS (
  SELECT request_id, session_id, account, catalog, mode, request_text, submitted_at, n_submissions
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, session_id, account, catalog, mode, request_text) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_submissions
    FROM requests
  ) WHERE rn = 1
),
cleaned AS (
  SELECT request_id, attempt, received_at, reply,
         regexp_replace(regexp_replace(reply, '(?s)```json\n(.*?)\n```', '\1', 'g'), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text
  FROM selector_replies
),
docs AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM cleaned
),
typed AS (
  SELECT *, json_type(doc) AS doc_type, json_type(doc, '$.selected_snippets') AS field_type,
         json_type(doc, '$.selected_snippets[*]') AS item_types
  FROM docs
),
parsed AS (
  SELECT request_id, attempt, received_at, reply,
         CASE WHEN doc_type = 'OBJECT' AND field_type = 'ARRAY' AND len(list_filter(item_types, lambda t: t <> 'VARCHAR')) = 0
              THEN json_extract_string(doc, '$.selected_snippets[*]') ELSE []::VARCHAR[] END AS selected,
         CASE WHEN reply IS NULL OR doc_type IS DISTINCT FROM 'OBJECT' THEN false
              WHEN field_type IS NULL OR field_type = 'NULL' THEN true
              ELSE field_type = 'ARRAY' AND len(list_filter(item_types, lambda t: t <> 'VARCHAR')) = 0 END AS parse_ok
  FROM typed
)
SELECT d.catalog, CAST(timezone('UTC', p.received_at) AS DATE) AS day, count(*) AS n_replies,
       count(*) FILTER (WHERE p.parse_ok) AS n_parsed, count(*) FILTER (WHERE p.reply IS NULL) AS n_null
FROM (SELECT DISTINCT request_id, attempt, received_at, reply, parse_ok FROM parsed) p
JOIN dedup d USING (request_id)
GROUP BY 1, 2
