WITH cleaned AS (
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
),
attempt_counts AS (
  SELECT request_id, count(DISTINCT attempt) AS attempts FROM selector_replies GROUP BY request_id
),
latest AS (
  SELECT request_id, selected, parse_ok FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, received_at DESC, parse_ok DESC) AS rn
    FROM parsed
  ) WHERE rn = 1
),
selection AS (
  SELECT i.request_id, coalesce(a.attempts, 0) AS attempts,
         coalesce(l.selected, []::VARCHAR[]) AS selected, coalesce(l.parse_ok, false) AS parse_ok
  FROM (SELECT DISTINCT request_id FROM requests) i
  LEFT JOIN attempt_counts a USING (request_id)
  LEFT JOIN latest l USING (request_id)
)
SELECT request_id, attempts, selected, parse_ok FROM selection
