WITH dedup AS (
  SELECT request_id, session_id, account, catalog, mode, request_text, submitted_at, n_submissions
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, session_id, account, catalog, mode, request_text) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_submissions
    FROM requests
  ) WHERE rn = 1
),
split_events AS (
  SELECT DISTINCT request_id, seq, session_id, emitted_at,
         regexp_extract(content, '^([^:]*):', 1) AS kind,
         regexp_extract(content, '(?s)^[^:]*:(.*)$', 1) AS rest
  FROM workflow_events
  WHERE content IS NOT NULL AND contains(content, ':')
),
decoded AS (
  SELECT request_id, seq, session_id, emitted_at, kind,
         CASE WHEN kind = 'prompt' THEN CASE WHEN contains(rest, ':') THEN regexp_extract(rest, '^([^:]*):', 1) ELSE rest END END AS subtype,
         CASE WHEN kind = 'prompt' THEN CASE WHEN contains(rest, ':') THEN regexp_extract(rest, '(?s)^[^:]*:(.*)$', 1) END ELSE rest END AS payload
  FROM split_events
  WHERE kind IN ('prompt', 'selection', 'log', 'code')
),
responses AS (
  SELECT request_id, count(*) AS n_chunks, string_agg(payload, '' ORDER BY seq) AS response
  FROM decoded WHERE kind = 'code' GROUP BY request_id
),
blocks AS (
  SELECT request_id, regexp_matches(response, '(?s)<code>.*?</code>') AS has_block, response FROM responses
),
inner_text AS (
  SELECT request_id, has_block,
         regexp_replace(CASE WHEN has_block THEN regexp_extract(response, '(?s)<code>(.*?)</code>', 1) ELSE response END, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM blocks
),
code AS (
  SELECT request_id, has_block,
         regexp_replace(regexp_replace(regexp_replace(t, '^(?:```|'''''')[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*python\n?', ''), '\n?(?:```|'''''')$', ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code
  FROM inner_text
)
SELECT d.account, CAST(timezone('UTC', d.submitted_at) AS DATE) AS day, count(*) AS n_requests,
       count(c.code) AS n_with_code, count(*) FILTER (WHERE c.has_block) AS n_with_block,
       CAST(coalesce(sum(length(c.code)), 0) AS BIGINT) AS code_chars
FROM dedup d LEFT JOIN code c USING (request_id)
GROUP BY 1, 2
