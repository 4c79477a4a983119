WITH dedup AS (
  SELECT request_id, session_id, account, catalog, mode, request_text, submitted_at, n_submissions
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, session_id, account, catalog, mode, request_text) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_submissions
    FROM requests
  ) WHERE rn = 1
)
SELECT session_id, CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE mode = 'java') AS n_java,
       count(*) FILTER (WHERE request_text IS NULL OR regexp_replace(request_text, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       list_sort(list_distinct(list(account))) AS accounts
FROM dedup GROUP BY 1, 2
