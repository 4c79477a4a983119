WITH dedup AS (
  SELECT request_id, session_id, account, catalog, mode, request_text, submitted_at, n_submissions
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, session_id, account, catalog, mode, request_text) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_submissions
    FROM requests
  ) WHERE rn = 1
)
SELECT * FROM dedup
