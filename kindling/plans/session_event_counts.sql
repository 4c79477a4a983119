WITH d AS (SELECT DISTINCT session_id, request_id, seq, emitted_at FROM workflow_events)
SELECT session_id, timezone('UTC', date_trunc('hour', timezone('UTC', emitted_at))) AS hour,
       count(*) AS n_events, count(DISTINCT request_id) AS n_requests
FROM d GROUP BY 1, 2
