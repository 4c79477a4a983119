WITH d AS (SELECT DISTINCT session_id, request_id, seq, emitted_at FROM workflow_events),
s AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', emitted_at))) AS hour, session_id, count(*) AS n
  FROM d GROUP BY 1, 2
)
SELECT hour, count(*) AS n_sessions, sum(n)::BIGINT AS n_events, (max({'n': n, 's': session_id})).s AS top_session_id,
       max(n) AS top_events, max(n) / sum(n) AS top_share
FROM s GROUP BY 1
