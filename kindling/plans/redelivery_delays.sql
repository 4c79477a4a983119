WITH d AS (SELECT DISTINCT request_id, seq, delivered_at FROM event_deliveries),
e AS (
  SELECT request_id, seq, min(delivered_at) AS first, count(*) AS n,
         (epoch_us(max(delivered_at)) - epoch_us(min(delivered_at))) / 1e6 AS seconds
  FROM d GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*) AS n_events, count(*) FILTER (WHERE n > 1) AS n_redelivered,
       max(seconds) FILTER (WHERE n > 1) AS max_seconds
FROM e GROUP BY 1
