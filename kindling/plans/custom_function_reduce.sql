SELECT CAST(((n % 7) + 7) % 7 AS INTEGER) AS r, CAST(sum(n * n) AS BIGINT) AS sum_sq, count(*) AS n
FROM numbers
WHERE n IS NOT NULL AND n % 3 <> 0
GROUP BY 1
