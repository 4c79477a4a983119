SELECT CAST(sum(2 * CAST(n AS HUGEINT)) AS BIGINT) AS total, count(n) AS n_values FROM numbers
