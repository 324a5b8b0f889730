-- Retweets landed more than once (DuckDB).
WITH r AS (SELECT *, count(*) AS n FROM landed_records WHERE status_id <> 'None' GROUP BY ALL)
SELECT searched_names AS topic, status_id, CAST(sum(n) AS BIGINT) AS copies, count(DISTINCT landing_file) AS files,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
       timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM r GROUP BY 1, 2 HAVING sum(n) > 1
