-- Landing delay per topic and day (DuckDB).
-- uses: typed_retweets
SELECT topic, day, count(*) AS row_count, count(*) FILTER (WHERE delay > 3600) AS late_rows, max(delay) AS max_delay_seconds
FROM (
  SELECT topic, CAST(retweeted_at AS DATE) AS day,
         CAST(trunc((epoch_us(landed_at) - epoch_us(retweeted_at)) / 1000000.0) AS BIGINT) AS delay
  FROM typed_retweets
)
GROUP BY 1, 2
