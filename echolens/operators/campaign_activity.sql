-- Retweet and sentiment counts per topic in 15-minute UTC windows (DuckDB).
-- uses: typed_retweets
SELECT topic, ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, count(*) AS retweets,
       count(*) FILTER (WHERE sentiment = 1) AS positive,
       count(*) FILTER (WHERE sentiment = 0) AS neutral,
       count(*) FILTER (WHERE sentiment = -1) AS negative,
       count(*) FILTER (WHERE sentiment IS NULL) AS unknown
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, retweeted_at) AS ws FROM typed_retweets WHERE retweeted_at IS NOT NULL)
GROUP BY topic, ws
