-- Hourly retweet volume per topic (DuckDB).
-- uses: typed_retweets
SELECT topic, date_trunc('hour', retweeted_at) AS hour, count(*) AS retweets, count(DISTINCT post_id) AS posts,
       count(DISTINCT author_id) AS authors, count(DISTINCT retweeter_id) AS retweeters
FROM typed_retweets GROUP BY 1, 2
