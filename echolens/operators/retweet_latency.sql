-- Time to first observed retweet and retweets in the first hour (DuckDB).
-- uses: typed_retweets
SELECT topic, post_id,
       CAST(trunc((epoch_us(min(retweeted_at)) - epoch_us(min(post_created_at))) / 1000000.0) AS BIGINT) AS first_latency_seconds,
       count(*) FILTER (WHERE epoch_us(retweeted_at) < epoch_us(post_created_at) + 3600000000) AS first_hour_retweets
FROM typed_retweets WHERE post_created_at IS NOT NULL
GROUP BY 1, 2
