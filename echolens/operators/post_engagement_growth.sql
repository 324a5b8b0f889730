-- Counter growth between first and last observed snapshot (DuckDB).
-- uses: typed_retweets
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, post_id ORDER BY retweeted_at ASC NULLS FIRST, status_id ASC) AS f,
            row_number() OVER (PARTITION BY topic, post_id ORDER BY retweeted_at DESC NULLS LAST, status_id DESC) AS l
  FROM typed_retweets
)
SELECT a.topic, a.post_id, a.retweet_count AS first_retweets, b.retweet_count AS last_retweets,
       a.favorite_count AS first_favorites, b.favorite_count AS last_favorites,
       b.retweet_count - a.retweet_count AS retweet_growth,
       (epoch_us(b.retweeted_at) - epoch_us(a.retweeted_at)) / 3600000000.0 AS observed_hours
FROM r a JOIN r b ON a.topic = b.topic AND a.post_id IS NOT DISTINCT FROM b.post_id AND a.f = 1 AND b.l = 1
