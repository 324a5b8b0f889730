-- Reach counters per author and topic from latest snapshots (DuckDB).
-- uses: typed_retweets, latest_post_snapshot, latest_author_snapshot
WITH o AS (
  SELECT topic, author_id, count(DISTINCT post_id) AS posts, count(*) AS retweets_observed
  FROM typed_retweets GROUP BY topic, author_id
),
s AS (
  SELECT topic, author_id, CAST(sum(retweet_count) AS BIGINT) AS retweet_sum, CAST(sum(favorite_count) AS BIGINT) AS favorite_sum
  FROM latest_post_snapshot GROUP BY topic, author_id
)
SELECT o.topic, o.author_id, o.posts, o.retweets_observed, s.retweet_sum, s.favorite_sum,
       a.followers, a.friends, a.listed, a.statuses
FROM o
LEFT JOIN s ON o.topic = s.topic AND o.author_id IS NOT DISTINCT FROM s.author_id
LEFT JOIN latest_author_snapshot a ON o.topic = a.topic AND o.author_id IS NOT DISTINCT FROM a.author_id
