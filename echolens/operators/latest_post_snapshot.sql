-- Newest observed state of each post per topic (DuckDB).
-- uses: typed_retweets
SELECT topic, post_id, author_id, retweet_count, favorite_count, text, as_of, retweets_observed, first_seen
FROM (
  SELECT topic, post_id, author_id, retweet_count, favorite_count, text, retweeted_at AS as_of,
         row_number() OVER (PARTITION BY topic, post_id ORDER BY retweeted_at DESC NULLS LAST, status_id DESC) AS rn,
         count(*) OVER (PARTITION BY topic, post_id) AS retweets_observed,
         min(retweeted_at) OVER (PARTITION BY topic, post_id) AS first_seen
  FROM typed_retweets
)
WHERE rn = 1
