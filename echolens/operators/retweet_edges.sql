-- Directed retweet edges from retweeter to author per topic (DuckDB).
-- uses: typed_retweets
SELECT topic, retweeter_id, author_id, count(*) AS retweets, count(DISTINCT post_id) AS posts,
       min(retweeted_at) AS first_at, max(retweeted_at) AS last_at
FROM typed_retweets
WHERE retweeter_id IS NOT NULL AND author_id IS NOT NULL AND retweeter_id <> author_id
GROUP BY 1, 2, 3
