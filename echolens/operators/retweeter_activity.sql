-- Per retweeter and topic: how much and whom they amplify (DuckDB).
-- uses: typed_retweets
SELECT topic, retweeter_id, count(*) AS retweets, count(DISTINCT author_id) AS authors, count(DISTINCT post_id) AS posts,
       min(retweeted_at) AS first_at, max(retweeted_at) AS last_at
FROM typed_retweets WHERE retweeter_id IS NOT NULL GROUP BY 1, 2
