-- One summary row per campaign over its active period (DuckDB).
-- uses: typed_retweets
WITH c AS (SELECT campaign_id, topic, timezone('UTC', starts_at) AS s, timezone('UTC', ends_at) AS e, budget_cents FROM campaigns),
r AS (SELECT c.campaign_id, t.* FROM typed_retweets t JOIN c ON t.topic = c.topic AND t.retweeted_at >= c.s AND t.retweeted_at < c.e),
a AS (
  SELECT campaign_id, count(*) AS retweets, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors,
         count(DISTINCT retweeter_id) AS retweeters, avg(sentiment) AS mean_sentiment,
         min(retweeted_at) AS first_at, max(retweeted_at) AS last_at
  FROM r GROUP BY 1
)
SELECT c.campaign_id, c.topic, coalesce(a.retweets, 0) AS retweets, coalesce(a.posts, 0) AS posts,
       coalesce(a.authors, 0) AS authors, coalesce(a.retweeters, 0) AS retweeters, a.mean_sentiment,
       a.first_at, a.last_at, c.budget_cents
FROM c LEFT JOIN a ON c.campaign_id = a.campaign_id
