-- What was known of each author when a day began, and the retweets that the day brought (DuckDB).
-- uses: typed_retweets
WITH t AS (
  SELECT *, CAST(retweeted_at AS DATE) AS at_day FROM typed_retweets WHERE author_id IS NOT NULL AND retweeted_at IS NOT NULL
),
l AS (SELECT topic, max(at_day) AS last_day FROM t GROUP BY 1),
a AS (SELECT topic, author_id, CAST(min(landed_at) AS DATE) + 1 AS first_day FROM t GROUP BY 1, 2),
d AS (
  SELECT a.topic, a.author_id, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM a JOIN l ON a.topic = l.topic
),
f AS (
  SELECT d.topic, d.author_id, d.day,
         count(*) FILTER (t.landed_at < d.day) AS retweets_total,
         count(*) FILTER (t.landed_at < d.day AND t.at_day BETWEEN d.day - 7 AND d.day - 1) AS retweets_7d,
         avg(t.sentiment) FILTER (t.landed_at < d.day AND t.at_day BETWEEN d.day - 7 AND d.day - 1) AS sentiment_7d,
         max({'at': t.retweeted_at, 'id': t.status_id, 'followers': t.followers}) FILTER (t.landed_at < d.day) AS newest,
         count(*) FILTER (t.at_day = d.day) AS target
  FROM d JOIN t ON d.topic = t.topic AND d.author_id = t.author_id GROUP BY 1, 2, 3
),
q AS (
  SELECT f.author_id, f.day, max({'at': c.quoted_at, 'id': c.quote_id, 'cents': c.cost_cents}) AS quote
  FROM (SELECT DISTINCT author_id, day FROM f) f JOIN author_costs c ON f.author_id = c.author_id AND timezone('UTC', c.quoted_at) < f.day
  GROUP BY 1, 2
)
SELECT f.topic, f.author_id, f.day, retweets_total, retweets_7d, sentiment_7d, newest.followers AS followers, quote.cents AS cost_cents, target
FROM f LEFT JOIN q ON f.author_id = q.author_id AND f.day = q.day
