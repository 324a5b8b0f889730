-- Day-by-day cumulative top ten per topic with the previous day's rank (DuckDB, brute force per day).
-- uses: typed_retweets
WITH t AS (SELECT *, CAST(retweeted_at AS DATE) AS day FROM typed_retweets WHERE retweeted_at IS NOT NULL),
cal AS (
  SELECT topic, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM t GROUP BY topic
),
upto AS (SELECT cal.d, t.* FROM cal JOIN t ON t.topic = cal.topic AND t.day <= cal.d),
post AS (
  SELECT topic, d, author_id, retweet_count, favorite_count FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, d, post_id ORDER BY retweeted_at DESC, status_id DESC) AS rn FROM upto
  ) WHERE rn = 1
),
sums AS (
  SELECT topic, d, author_id, CAST(sum(retweet_count) AS BIGINT) AS retweet_sum, CAST(sum(favorite_count) AS BIGINT) AS favorite_sum
  FROM post GROUP BY 1, 2, 3
),
auth AS (
  SELECT topic, d, author_id, followers FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, d, author_id ORDER BY retweeted_at DESC, status_id DESC) AS rn FROM upto
  ) WHERE rn = 1
),
m AS (
  SELECT a.topic, a.d, a.author_id, s.retweet_sum, s.favorite_sum, a.followers
  FROM auth a LEFT JOIN sums s ON s.topic = a.topic AND s.d = a.d AND s.author_id IS NOT DISTINCT FROM a.author_id
),
sc AS (
  SELECT topic, d, author_id,
    (coalesce(CASE WHEN retweet_sum IS NULL THEN NULL WHEN max(retweet_sum) OVER w = min(retweet_sum) OVER w THEN 0.5
          ELSE CAST(retweet_sum - min(retweet_sum) OVER w AS DOUBLE) / CAST(max(retweet_sum) OVER w - min(retweet_sum) OVER w AS DOUBLE) END, 0.0)
   + coalesce(CASE WHEN favorite_sum IS NULL THEN NULL WHEN max(favorite_sum) OVER w = min(favorite_sum) OVER w THEN 0.5
          ELSE CAST(favorite_sum - min(favorite_sum) OVER w AS DOUBLE) / CAST(max(favorite_sum) OVER w - min(favorite_sum) OVER w AS DOUBLE) END, 0.0)
   + coalesce(CASE WHEN followers IS NULL THEN NULL WHEN max(followers) OVER w = min(followers) OVER w THEN 0.5
          ELSE CAST(followers - min(followers) OVER w AS DOUBLE) / CAST(max(followers) OVER w - min(followers) OVER w AS DOUBLE) END, 0.0)
    ) / 3.0 AS score
  FROM m WINDOW w AS (PARTITION BY topic, d)
),
rk AS (
  SELECT topic, d, author_id, score,
         row_number() OVER (PARTITION BY topic, d ORDER BY round(score, 6) DESC, author_id ASC NULLS LAST) AS rank
  FROM sc
),
top AS (SELECT * FROM rk WHERE rank <= 10)
SELECT a.topic, a.d AS day, CAST(a.rank AS INTEGER) AS rank, a.author_id, a.score, CAST(b.rank AS INTEGER) AS previous_rank
FROM top a LEFT JOIN top b ON b.topic = a.topic AND b.d = a.d - INTERVAL 1 DAY AND b.author_id IS NOT DISTINCT FROM a.author_id
