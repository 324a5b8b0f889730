-- Min-max scaled influence features within each topic (DuckDB).
-- uses: author_metrics
SELECT topic, author_id,
       CASE WHEN retweet_sum IS NULL THEN NULL WHEN max(retweet_sum) OVER w = min(retweet_sum) OVER w THEN 0.5 ELSE CAST(retweet_sum - min(retweet_sum) OVER w AS DOUBLE) / CAST(max(retweet_sum) OVER w - min(retweet_sum) OVER w AS DOUBLE) END AS s_retweets,
       CASE WHEN favorite_sum IS NULL THEN NULL WHEN max(favorite_sum) OVER w = min(favorite_sum) OVER w THEN 0.5 ELSE CAST(favorite_sum - min(favorite_sum) OVER w AS DOUBLE) / CAST(max(favorite_sum) OVER w - min(favorite_sum) OVER w AS DOUBLE) END AS s_favorites,
       CASE WHEN followers IS NULL THEN NULL WHEN max(followers) OVER w = min(followers) OVER w THEN 0.5 ELSE CAST(followers - min(followers) OVER w AS DOUBLE) / CAST(max(followers) OVER w - min(followers) OVER w AS DOUBLE) END AS s_followers
FROM author_metrics
WINDOW w AS (PARTITION BY topic)
