-- Influence scores with the author's deepest cascade as a fourth feature (DuckDB).
-- uses: author_metrics, cascade_depth
WITH dd AS (SELECT topic, author_id, max(max_depth) AS max_depth FROM cascade_depth GROUP BY 1, 2),
j AS (
  SELECT m.*, dd.max_depth FROM author_metrics m
  LEFT JOIN dd ON m.topic = dd.topic AND m.author_id IS NOT DISTINCT FROM dd.author_id
)
SELECT topic, author_id, CAST(max_depth AS INTEGER) AS max_depth,
       (coalesce(CASE WHEN retweet_sum IS NULL THEN NULL WHEN max(retweet_sum) OVER w = min(retweet_sum) OVER w THEN 0.5 ELSE CAST(retweet_sum - min(retweet_sum) OVER w AS DOUBLE) / CAST(max(retweet_sum) OVER w - min(retweet_sum) OVER w AS DOUBLE) END, 0.0) + coalesce(CASE WHEN favorite_sum IS NULL THEN NULL WHEN max(favorite_sum) OVER w = min(favorite_sum) OVER w THEN 0.5 ELSE CAST(favorite_sum - min(favorite_sum) OVER w AS DOUBLE) / CAST(max(favorite_sum) OVER w - min(favorite_sum) OVER w AS DOUBLE) END, 0.0) + coalesce(CASE WHEN followers IS NULL THEN NULL WHEN max(followers) OVER w = min(followers) OVER w THEN 0.5 ELSE CAST(followers - min(followers) OVER w AS DOUBLE) / CAST(max(followers) OVER w - min(followers) OVER w AS DOUBLE) END, 0.0)
        + coalesce(CASE WHEN max_depth IS NULL THEN NULL WHEN max(max_depth) OVER w = min(max_depth) OVER w THEN 0.5 ELSE CAST(max_depth - min(max_depth) OVER w AS DOUBLE) / CAST(max(max_depth) OVER w - min(max_depth) OVER w AS DOUBLE) END, 0.0)) / 4.0 AS score
FROM j WINDOW w AS (PARTITION BY topic)
