-- Engagement per post, per follower and per cent of cost (DuckDB).
-- uses: author_metrics, latest_costs
SELECT m.topic, m.author_id,
       CAST(coalesce(m.retweet_sum, 0) + coalesce(m.favorite_sum, 0) AS BIGINT) AS engagement,
       c.cost_cents,
       CASE WHEN m.posts <> 0 THEN CAST(coalesce(m.retweet_sum, 0) + coalesce(m.favorite_sum, 0) AS DOUBLE) / CAST(m.posts AS DOUBLE) END AS per_post,
       CASE WHEN m.followers <> 0 THEN CAST(coalesce(m.retweet_sum, 0) + coalesce(m.favorite_sum, 0) AS DOUBLE) / CAST(m.followers AS DOUBLE) END AS per_follower,
       CASE WHEN c.cost_cents <> 0 THEN CAST(coalesce(m.retweet_sum, 0) + coalesce(m.favorite_sum, 0) AS DOUBLE)
            / CAST(c.cost_cents AS DOUBLE) END AS per_cent
FROM author_metrics m LEFT JOIN latest_costs c ON m.author_id = c.author_id
