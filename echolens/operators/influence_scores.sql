-- Influence score: mean of the three scaled features, null counting 0 (DuckDB).
-- uses: scaled_author_features
SELECT topic, author_id,
       (coalesce(s_retweets, 0.0) + coalesce(s_favorites, 0.0) + coalesce(s_followers, 0.0)) / 3.0 AS score
FROM scaled_author_features
