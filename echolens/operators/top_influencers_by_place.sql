-- Top five influencers per topic and author place (DuckDB).
-- uses: influence_scores, author_places
WITH r AS (
  SELECT s.topic, coalesce(p.place, 'unknown') AS place, s.author_id, s.score
  FROM influence_scores s LEFT JOIN author_places p ON s.topic = p.topic AND s.author_id IS NOT DISTINCT FROM p.author_id
)
SELECT topic, place, CAST(rank AS INTEGER) AS rank, author_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY topic, place ORDER BY round(score, 6) DESC, author_id ASC NULLS LAST) AS rank FROM r)
WHERE rank <= 5
