-- Ten most influential authors per topic (DuckDB).
-- uses: influence_scores, latest_author_snapshot
WITH r AS (
  SELECT topic, author_id, score,
         row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, author_id ASC NULLS LAST) AS rank
  FROM influence_scores
)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.author_id, a.screen_name, r.score
FROM r LEFT JOIN latest_author_snapshot a ON r.topic = a.topic AND r.author_id IS NOT DISTINCT FROM a.author_id
WHERE r.rank <= 10
