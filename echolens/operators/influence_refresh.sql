-- Every author's influence score with its rank, null beyond the top ten (DuckDB).
-- uses: influence_scores
SELECT s.topic, s.author_id, s.score, r.rank
FROM influence_scores s
LEFT JOIN (
  SELECT topic, author_id, CAST(rank AS INTEGER) AS rank FROM (
    SELECT topic, author_id, row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, author_id ASC NULLS LAST) AS rank
    FROM influence_scores
  ) WHERE rank <= 10
) r ON s.topic = r.topic AND s.author_id IS NOT DISTINCT FROM r.author_id
