-- Ten authors per topic with most engagement per cent (DuckDB).
-- uses: influencer_efficiency
SELECT topic, CAST(rank AS INTEGER) AS rank, author_id, engagement, cost_cents, per_cent
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic
            ORDER BY CAST(printf('%.8e', per_cent) AS DOUBLE) DESC, author_id ASC NULLS LAST) AS rank
  FROM influencer_efficiency WHERE per_cent IS NOT NULL
)
WHERE rank <= 10
