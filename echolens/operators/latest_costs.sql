-- Current price per author from the latest quote (DuckDB).
SELECT author_id, quote_id, cost_cents, timezone('UTC', quoted_at) AS quoted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY quoted_at DESC NULLS LAST, quote_id DESC) AS rn
  FROM author_costs
  WHERE author_id IS NOT NULL
)
WHERE rn = 1
