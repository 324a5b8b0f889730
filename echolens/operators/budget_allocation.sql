-- Campaign budgets in whole cents over places, then over their authors (DuckDB).
-- uses: influencer_efficiency, geo_penetration, author_places
WITH a AS (
  SELECT topic, author_id, CAST(floor(per_cent * 1000000.0) AS BIGINT) AS aw
  FROM influencer_efficiency WHERE per_cent IS NOT NULL AND author_id IS NOT NULL
),
p AS (
  SELECT topic, place, CAST(floor(penetration * 1000000.0) AS BIGINT) AS pw
  FROM geo_penetration WHERE penetration IS NOT NULL AND place <> 'unknown'
),
e AS (
  SELECT a.topic, ap.place, a.author_id, a.aw, p.pw
  FROM a JOIN author_places ap ON a.topic = ap.topic AND a.author_id = ap.author_id
  JOIN p ON ap.topic = p.topic AND ap.place = p.place
  WHERE a.aw > 0 AND p.pw > 0 AND ap.place <> 'unknown'
),
b AS (SELECT topic, budget_cents AS big_b FROM campaigns WHERE budget_cents IS NOT NULL),
pl AS (SELECT DISTINCT e.topic, e.place, e.pw AS w, b.big_b FROM e JOIN b ON e.topic = b.topic),
pc AS (
  SELECT *, CAST(q + CASE WHEN pos <= left_over THEN 1 ELSE 0 END AS BIGINT) AS amount
  FROM (
    SELECT *, big_b - sum(q) OVER (PARTITION BY topic) AS left_over,
           row_number() OVER (PARTITION BY topic ORDER BY r DESC, place ASC) AS pos
    FROM (
      SELECT *, (CAST(big_b AS HUGEINT) * w) // big_w AS q, (CAST(big_b AS HUGEINT) * w) % big_w AS r
      FROM (SELECT *, sum(CAST(w AS HUGEINT)) OVER (PARTITION BY topic) AS big_w FROM pl)
    )
  )),
au AS (SELECT e.topic, e.place, e.author_id, e.aw AS w, pc.amount FROM e JOIN pc ON e.topic = pc.topic AND e.place = pc.place),
ac AS (
  SELECT *, CAST(q + CASE WHEN pos <= left_over THEN 1 ELSE 0 END AS BIGINT) AS cents
  FROM (
    SELECT *, amount - sum(q) OVER (PARTITION BY topic, place) AS left_over,
           row_number() OVER (PARTITION BY topic, place ORDER BY r DESC, author_id ASC) AS pos
    FROM (
      SELECT *, (CAST(amount AS HUGEINT) * w) // big_w AS q, (CAST(amount AS HUGEINT) * w) % big_w AS r
      FROM (SELECT *, sum(CAST(w AS HUGEINT)) OVER (PARTITION BY topic, place) AS big_w FROM au)
    )
  ))
SELECT topic, place, author_id, cents FROM ac
