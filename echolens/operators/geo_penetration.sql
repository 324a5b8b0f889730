-- Authors, retweets, share and penetration per topic and author place (DuckDB).
-- uses: typed_retweets, author_places
WITH j AS (
  SELECT t.topic, t.author_id, coalesce(p.place, 'unknown') AS place
  FROM typed_retweets t LEFT JOIN author_places p ON t.topic = p.topic AND t.author_id IS NOT DISTINCT FROM p.author_id
),
g AS (SELECT topic, place, count(DISTINCT author_id) AS authors, count(*) AS retweets FROM j GROUP BY 1, 2),
tot AS (SELECT topic, count(*) AS total FROM typed_retweets GROUP BY 1),
aud AS (SELECT place, max(audience) AS audience FROM places GROUP BY 1)
SELECT g.topic, g.place, g.authors, g.retweets, CAST(g.retweets AS DOUBLE) / CAST(tot.total AS DOUBLE) AS share,
       CASE WHEN g.place <> 'unknown' AND aud.audience <> 0 THEN CAST(g.authors AS DOUBLE) / CAST(aud.audience AS DOUBLE) END AS penetration
FROM g LEFT JOIN tot ON g.topic IS NOT DISTINCT FROM tot.topic LEFT JOIN aud ON g.place = aud.place
