-- Each author's latest location resolved to a known place (DuckDB).
-- uses: latest_author_snapshot
WITH names AS (SELECT alias, min(place) AS place FROM places WHERE alias IS NOT NULL AND place IS NOT NULL GROUP BY alias),
k AS (SELECT topic, author_id, location, lower(regexp_replace(string_split(location, ',')[-1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS key FROM latest_author_snapshot)
SELECT k.topic, k.author_id, k.location,
       CASE WHEN k.location IS NULL OR k.key = '' OR n.place IS NULL THEN 'unknown' ELSE n.place END AS place
FROM k LEFT JOIN names n ON k.key = n.alias
