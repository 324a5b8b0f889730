-- Location keys matching no place alias (DuckDB).
-- uses: typed_retweets
WITH names AS (SELECT alias, min(place) AS place FROM places WHERE alias IS NOT NULL AND place IS NOT NULL GROUP BY alias),
k AS (SELECT author_id, lower(regexp_replace(string_split(location, ',')[-1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS key FROM typed_retweets WHERE location IS NOT NULL)
SELECT key, count(DISTINCT author_id) AS authors, count(*) AS retweets
FROM k WHERE key <> '' AND key NOT IN (SELECT alias FROM names)
GROUP BY key
