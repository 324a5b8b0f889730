-- Co-occurring hashtag pairs per topic seen in at least five retweets (DuckDB).
-- uses: typed_retweets
WITH e AS (SELECT topic, status_id, post_id, unnest(list_distinct(regexp_extract_all(lower(text), '(^|[ \t\n\x0B\f\r])#([a-z0-9_]+)', 2))) AS tag FROM typed_retweets),
p AS (SELECT a.topic, a.post_id, a.tag AS tag_a, b.tag AS tag_b
      FROM e a JOIN e b ON a.topic = b.topic AND a.status_id = b.status_id AND a.tag < b.tag)
SELECT topic, tag_a, tag_b, count(*) AS retweets, count(DISTINCT post_id) AS posts
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 5
