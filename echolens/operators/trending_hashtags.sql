-- Top 20 hashtags per topic by retweets (DuckDB).
-- uses: typed_retweets
WITH t AS (SELECT topic, post_id, unnest(list_distinct(regexp_extract_all(lower(text), '(^|[ \t\n\x0B\f\r])#([a-z0-9_]+)', 2))) AS hashtag FROM typed_retweets),
c AS (SELECT topic, hashtag, count(*) AS retweets, count(DISTINCT post_id) AS posts FROM t GROUP BY 1, 2)
SELECT topic, CAST(rank AS INTEGER) AS rank, hashtag, retweets, posts
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY retweets DESC, hashtag ASC) AS rank FROM c)
WHERE rank <= 20
