-- Top 20 non-stop words per topic by retweets (DuckDB).
-- uses: typed_retweets
WITH t AS (SELECT topic, post_id, unnest(list_distinct(regexp_extract_all(lower(regexp_replace(regexp_replace(regexp_replace(text, '@[A-Za-z0-9_]*', '', 'g'), '[A-Za-z0-9_]+://[^ \t\n\x0B\f\r]+', '', 'g'), '#', '', 'g')), '[a-z0-9]+(?:''[a-z]+)?'))) AS word FROM typed_retweets),
c AS (SELECT topic, word, count(*) AS retweets, count(DISTINCT post_id) AS posts FROM t
      WHERE length(word) > 1 AND word NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'on', 'at', 'for', 'is', 'it', 'this', 'that', 'with', 'just', 'rt') GROUP BY 1, 2)
SELECT topic, CAST(rank AS INTEGER) AS rank, word, retweets, posts
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY retweets DESC, word ASC) AS rank FROM c)
WHERE rank <= 20
