-- Ten most retweeted posts per topic and day (DuckDB).
-- uses: typed_retweets
WITH p AS (
  SELECT topic, CAST(retweeted_at AS DATE) AS day, post_id, count(*) AS retweets, max(author_id) AS author_id
  FROM typed_retweets GROUP BY 1, 2, 3
)
SELECT topic, day, CAST(rank AS INTEGER) AS rank, post_id, author_id, retweets
FROM (SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY retweets DESC, post_id ASC NULLS LAST) AS rank FROM p)
WHERE rank <= 10
