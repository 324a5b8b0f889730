-- Each author's three most frequent retweeters per topic (DuckDB).
-- uses: retweet_edges
SELECT topic, author_id, CAST(rank AS INTEGER) AS rank, retweeter_id, retweets
FROM (SELECT *, row_number() OVER (PARTITION BY topic, author_id ORDER BY retweets DESC, retweeter_id ASC) AS rank FROM retweet_edges)
WHERE rank <= 3
