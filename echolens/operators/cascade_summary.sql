-- Distribution of cascade depths per topic (DuckDB).
-- uses: cascade_depth
SELECT topic, max_depth, count(*) AS posts, CAST(sum(size) AS BIGINT) AS retweets, CAST(sum(non_primary) AS BIGINT) AS non_primary
FROM cascade_depth GROUP BY 1, 2
